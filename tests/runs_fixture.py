"""Small run tables built in the tests. All rows, directory names and modules are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

BASE = 1704067200  # 2024-01-01 00:00:00 UTC

MODULES = ["ExecutionTime_01Load", "ExecutionTime_02Align", "ExecutionTime_03Segment"]


def runs_schema(modules=MODULES) -> T.StructType:
    fields = [
        T.StructField("date", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("plate", T.StringType()),
        T.StructField("well", T.StringType()),
        T.StructField("site", T.IntegerType()),
        T.StructField("dirname", T.StringType()),
        T.StructField("wall_clock_time", T.TimestampType()),
        T.StructField("wall_clock_timestamp", T.LongType()),
    ]
    return T.StructType(fields + [T.StructField(m, T.DoubleType()) for m in modules])


def run_row(site, offset, timings, batch="B-x", plate="P1", well="W1"):
    stamp = None if offset is None else BASE + offset
    when = None if stamp is None else dt.datetime.fromtimestamp(stamp, dt.timezone.utc)
    dirname = f"20240101-{batch}-{plate}-{well}-{site}"
    return ("20240101", batch, plate, well, site, dirname, when, stamp, *timings)


def runs_frame(spark: SparkSession, rows, modules=MODULES, partitions: int | None = None):
    df = spark.createDataFrame(rows, runs_schema(modules))
    return df.repartition(partitions) if partitions else df


# The eight hand-checked sites: (site, offset seconds, (Load, Align, Segment)).
EIGHT = [
    (1, 0, (100.0, 200.0, 100.0)),  # exactly on the outlier line
    (2, 10, (110.0, 400.0, None)),  # one missing timing; lower edge of the band
    (3, 10, (60.0, 500.0, 0.0)),  # tied time; centre of the band
    (4, 40, (40.0, 600.0, 0.0)),  # upper edge of the band
    (5, 100, (None, None, None)),  # no timings
    (6, 3600, (10.0, 20.0, 30.0)),  # alone in its hour
    (7, 86430, (5.0, 5.0, 5.0)),  # hour 0 of the next day
    (8, None, (1.0, 2.0, 3.0)),  # missing from the manifest
]


def eight_sites(spark: SparkSession, partitions: int | None = None):
    return runs_frame(spark, [run_row(s, o, t) for s, o, t in EIGHT], partitions=partitions)
