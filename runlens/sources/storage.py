"""Store, export and reload run tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from runlens.sources.files import new_attempt

_TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"


def save_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Store ``df`` as the table ``name``, replacing (never appending to) an earlier one, and return
    the stored table read back.

    The rows are first written whole to a fresh folder below ``folder``, by default
    ``<name>.versions`` in the session's warehouse. Only then does the name change over to them, so a
    save that fails leaves the earlier table as it was, and ``df`` may read the table that it
    replaces. Earlier versions stay on disk for their owner to delete.
    """
    spark = df.sparkSession
    version = new_attempt(folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}.versions")
    with parquet_micros(spark):
        df.write.parquet(version)
    return publish_table(spark, name, version)


def publish_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Make ``name`` a view of the Parquet data in ``folder``.

    Location and columns change in one catalog update, so readers see the old data or the new. A
    table of that name that holds its own files is first renamed to ``<name>_replaced_<id>``, and named
    back if the update fails.
    """
    kept = None
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType in ("MANAGED", "EXTERNAL"):
        kept = f"{name}_replaced_{uuid.uuid4().hex[:8]}"
        spark.sql(f"ALTER TABLE {name} RENAME TO {kept}")
    try:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")
    except Exception:
        if kept:
            spark.sql(f"ALTER TABLE {kept} RENAME TO {name}")
        raise
    return spark.table(name)


@contextmanager
def parquet_micros(spark: SparkSession):
    """Write Parquet timestamps as UTC microseconds (readable by other engines) within the block.

    The writer takes this from the session, not from write options, so it is set and restored.
    """
    before = spark.conf.get(_TIMESTAMP_TYPE, None)
    spark.conf.set(_TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_TIMESTAMP_TYPE)
        else:
            spark.conf.set(_TIMESTAMP_TYPE, before)


def export_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, replacing earlier output, optionally one folder per
    value of ``partition_by``; return the written data read back with ``df``'s columns and types.

    A folder name can't tell empty text from NULL, so empty text in a partition column fails."""
    texts = [c for c in partition_by if isinstance(df.schema[c].dataType, StringType)]
    refused = {c: F.when(df[c] == "", F.raise_error(F.lit(f"empty text in partition column {c}"))).otherwise(df[c]) for c in texts}
    writer = (df.withColumns(refused) if refused else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with parquet_micros(df.sparkSession):
        writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"
#: Spaces around text are part of it.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as comma-separated text with a header line per file, replacing earlier output.

    NULL is an empty field and empty text is ``""``, timestamps are ``yyyy-MM-dd HH:mm:ss`` plus a UTC offset and doubles
    are written in their shortest round-trip form. Returns the files read back with ``df``'s schema.
    """
    (
        df.write.mode("overwrite")
        .options(header=True, timestampFormat=CSV_TIMESTAMP_FORMAT, escape='"', **_KEEP_SPACES)
        .csv(path)
    )
    return read_csv_export(df.sparkSession, path, df.schema)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by ``export_csv`` back with a known schema, binding columns by header name."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .options(mode="FAILFAST", escape='"', multiLine=True, **_KEEP_SPACES)
        .option("nullValue", "\0")  # what an empty field is read as, so that "" stays empty text
        .csv(path)
    )


def read_runs(spark: SparkSession, *locations: str) -> DataFrame:
    """Read the run table (Parquet) from the first location that exists.

    A missing location is skipped; any other error (unreadable or corrupt data) fails at once. If
    none exists the error names every location tried.
    """
    for location in locations:
        try:
            return spark.read.parquet(location)
        except AnalysisException as error:
            if _is_missing_path(error):
                continue
            raise
    raise FileNotFoundError("no run table found at any of: " + ", ".join(locations))


def _is_missing_path(error: AnalysisException) -> bool:
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass", None)
    name = condition() if condition else None
    return name == "PATH_NOT_FOUND" or (name is None and "Path does not exist" in str(error))
