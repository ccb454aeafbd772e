"""Run-table checks: stretches with no completion, sites that finished late, directories stored twice.

These follow from the same questions as the stall reports (where did the run stop, which sites are
odd) and from the run table's known defects: rows repeated by the manifest join, sites re-run
days after their plate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import finite, parent_dir, quoted, round2, timing_columns
from runlens.operators.drivers import image_measurements
from runlens.operators.gaps import positive_gaps
from runlens.operators.ingest import first_image_rows
from runlens.operators.quantiles import exact_quantiles
from runlens.session import work_dir

TIME = "wall_clock_time"
#: Half of all normal values lie within so many standard deviations of the mean.
NORMAL_QUARTILE = 0.6745


def outage_periods(runs: DataFrame, min_seconds: int = 1800) -> DataFrame:
    """Stretches of at least ``min_seconds`` in which no site finished, earliest first: the last
    completion before, the first completion after, and the length in seconds and hours."""
    return (
        positive_gaps(runs)
        .where(F.col("gap_seconds") >= F.lit(min_seconds))
        .select(
            F.col("previous_time").alias("outage_start"),
            F.col(TIME).alias("outage_end"),
            F.col("gap_seconds").alias("outage_seconds"),
            round2(F.col("gap_seconds") / F.lit(3600.0)).alias("outage_hours"),
        )
        .orderBy("outage_start")
    )


def late_sites(runs: DataFrame, late_days: float = 2.0) -> DataFrame:
    """Sites that finished more than ``late_days`` after their plate's median completion.

    The plate medians are exact (completion seconds per plate are bounded by the run's span) and
    form one row per plate, joined back to the timed rows. Latest first.
    """
    seconds = F.unix_seconds(F.col(TIME))
    medians = (
        runs.where(F.col(TIME).isNotNull())
        .groupBy("plate")
        .agg(F.percentile(seconds, F.lit(0.5)).alias("_median"))
    )
    days_late = (seconds - F.col("_median")) / F.lit(86400.0)
    return (
        runs.where(F.col(TIME).isNotNull())
        .join(medians, "plate")
        .where(days_late > F.lit(late_days))
        .select(
            "plate",
            "dirname",
            "site",
            TIME,
            F.timestamp_seconds(F.col("_median")).alias("plate_median_time"),
            round2(days_late).alias("days_after_median"),
        )
        .orderBy(F.col("days_after_median").desc(), "dirname")
    )


def repeated_sites(runs: DataFrame) -> DataFrame:
    """Directories stored more than once: how many rows, and how many distinct versions (by
    completion time and timings). One version means exact repeats; more means re-runs or
    conflicting manifest lines."""
    version = F.struct(F.col("wall_clock_timestamp"), *[quoted(c) for c in timing_columns(runs)])
    # Count copies first (a small partial aggregation); only the repeated directories' rows are
    # then shuffled to count their distinct versions.
    copies = runs.groupBy("dirname").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    versions = (
        runs.join(copies.select("dirname"), "dirname", "left_semi")
        .groupBy("dirname")
        .agg(F.count_distinct(version).alias("versions"))
    )
    return copies.join(versions, "dirname").select("dirname", "copies", "versions")


def missing_sites(runs: DataFrame) -> DataFrame:
    """Sites that a plate should have but that left no run row: ``batch, plate, well, site``.

    All plates share one layout: every well and site number that any row has. The layout is one value
    that every task gets; it has as many entries as a plate has sites. So does a plate's own list.
    """
    place = F.concat(F.col("site").cast("string"), F.lit(":"), F.col("well"))
    layout = runs.agg(F.collect_set(place)).scalar()
    return (
        runs.groupBy("batch", "plate")
        .agg(F.collect_set(place).alias("_present"))
        .select("batch", "plate", F.explode(F.array_except(layout, "_present")).alias("_place"))
        .select(
            "batch",
            "plate",
            F.regexp_extract("_place", r"(?s)\A[^:]*:(.*)\z", 1).alias("well"),
            F.split_part("_place", F.lit(":"), F.lit(1)).cast("int").alias("site"),
        )
    )


def unusual_image_sites(raw: DataFrame, limit: float = 3.5) -> DataFrame:
    """First images with a measurement far from the rest of their plate.

    One row per image and measurement whose distance from the plate's median is more than ``limit``
    times the plate's spread, the median of such distances, divided by 0.6745, which makes it the
    standard deviation of normal values. With a spread of 0, every other value stands out, and its
    ``deviation`` is NULL. NULL, NaN and infinite values are left out; repeated rows count each time.
    """
    measured = image_measurements(raw)
    if not measured:
        schema = "dirname string, batch string, plate string, measurement string, value double, plate_median double, deviation double"
        return raw.sparkSession.createDataFrame([], schema)
    directory = parent_dir(F.col("filename"))
    tokens = [F.split_part(directory, F.lit("-"), F.lit(n)) for n in (2, 3, 4)]
    plate, group = ["batch", "plate"], ["batch", "plate", "measurement"]
    # Measurements stay columns until an image has met its plate: joins move a row per image, not one per value.
    images = first_image_rows(raw).select(
        directory.alias("dirname"), F.concat_ws("-", *tokens[:2]).alias("batch"), tokens[2].alias("plate"),
        *[finite(quoted(c)).alias(f"value_{i}") for i, c in enumerate(measured)],
    )

    def values(rows: DataFrame, *facts: str) -> DataFrame:
        """One row per image and measurement, given by its number, with the plate's ``facts`` about it."""
        entries = [F.struct(F.lit(i).alias("measurement"), *[F.col(f"{x}_{i}").alias(x) for x in ("value", *facts)]) for i in range(len(measured))]
        return rows.select("dirname", *plate, F.inline(F.array(*entries))).where("value IS NOT NULL")

    def plate_medians(rows: DataFrame, value: str, name: str) -> DataFrame:
        """One row per plate with each measurement's median ``value``. It is written first: Spark then
        knows its size, and moves no image to join it while it is small."""
        medians = exact_quantiles(rows, group, value, [0.5])
        median = [F.max(F.when(F.col("measurement") == i, F.col("quantiles")[0])).alias(f"{name}_{i}") for i in range(len(measured))]
        folder = work_dir(raw.sparkSession, name)
        medians.groupBy(*plate).agg(*median).write.parquet(folder)
        return raw.sparkSession.read.parquet(folder)

    names = F.array(*[F.lit(c) for c in measured])
    distance = F.abs(F.col("value") - F.col("plate_median"))
    centred = images.join(plate_medians(values(images), "value", "plate_median"), plate).checkpoint()
    distances = values(centred, "plate_median").withColumn("distance", distance)
    return (
        values(centred.join(plate_medians(distances, "distance", "spread"), plate), "plate_median", "spread")
        .where(distance > F.lit(limit) * F.col("spread") / F.lit(NORMAL_QUARTILE))
        .select(
            "dirname", *plate, names[F.col("measurement")].alias("measurement"), "value", "plate_median",
            F.try_divide(F.lit(NORMAL_QUARTILE) * (F.col("value") - F.col("plate_median")), F.col("spread")).alias("deviation"),
        )
    )


def split_versions(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split run rows into those that are alone in their directory, and the rows of all other directories.

    Only directory names are shuffled to count their rows. The names with several are written first: Spark
    then knows their size, and moves no run row to find them while they are few.
    """
    spark = versions.sparkSession
    folder = work_dir(spark, "directories-with-versions")
    counts = versions.groupBy("dirname").agg(F.count(F.lit(1)).alias("_versions"))
    counts.where("_versions > 1").withColumnRenamed("dirname", "_several").write.parquet(folder)
    same = F.col("dirname").eqNullSafe(F.col("_several"))
    marked = versions.join(spark.read.parquet(folder), same, "left").checkpoint()
    alone, others = marked.where("_versions IS NULL"), marked.where("_versions IS NOT NULL")
    return alone.drop("_several", "_versions"), others.drop("_several", "_versions")


def unsound_sites(rows: DataFrame, texts: DataFrame, times: DataFrame) -> DataFrame:
    """Site directories that do not give exactly one timed run row, with the counts that show why.

    ``rows`` are raw rows (filename, ImageNumber), ``texts`` the paths of measurement files, which may
    hold no row, and ``times`` the typed manifest. A sound directory has one row with ImageNumber 1
    and one manifest line. Other files are ignored.
    """

    def directory(path: str):
        return F.regexp_extract(path, r"\Aextracted_data/([^/]+)/Image\.csv\z", 1).alias("dirname")

    none = F.lit(0)
    first = F.coalesce((F.col("ImageNumber") == 1).cast("int"), none)
    counted = (
        rows.select(directory("filename"), F.lit(1).alias("data"), first.alias("first"), none.alias("lines"))
        .union(texts.select(directory("path"), none, none, none))
        .union(times.select("dirname", none, none, F.lit(1)))
    )
    return (
        counted.where("dirname != ''")
        .groupBy("dirname")
        .agg(F.sum("data").alias("data_rows"), F.sum("first").alias("first_images"), F.sum("lines").alias("manifest_lines"))
        .where("first_images != 1 OR manifest_lines != 1")
    )


# Equivalent SQL over a ``site_runs`` DuckDB view; tests run them.
OUTAGE_PERIODS_SQL = """
WITH g AS (
    SELECT wall_clock_time,
           lag(wall_clock_time) OVER (ORDER BY wall_clock_time ASC NULLS LAST, dirname) AS previous_time
    FROM site_runs
)
SELECT previous_time AS outage_start, wall_clock_time AS outage_end,
       CAST(epoch(wall_clock_time) - epoch(previous_time) AS BIGINT) AS outage_seconds,
       round((epoch(wall_clock_time) - epoch(previous_time)) / 3600.0, 2) AS outage_hours
FROM g WHERE epoch(wall_clock_time) - epoch(previous_time) >= 1800
ORDER BY outage_start
"""

LATE_SITES_SQL = """
WITH m AS (
    SELECT plate, quantile_cont(epoch(wall_clock_time), 0.5) AS median
    FROM site_runs WHERE wall_clock_time IS NOT NULL GROUP BY plate
)
SELECT r.plate, r.dirname, r.site, r.wall_clock_time, to_timestamp(m.median) AS plate_median_time,
       round((epoch(r.wall_clock_time) - m.median) / 86400.0, 2) AS days_after_median
FROM site_runs r JOIN m ON r.plate = m.plate
WHERE (epoch(r.wall_clock_time) - m.median) / 86400.0 > 2.0
ORDER BY days_after_median DESC, dirname
"""

REPEATED_SITES_SQL = """
SELECT dirname, count(*) AS copies,
       count(DISTINCT row(wall_clock_timestamp, *COLUMNS('^ExecutionTime_'))) AS versions
FROM site_runs GROUP BY dirname HAVING count(*) > 1
"""

MISSING_SITES_SQL = """
SELECT p.batch, p.plate, l.well, l.site
FROM (SELECT DISTINCT batch, plate FROM site_runs) p
CROSS JOIN (SELECT DISTINCT well, site FROM site_runs) l
WHERE NOT EXISTS (
    FROM site_runs r WHERE r.batch = p.batch AND r.plate = p.plate AND r.well = l.well AND r.site = l.site
)
"""

UNUSUAL_IMAGE_SITES_SQL = """
WITH wide AS (
    SELECT split_part(filename, '/', -2) AS dirname, * FROM image_rows WHERE ImageNumber = 1
), long AS (
    UNPIVOT (
        SELECT dirname, split_part(dirname, '-', 2) || '-' || split_part(dirname, '-', 3) AS batch,
               split_part(dirname, '-', 4) AS plate, CAST(COLUMNS('^(Count|ImageQuality|Intensity|ModuleError)_.*') AS DOUBLE)
        FROM wide
    ) ON COLUMNS('^(Count|ImageQuality|Intensity|ModuleError)_.*') INTO NAME measurement VALUE value
), centred AS (
    SELECT *, median(value) OVER (PARTITION BY batch, plate, measurement) AS plate_median FROM long WHERE isfinite(value)
), spaced AS (
    SELECT *, median(abs(value - plate_median)) OVER (PARTITION BY batch, plate, measurement) AS spread FROM centred
)
SELECT dirname, batch, plate, measurement, value, plate_median, 0.6745 * (value - plate_median) / nullif(spread, 0) AS deviation
FROM spaced WHERE abs(value - plate_median) > 3.5 * spread / 0.6745
"""
