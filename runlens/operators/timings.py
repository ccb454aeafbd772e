"""Module timing reports: per-site totals, elapsed time, module comparisons and group statistics.

Module columns are found by their literal ``ExecutionTime_`` prefix at run time, however many there
are. Per-module statistics are computed in ONE pass over the wide table (a handful of aggregates per
module column) and only the small aggregated row is turned into one row per module, so the run rows
are never multiplied by the module count before aggregating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import (
    MODULE_PREFIX,
    hour_of_day,
    module_name,
    quoted,
    safe_ratio,
    timing_columns,
    total_time,
)
from runlens.operators.quantiles import exact_quantiles, join_on

TIME = "wall_clock_time"
STAMP = "wall_clock_timestamp"


def with_total_time(runs: DataFrame, nulls: str = "zero", name: str = "total_execution_time") -> DataFrame:
    """Add the row-wise sum of all module columns; ``nulls="zero"`` counts NULL and NaN as 0,
    ``nulls="propagate"`` makes one missing module time make the total NULL."""
    return runs.withColumn(name, total_time(timing_columns(runs), nulls))


def with_elapsed(runs: DataFrame) -> DataFrame:
    """Add ``seconds_from_start``: epoch seconds minus the table's smallest (NULL when untimed).

    The minimum is a scalar subquery: Spark runs it once (a partial aggregate per task over the one
    pruned column) and hands the value to every task, so no join or broadcast of rows is planned.
    """
    start = runs.agg(F.min(STAMP)).scalar()
    return runs.withColumn("seconds_from_start", (F.col(STAMP) - start).cast("long"))


def total_time_report(runs: DataFrame) -> DataFrame:
    """Each row's total with missing module times counted as zero, with its identity and times."""
    return with_total_time(runs).select("dirname", "site", TIME, STAMP, "total_execution_time")


def total_time_strict(runs: DataFrame) -> DataFrame:
    """Each row's plain module sum: any missing module time makes ``total_execution_seconds`` NULL."""
    return with_total_time(runs, nulls="propagate", name="total_execution_seconds").select(
        "site", "dirname", TIME, "total_execution_seconds"
    )


def elapsed_report(runs: DataFrame) -> DataFrame:
    """Each row's completion offset from the run's earliest completion."""
    return with_elapsed(runs).select("dirname", "site", STAMP, "seconds_from_start")


def run_preview(runs: DataFrame) -> DataFrame:
    """All rows with metadata, zero-filled total and elapsed seconds, in completion order."""
    return (
        with_elapsed(with_total_time(runs))
        .orderBy(F.col(TIME).asc_nulls_last(), F.col("dirname").asc())
        .select("dirname", "batch", "plate", "well", "site", "total_execution_time", "seconds_from_start")
    )


def slowest_runs(runs: DataFrame, k: int = 50) -> DataFrame:
    """The k rows with the largest plain module sum (NULL totals last, ties by dirname).

    ``orderBy`` followed by ``limit`` plans as a top-k (TakeOrderedAndProject): each task keeps k rows.
    """
    return (
        with_total_time(runs, nulls="propagate", name="total_execution_seconds")
        .orderBy(F.col("total_execution_seconds").desc_nulls_last(), F.col("dirname").asc())
        .limit(k)
        .select("site", "dirname", TIME, "total_execution_seconds")
    )


def dataset_overview(runs: DataFrame) -> DataFrame:
    """One row: images, module count, largest elapsed seconds, and mean, exact median, minimum and
    maximum of the zero-filled totals over all rows."""
    cols = timing_columns(runs)
    total = total_time(cols)
    median = exact_quantiles(runs.select(total.alias("total")), [], "total", [0.5])
    overview = runs.agg(
        F.count(F.lit(1)).alias("total_images"),
        F.lit(len(cols)).cast("int").alias("module_count"),
        (F.max(STAMP) - F.min(STAMP)).cast("long").alias("max_seconds_from_start"),
        F.avg(total).alias("mean_total"),
        F.min(total).alias("min_total"),
        F.max(total).alias("max_total"),
    )
    return overview.select(
        "total_images",
        "module_count",
        "max_seconds_from_start",
        "mean_total",
        median.select(F.col("quantiles")[0]).scalar().alias("median_total"),
        "min_total",
        "max_total",
    )


def module_rows(aggregated: DataFrame, keys: Sequence[str], cols: Sequence[str], metrics: dict) -> DataFrame:
    """Turn a wide aggregate (``metric__i`` per module column i) into one row per key and module."""
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(module_name(c)).alias("module_name"),
            *[F.col(f"{m}__{i}").alias(m) for m in metrics],
        )
        for i, c in enumerate(cols)
    ]
    return aggregated.select(*keys, F.inline(F.array(*entries)))


def aggregate_modules(df: DataFrame, keys: Sequence, metrics: dict, cols: Sequence[str]) -> DataFrame:
    exprs = [fn(quoted(c)).alias(f"{m}__{i}") for i, c in enumerate(cols) for m, fn in metrics.items()]
    return df.groupBy(*keys).agg(*exprs) if keys else df.agg(*exprs)


def module_catalog(runs: DataFrame, prefix: str = MODULE_PREFIX) -> DataFrame:
    """One row per module timing column, with how many rows recorded it (non-NULL), by column name."""
    cols = timing_columns(runs, prefix)
    if not cols:
        return runs.sparkSession.createDataFrame([], "column_name string, module_name string, runs_recorded bigint")
    metrics = {"runs_recorded": F.count}
    return (
        module_rows(aggregate_modules(runs, [], metrics, cols), [], cols, metrics)
        .orderBy("column_name")
    )


def module_stats(runs: DataFrame) -> DataFrame:
    """Compare modules: values recorded, total, mean, exact median and p95, maximum and each
    module's share of all execution time; costliest first."""
    cols = timing_columns(runs)
    metrics = {
        "runs_recorded": F.count,
        "total_seconds": F.sum,
        "mean_seconds": F.avg,
        "max_seconds": F.max,
    }
    rows = module_rows(aggregate_modules(runs, [], metrics, cols), [], cols, metrics)
    rows = rows.join(exact_quantiles(_long_timings(runs, cols), ["module_name"], "seconds", [0.5, 0.95]), "module_name", "left")
    # One row per module: the share's denominator is a window over a handful of rows.
    return rows.select(
        "module_name",
        "runs_recorded",
        "total_seconds",
        "mean_seconds",
        F.col("quantiles")[0].alias("median_seconds"),
        F.col("quantiles")[1].alias("p95_seconds"),
        "max_seconds",
        safe_ratio(F.col("total_seconds"), F.sum("total_seconds").over(Window.partitionBy())).alias("share_of_total"),
    ).orderBy(F.col("total_seconds").desc_nulls_last(), "module_name")


def module_stats_by_batch(runs: DataFrame) -> DataFrame:
    """Per batch and module: values recorded, total, mean, exact median and maximum seconds."""
    cols = timing_columns(runs)
    metrics = {
        "runs_recorded": F.count,
        "total_seconds": F.sum,
        "mean_seconds": F.avg,
        "max_seconds": F.max,
    }
    rows = module_rows(aggregate_modules(runs, ["batch"], metrics, cols), ["batch"], cols, metrics)
    medians = exact_quantiles(_long_timings(runs, cols, "batch"), ["batch", "module_name"], "seconds", [0.5])
    return join_on(rows, medians, ["batch", "module_name"]).select(
        "batch",
        "module_name",
        "runs_recorded",
        "total_seconds",
        "mean_seconds",
        F.col("quantiles")[0].alias("median_seconds"),
        "max_seconds",
    )


def approx_module_stats(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per module: exact count, total and maximum with approximate median and p95 (rank error at
    most n / accuracy), in memory bounded per module whatever the row count."""
    cols = timing_columns(runs)
    metrics = {
        "runs_recorded": F.count,
        "total_seconds": F.sum,
        "max_seconds": F.max,
        "_quantiles": lambda c: F.percentile_approx(c, F.array(F.lit(0.5), F.lit(0.95)), F.lit(accuracy)),
    }
    rows = module_rows(aggregate_modules(runs, [], metrics, cols), [], cols, metrics)
    return rows.select(
        "module_name",
        "runs_recorded",
        "total_seconds",
        "max_seconds",
        F.col("_quantiles")[0].cast("double").alias("median_seconds"),
        F.col("_quantiles")[1].cast("double").alias("p95_seconds"),
    )


def module_timings_long(runs: DataFrame) -> DataFrame:
    """One row per run row and module with a recorded (non-NULL) time: the long form for
    per-module reports that cannot be answered from the wide table."""
    return _long_timings(runs, timing_columns(runs), "dirname", TIME)


def _long_timings(runs: DataFrame, cols: Sequence[str], *keys: str) -> DataFrame:
    """``keys``, module_name and seconds of every recorded module time."""
    renamed = runs.select(*keys, *[quoted(c).alias(module_name(c)) for c in cols])
    long = renamed.unpivot(list(keys), [quoted(module_name(c)) for c in cols], "module_name", "seconds")
    return long.where(F.col("seconds").isNotNull())


def hourly_module_time(runs: DataFrame) -> DataFrame:
    """Seconds spent in each module per hour of day (UTC, days merged; untimed rows form the NULL
    hour): values recorded, their sum and mean."""
    cols = timing_columns(runs)
    metrics = {"values": F.count, "total_seconds": F.sum}
    hour = hour_of_day(F.col(TIME)).alias("hour_of_day")
    rows = module_rows(aggregate_modules(runs, [hour], metrics, cols), ["hour_of_day"], cols, metrics)
    return rows.where(F.col("values") > 0).select(
        "hour_of_day",
        "module_name",
        "values",
        "total_seconds",
        (F.col("total_seconds") / F.col("values")).alias("mean_seconds"),
    )


def timing_by_group(runs: DataFrame, by: Sequence[str] = ("batch", "plate", "well")) -> DataFrame:
    """Per group: rows, and mean, exact median, minimum and maximum of the zero-filled totals.

    The medians are found apart from the rest, so a group that holds most rows is spread over tasks."""
    totals = runs.select(*by, total_time(timing_columns(runs)).alias("total"))
    groups = totals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("images"),
        F.avg("total").alias("mean_total"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )
    return join_on(groups, exact_quantiles(totals, by, "total", [0.5]), by).select(
        *by, "images", "mean_total", F.col("quantiles")[0].alias("median_total"), "min_total", "max_total"
    )


def approx_timing_by_group(runs: DataFrame, by: Sequence[str] = ("batch", "plate"), accuracy: int = 10000) -> DataFrame:
    """Per group: rows, exact mean and approximate median of the zero-filled totals."""
    total = total_time(timing_columns(runs))
    return runs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("images"),
        F.avg(total).alias("mean_total"),
        F.percentile_approx(total, F.lit(0.5), F.lit(accuracy)).cast("double").alias("median_total"),
    )


def approx_total_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate 5th, 50th and 95th percentiles of the zero-filled totals."""
    total = total_time(timing_columns(runs))
    q = F.percentile_approx(total, F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)), F.lit(accuracy))
    return runs.agg(F.count(F.lit(1)).alias("total_images"), q.alias("_q")).select(
        "total_images",
        F.col("_q")[0].cast("double").alias("p05_total"),
        F.col("_q")[1].cast("double").alias("median_total"),
        F.col("_q")[2].cast("double").alias("p95_total"),
    )


def slowest_module_per_site(runs: DataFrame) -> DataFrame:
    """For every row, the module with the most seconds (ties: the first in column order), its
    seconds and its share of the row's zero-filled total (NULL for a zero total). Rows without any
    recorded module time get NULL module and seconds.

    ``greatest`` over (seconds, -position, name) structs picks the winner inside each row, in
    generated code, with no explode or shuffle.
    """
    cols = timing_columns(runs)
    candidates = [
        F.struct(
            F.nanvl(quoted(c), F.lit(None).cast("double")).alias("seconds"),
            F.lit(-i).alias("order"),
            F.lit(module_name(c)).alias("module_name"),
        )
        for i, c in enumerate(cols)
    ]
    recorded = [F.when(quoted(c).isNotNull() & ~F.isnan(quoted(c)), candidates[i]) for i, c in enumerate(cols)]
    best = F.greatest(*recorded) if len(recorded) > 1 else recorded[0]
    total = total_time(cols)
    return runs.select(
        "dirname",
        "site",
        TIME,
        best["module_name"].alias("module_name"),
        best["seconds"].alias("module_seconds"),
        F.try_divide(best["seconds"], F.when(total != 0, total)).alias("share_of_site_total"),
    )


def module_share_by_batch(runs: DataFrame) -> DataFrame:
    """Per batch and module: seconds spent and that module's share of the batch's execution time
    (all modules' recorded seconds). One aggregation over the wide table, then one row per batch
    and module; the share's denominator is a window over one batch's handful of module rows."""
    cols = timing_columns(runs)
    metrics = {"total_seconds": F.sum}
    rows = module_rows(aggregate_modules(runs, ["batch"], metrics, cols), ["batch"], cols, metrics)
    batch_total = F.sum("total_seconds").over(Window.partitionBy("batch"))
    return rows.where(F.col("total_seconds").isNotNull()).select(
        "batch",
        "module_name",
        "total_seconds",
        safe_ratio(F.col("total_seconds"), batch_total).alias("share_of_batch"),
    )


# Equivalent SQL over DuckDB views named after the tables; tests run them. ``COLUMNS`` expands the
# module columns by their prefix, so the statements hold for any number of modules.
_ZERO_TOTAL = (
    "list_reduce(list_value(0.0, *COLUMNS('^ExecutionTime_')), "
    "lambda a, x: a + coalesce(CASE WHEN isnan(x) THEN 0.0 ELSE x END, 0.0))"
)
_STRICT_TOTAL = "list_reduce(list_value(0.0, *COLUMNS('^ExecutionTime_')), lambda a, x: a + x)"

WITH_TOTAL_TIME_SQL = f"""
SELECT dirname, site, wall_clock_time, wall_clock_timestamp, {_ZERO_TOTAL} AS total_execution_time
FROM site_runs
"""

TOTAL_TIME_STRICT_SQL = f"""
SELECT site, dirname, wall_clock_time, {_STRICT_TOTAL} AS total_execution_seconds FROM site_runs
"""

WITH_ELAPSED_SQL = """
SELECT dirname, site, wall_clock_timestamp,
       wall_clock_timestamp - (SELECT min(wall_clock_timestamp) FROM site_runs) AS seconds_from_start
FROM site_runs
"""

RUN_PREVIEW_SQL = f"""
SELECT dirname, batch, plate, well, site, {_ZERO_TOTAL} AS total_execution_time,
       wall_clock_timestamp - (SELECT min(wall_clock_timestamp) FROM site_runs) AS seconds_from_start
FROM site_runs ORDER BY wall_clock_time ASC NULLS LAST, dirname ASC
"""

SLOWEST_RUNS_SQL = f"""
SELECT site, dirname, wall_clock_time, {_STRICT_TOTAL} AS total_execution_seconds
FROM site_runs ORDER BY total_execution_seconds DESC NULLS LAST, dirname ASC LIMIT 50
"""

DATASET_OVERVIEW_SQL = f"""
WITH t AS (SELECT wall_clock_timestamp, {_ZERO_TOTAL} AS total FROM site_runs)
SELECT count(*) AS total_images,
       CAST((SELECT count(*) FROM (DESCRIBE site_runs) WHERE starts_with(column_name, 'ExecutionTime_')) AS INTEGER)
           AS module_count,
       max(wall_clock_timestamp) - min(wall_clock_timestamp) AS max_seconds_from_start,
       avg(total) AS mean_total, quantile_cont(total, 0.5) AS median_total,
       min(total) AS min_total, max(total) AS max_total
FROM t
"""

MODULE_CATALOG_SQL = """
WITH long AS (
    SELECT * FROM (SELECT COLUMNS('^ExecutionTime_') FROM site_runs)
    UNPIVOT INCLUDE NULLS (seconds FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, replace(column_name, 'ExecutionTime_', '') AS module_name, count(seconds) AS runs_recorded
FROM long GROUP BY column_name ORDER BY column_name
"""

RAW_MODULE_CATALOG_SQL = MODULE_CATALOG_SQL.replace("FROM site_runs", "FROM image_rows")

MODULE_STATS_SQL = """
WITH long AS (
    UNPIVOT (SELECT COLUMNS('^ExecutionTime_') FROM site_runs)
    ON COLUMNS(*) INTO NAME column_name VALUE seconds
),
s AS (
    SELECT replace(column_name, 'ExecutionTime_', '') AS module_name, count(seconds) AS runs_recorded,
           sum(seconds) AS total_seconds, avg(seconds) AS mean_seconds,
           quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds,
           max(seconds) AS max_seconds
    FROM long GROUP BY column_name
)
SELECT *, total_seconds / sum(total_seconds) OVER () AS share_of_total FROM s ORDER BY total_seconds DESC
"""

MODULE_STATS_BY_BATCH_SQL = """
WITH long AS (
    UNPIVOT (SELECT batch, COLUMNS('^ExecutionTime_') FROM site_runs)
    ON COLUMNS('^ExecutionTime_') INTO NAME column_name VALUE seconds
)
SELECT batch, replace(column_name, 'ExecutionTime_', '') AS module_name, count(seconds) AS runs_recorded,
       sum(seconds) AS total_seconds, avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS median_seconds, max(seconds) AS max_seconds
FROM long GROUP BY batch, column_name
"""

MODULE_TIMINGS_LONG_SQL = """
WITH long AS (
    UNPIVOT (SELECT dirname, wall_clock_time, COLUMNS('^ExecutionTime_') FROM site_runs)
    ON COLUMNS('^ExecutionTime_') INTO NAME column_name VALUE seconds
)
SELECT dirname, wall_clock_time, replace(column_name, 'ExecutionTime_', '') AS module_name, seconds FROM long
"""

HOURLY_MODULE_TIME_SQL = """
WITH long AS (
    UNPIVOT (SELECT wall_clock_time, COLUMNS('^ExecutionTime_') FROM site_runs)
    ON COLUMNS('^ExecutionTime_') INTO NAME column_name VALUE seconds
)
SELECT CAST((CAST(epoch(wall_clock_time) AS BIGINT) % 86400) // 3600 AS INTEGER) AS hour_of_day,
       replace(column_name, 'ExecutionTime_', '') AS module_name,
       count(seconds) AS "values", sum(seconds) AS total_seconds, sum(seconds) / count(seconds) AS mean_seconds
FROM long GROUP BY 1, 2
"""

TIMING_BY_GROUP_SQL = f"""
WITH t AS (SELECT batch, plate, well, {_ZERO_TOTAL} AS total FROM site_runs)
SELECT batch, plate, well, count(*) AS images, avg(total) AS mean_total, quantile_cont(total, 0.5) AS median_total,
       min(total) AS min_total, max(total) AS max_total
FROM t GROUP BY batch, plate, well
"""

SLOWEST_MODULE_PER_SITE_SQL = """
WITH long AS (
    SELECT * FROM (
        SELECT dirname, site, wall_clock_time, wall_clock_timestamp, row_number() OVER () AS rid,
               COLUMNS('^ExecutionTime_') FROM site_runs
    ) UNPIVOT (seconds FOR column_name IN (COLUMNS('^ExecutionTime_')))
),
ranked AS (
    SELECT rid, replace(column_name, 'ExecutionTime_', '') AS module_name, seconds,
           row_number() OVER (PARTITION BY rid ORDER BY seconds DESC, column_name) AS k
    FROM long WHERE NOT isnan(seconds)
),
totals AS (
    SELECT row_number() OVER () AS rid, dirname, site, wall_clock_time,
           list_reduce(list_value(0.0, *COLUMNS('^ExecutionTime_')),
                       lambda a, x: a + coalesce(CASE WHEN isnan(x) THEN 0.0 ELSE x END, 0.0)) AS total
    FROM site_runs
)
SELECT t.dirname, t.site, t.wall_clock_time, r.module_name, r.seconds AS module_seconds,
       r.seconds / nullif(t.total, 0) AS share_of_site_total
FROM totals t LEFT JOIN ranked r ON r.rid = t.rid AND r.k = 1
"""

MODULE_SHARE_BY_BATCH_SQL = """
WITH long AS (
    UNPIVOT (SELECT batch, COLUMNS('^ExecutionTime_') FROM site_runs)
    ON COLUMNS('^ExecutionTime_') INTO NAME column_name VALUE seconds
),
s AS (
    SELECT batch, replace(column_name, 'ExecutionTime_', '') AS module_name, sum(seconds) AS total_seconds
    FROM long GROUP BY batch, column_name
)
SELECT batch, module_name, total_seconds, total_seconds / sum(total_seconds) OVER (PARTITION BY batch) AS share_of_batch
FROM s
"""
