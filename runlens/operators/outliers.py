"""Sites whose execution time is out of line with the run's elapsed time.

Plotting total execution time against seconds since the run's first completion shows, when a site
was held up, points above the line ``total = slope * elapsed + intercept``. If such outliers share a
constant offset (total - elapsed = c), they were all waiting since the start of the run. These
functions select the outliers, describe the offset and count grid cells in place of the scatter
plots. The run's earliest time and the outliers' mean offset are scalar subqueries: each runs once
as a partial aggregate and reaches every task as a value, so no join is planned. The earliest time is
taken before any filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import safe_ratio, timing_columns
from runlens.operators.timings import aggregate_modules, module_rows, with_elapsed, with_total_time

TOTAL = "total_execution_time"
ELAPSED = "seconds_from_start"


def with_position(runs: DataFrame) -> DataFrame:
    """Add the zero-filled ``total_execution_time`` and ``seconds_from_start``."""
    return with_elapsed(with_total_time(runs))


def is_outlier(slope: float, intercept: float):
    """Whether a row of ``with_position`` lies above the line."""
    # Strict, and false (not NULL) for untimed rows.
    return F.coalesce(F.col(TOTAL) > F.lit(slope) * F.col(ELAPSED) + F.lit(intercept), F.lit(False))


def above_line(runs: DataFrame, slope: float = 1.0, intercept: float = 400.0) -> DataFrame:
    """Rows whose total lies strictly above ``slope * seconds_from_start + intercept``."""
    return with_position(runs).where(is_outlier(slope, intercept))


def explain_outliers(runs: DataFrame, slope: float = 1.0, intercept: float = 400.0) -> DataFrame:
    """Per module, mean seconds and share of all modules' seconds in the rows above the line, against
    the same in all other rows, untimed ones included. NULL and NaN count as 0 seconds."""
    cols = timing_columns(runs)
    if not cols:
        columns = "outlier_mean_seconds double, other_mean_seconds double, outlier_share double, other_share double"
        return runs.sparkSession.createDataFrame([], f"module_name string, {columns}")
    marked = with_position(runs).withColumn("_slow", is_outlier(slope, intercept))

    def mean_where(test):
        return lambda c: F.avg(F.when(test, F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))))

    metrics = {"outlier_mean_seconds": mean_where(F.col("_slow")), "other_mean_seconds": mean_where(~F.col("_slow"))}
    rows = module_rows(aggregate_modules(marked, [], metrics, cols), [], cols, metrics)
    # All modules' means are over the same rows, so their shares are those of the sums. One row per module.
    everything = Window.partitionBy()
    shares = [
        safe_ratio(F.col(f"{side}_mean_seconds"), F.sum(f"{side}_mean_seconds").over(everything)).alias(f"{side}_share")
        for side in ("outlier", "other")
    ]
    return rows.select("module_name", *metrics, *shares)


def with_residual(outliers: DataFrame, slope: float = 1.0) -> DataFrame:
    """Add ``time_difference`` = total - slope * elapsed (the intercept is not subtracted)."""
    return outliers.withColumn("time_difference", F.col(TOTAL) - F.lit(slope) * F.col(ELAPSED))


def _band_test(mean, half_width: float):
    d = F.col("time_difference")
    return (d > mean - F.lit(half_width)) & (d < mean + F.lit(half_width))


def _mean_difference(residuals: DataFrame):
    return residuals.agg(F.avg("time_difference")).scalar()


def within_band(residuals: DataFrame, half_width: float = 50.0) -> DataFrame:
    """Outliers whose residual lies strictly within ``half_width`` of the outliers' mean residual."""
    return residuals.where(_band_test(_mean_difference(residuals), half_width))


def mark_region(
    runs: DataFrame,
    x_range: tuple[float, float] = (0.0, 4000.0),
    y_range: tuple[float, float] = (400.0, 5000.0),
) -> DataFrame:
    """Flag (``selected``) the rows inside a rectangle of elapsed and total seconds, bounds
    included; every row is kept, and untimed rows are never selected."""
    x, y = F.col(ELAPSED), F.col(TOTAL)
    inside = x.between(x_range[0], x_range[1]) & y.between(y_range[0], y_range[1])
    return with_position(runs).withColumn("selected", F.coalesce(inside, F.lit(False)))


def outlier_share(runs: DataFrame, slope: float = 1.0, intercept: float = 400.0, by: Sequence[str] = ()) -> DataFrame:
    """Number of outliers and their percentage of all rows (per group with ``by``)."""
    rows = with_position(runs)
    grouped = rows.groupBy(*by) if by else rows
    return grouped.agg(
        F.count_if(is_outlier(slope, intercept)).alias("outliers"),
        F.count(F.lit(1)).alias("total_images"),
    ).withColumn("outlier_percent", safe_ratio(F.lit(100.0) * F.col("outliers"), F.col("total_images")))


def outlier_share_by_plate(runs: DataFrame, slope: float = 1.0, intercept: float = 400.0) -> DataFrame:
    """Per plate: rows, outliers (against the whole run's start) and their percentage."""
    return outlier_share(runs, slope, intercept, by=["plate"]).select(
        "plate", F.col("total_images").alias("images"), "outliers", "outlier_percent"
    )


def hourly_outlier_share(
    runs: DataFrame, slope: float = 1.0, intercept: float = 400.0, hour_seconds: int = 3600
) -> DataFrame:
    """Per hour of the run since its earliest completion: sites, outliers and their percentage.

    Hours count from the run's first completion (``hour_of_run`` 0 is its first hour), so a
    backlog shows as the hour in which the share of held-up sites starts to climb. Untimed rows
    form the NULL hour, so every row is counted once.
    """
    hour = F.floor(F.col(ELAPSED) / F.lit(hour_seconds)).cast("long")
    return (
        with_position(runs)
        .groupBy(hour.alias("hour_of_run"))
        .agg(
            F.count(F.lit(1)).alias("images"),
            F.count_if(is_outlier(slope, intercept)).alias("outliers"),
        )
        .withColumn("outlier_percent", safe_ratio(F.lit(100.0) * F.col("outliers"), F.col("images")))
        .orderBy(F.col("hour_of_run").asc_nulls_last())
    )


def residual_stats(residuals: DataFrame) -> DataFrame:
    """Mean, sample deviation, minimum, maximum and range of the outliers' residuals."""
    d = F.col("time_difference")
    return residuals.agg(
        F.avg(d).alias("mean_difference"),
        F.stddev_samp(d).alias("stddev_difference"),
        F.min(d).alias("min_difference"),
        F.max(d).alias("max_difference"),
    ).withColumn("range_difference", F.col("max_difference") - F.col("min_difference"))


def band_share(residuals: DataFrame, half_width: float = 50.0) -> DataFrame:
    """How many outliers lie in the band around the mean residual, and their percentage."""
    return (
        residuals.agg(
            F.count_if(_band_test(_mean_difference(residuals), half_width)).alias("in_band"),
            F.count(F.lit(1)).alias("outliers"),
        )
        .withColumn("band_percent", safe_ratio(F.lit(100.0) * F.col("in_band"), F.col("outliers")))
    )


def constant_offset_check(
    runs: DataFrame, slope: float = 1.0, intercept: float = 400.0, half_width: float = 50.0
) -> DataFrame:
    """The whole outlier analysis in one row: share of outliers, residual statistics and band share.

    Two aggregations over the positioned rows: the outliers' mean offset as a scalar subquery, then
    one pass for every count and statistic, with the band tested against that mean.
    """
    rows = with_residual(with_position(runs), slope).withColumn("_outlier", is_outlier(slope, intercept))
    outlier = F.col("_outlier")
    d = F.when(outlier, F.col("time_difference"))
    mean = _mean_difference(rows.where(outlier))
    stats = rows.agg(
        F.count(F.lit(1)).alias("total_images"),
        F.count_if(outlier).alias("outliers"),
        F.avg(d).alias("mean_difference"),
        F.stddev_samp(d).alias("stddev_difference"),
        F.min(d).alias("min_difference"),
        F.max(d).alias("max_difference"),
        F.count_if(outlier & _band_test(mean, half_width)).alias("in_band"),
    )
    return stats.select(
        "total_images",
        "outliers",
        safe_ratio(F.lit(100.0) * F.col("outliers"), F.col("total_images")).alias("outlier_percent"),
        "mean_difference",
        "stddev_difference",
        "min_difference",
        "max_difference",
        (F.col("max_difference") - F.col("min_difference")).alias("range_difference"),
        "in_band",
        safe_ratio(F.lit(100.0) * F.col("in_band"), F.col("outliers")).alias("band_percent"),
    )


def scatter_density(
    rows: DataFrame, x_width: float = 3600.0, y_width: float = 60.0, by: Sequence[str] = ("batch",)
) -> DataFrame:
    """Rows per grid cell of elapsed seconds (x) against total seconds (y), per group.

    Replaces a scatter plot that would ship every row to a browser; untimed rows form a NULL x cell.
    Needs ``seconds_from_start`` and ``total_execution_time`` (see ``with_position``).
    """
    return rows.groupBy(
        *by,
        F.floor(F.col(ELAPSED) / F.lit(x_width)).cast("long").alias("x_cell"),
        F.floor(F.col(TOTAL) / F.lit(y_width)).cast("long").alias("y_cell"),
    ).agg(F.count(F.lit(1)).alias("sites"))


# Equivalent SQL over a ``site_runs`` DuckDB view; tests run them.
_POSITIONED = """
positioned AS (
    SELECT *, list_reduce(list_value(0.0, *COLUMNS('^ExecutionTime_')),
                          lambda a, x: a + coalesce(CASE WHEN isnan(x) THEN 0.0 ELSE x END, 0.0)) AS total,
           wall_clock_timestamp - (SELECT min(wall_clock_timestamp) FROM site_runs) AS elapsed
    FROM site_runs
),
outliers AS (SELECT *, total - elapsed AS d FROM positioned WHERE total > elapsed + 400)
"""

ABOVE_LINE_SQL = f"""
WITH {_POSITIONED}
SELECT dirname, batch, plate, well, site, wall_clock_time, total AS total_execution_time,
       elapsed AS seconds_from_start
FROM outliers
"""

WITH_RESIDUAL_SQL = f"""
WITH {_POSITIONED}
SELECT dirname, site, wall_clock_time, total AS total_execution_time, elapsed AS seconds_from_start,
       d AS time_difference
FROM outliers
"""

WITHIN_BAND_SQL = f"""
WITH {_POSITIONED}
SELECT dirname, site, wall_clock_time, total AS total_execution_time, elapsed AS seconds_from_start,
       d AS time_difference
FROM outliers
WHERE d > (SELECT avg(d) FROM outliers) - 50 AND d < (SELECT avg(d) FROM outliers) + 50
"""

MARK_REGION_SQL = f"""
WITH {_POSITIONED}
SELECT dirname, batch, site, total AS total_execution_time, elapsed AS seconds_from_start,
       coalesce(elapsed BETWEEN 0 AND 4000 AND total BETWEEN 400 AND 5000, false) AS selected
FROM positioned
"""

OUTLIER_SHARE_SQL = f"""
WITH {_POSITIONED}
SELECT (SELECT count(*) FROM outliers) AS outliers, count(*) AS total_images,
       100.0 * (SELECT count(*) FROM outliers) / nullif(count(*), 0) AS outlier_percent
FROM positioned
"""

RESIDUAL_STATS_SQL = f"""
WITH {_POSITIONED}
SELECT avg(d) AS mean_difference, stddev_samp(d) AS stddev_difference, min(d) AS min_difference,
       max(d) AS max_difference, max(d) - min(d) AS range_difference
FROM outliers
"""

BAND_SHARE_SQL = f"""
WITH {_POSITIONED}
SELECT count(*) FILTER (WHERE d > m - 50 AND d < m + 50) AS in_band, count(*) AS outliers,
       100.0 * count(*) FILTER (WHERE d > m - 50 AND d < m + 50) / nullif(count(*), 0) AS band_percent
FROM outliers, (SELECT avg(d) AS m FROM outliers)
"""

CONSTANT_OFFSET_CHECK_SQL = f"""
WITH {_POSITIONED}
SELECT (SELECT count(*) FROM positioned) AS total_images,
       count(*) AS outliers,
       100.0 * count(*) / nullif((SELECT count(*) FROM positioned), 0) AS outlier_percent,
       avg(d) AS mean_difference, stddev_samp(d) AS stddev_difference,
       min(d) AS min_difference, max(d) AS max_difference, max(d) - min(d) AS range_difference,
       count(*) FILTER (WHERE d > m - 50 AND d < m + 50) AS in_band,
       100.0 * count(*) FILTER (WHERE d > m - 50 AND d < m + 50) / nullif(count(*), 0) AS band_percent
FROM outliers, (SELECT avg(d) AS m FROM outliers)
"""

SCATTER_DENSITY_SQL = f"""
WITH {_POSITIONED}
SELECT batch, CAST(floor(elapsed / 3600) AS BIGINT) AS x_cell, CAST(floor(total / 60) AS BIGINT) AS y_cell,
       count(*) AS sites
FROM positioned GROUP BY 1, 2, 3
"""

BAND_SCATTER_DENSITY_SQL = f"""
WITH {_POSITIONED}
SELECT batch, CAST(floor(elapsed / 60) AS BIGINT) AS x_cell, CAST(floor(total / 60) AS BIGINT) AS y_cell,
       count(*) AS sites
FROM outliers, (SELECT avg(d) AS m FROM outliers)
WHERE d > m - 50 AND d < m + 50
GROUP BY 1, 2, 3
"""

OUTLIER_SHARE_BY_PLATE_SQL = f"""
WITH {_POSITIONED}
SELECT plate, count(*) AS images, count(*) FILTER (WHERE total > elapsed + 400) AS outliers,
       100.0 * count(*) FILTER (WHERE total > elapsed + 400) / count(*) AS outlier_percent
FROM positioned GROUP BY plate
"""

HOURLY_OUTLIER_SHARE_SQL = f"""
WITH {_POSITIONED}
SELECT CAST(floor(elapsed / 3600) AS BIGINT) AS hour_of_run, count(*) AS images,
       count(*) FILTER (WHERE total > elapsed + 400) AS outliers,
       100.0 * count(*) FILTER (WHERE total > elapsed + 400) / count(*) AS outlier_percent
FROM positioned GROUP BY 1 ORDER BY 1 NULLS LAST
"""
