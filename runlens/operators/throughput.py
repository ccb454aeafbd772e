"""Throughput summaries: run-level, per batch, per hour of day and per calendar day.

All of them are single aggregations with partial (map-side) combining; none needs an ordering.
Rates divide the row count by the observed first-to-last span in hours and are NULL for a zero or
missing span. Hours and days are UTC whatever the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import day_of, hour_of_day, round2, safe_ratio, timing_columns, total_time

TIME = "wall_clock_time"
#: Epoch seconds at the beginning of the year 1.
YEAR_ONE = -62_135_596_800


def _span_seconds(first: str, last: str):
    return (F.unix_seconds(F.col(last)) - F.unix_seconds(F.col(first))).cast("double")


def load_summary(runs: DataFrame) -> DataFrame:
    """The check printed after loading: row count, first and last completion, span in hours."""
    return runs.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min(TIME).alias("first_processed"),
        F.max(TIME).alias("last_processed"),
    ).select(
        "total_records",
        "first_processed",
        "last_processed",
        round2(_span_seconds("first_processed", "last_processed") / F.lit(3600.0)).alias("total_hours"),
    )


def run_summary(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Images, start, end, hours, average images per hour and average seconds between images.

    The average spacing is span / (timed rows - 1): consecutive gaps, zero gaps included, sum to the
    span, so no ordering is needed. With ``by`` the summary is computed per group.
    """
    by = list(by)
    grouped = runs.groupBy(*by) if by else runs
    span = _span_seconds("start_time", "end_time")
    return grouped.agg(
        F.count(F.lit(1)).alias("total_images"),
        F.count(TIME).alias("_timed"),
        F.min(TIME).alias("start_time"),
        F.max(TIME).alias("end_time"),
    ).select(
        *by,
        "total_images",
        "start_time",
        "end_time",
        round2(span / F.lit(3600.0)).alias("total_hours"),
        round2(safe_ratio(F.col("total_images"), span / F.lit(3600.0))).alias("avg_images_per_hour"),
        round2(safe_ratio(span, F.col("_timed") - F.lit(1))).alias("avg_seconds_between_images"),
    )


def run_summary_by_batch(runs: DataFrame) -> DataFrame:
    """``run_summary`` for every batch, to compare the processing runs held in one table."""
    return run_summary(runs, by=["batch"])


def plate_progress(runs: DataFrame) -> DataFrame:
    """``run_summary`` for every batch and plate, earliest start first. A plate whose span is long
    for its image count ran slowly; one that ends far after the others holds re-run sites."""
    return run_summary(runs, by=["batch", "plate"]).orderBy(
        F.col("start_time").asc_nulls_last(), "batch", "plate"
    )


def _throughput_by(runs: DataFrame, key, key_name: str, first: str, last: str, count_name: str) -> DataFrame:
    span = _span_seconds(first, last)
    return (
        runs.groupBy(key.alias(key_name))
        .agg(F.count(F.lit(1)).alias(count_name), F.min(TIME).alias(first), F.max(TIME).alias(last))
        .select(
            key_name,
            count_name,
            first,
            last,
            round2(safe_ratio(F.col(count_name), span / F.lit(3600.0))).alias("images_per_hour"),
        )
        .orderBy(F.col(key_name).asc_nulls_last())
    )


def hourly_throughput(runs: DataFrame) -> DataFrame:
    """Images per hour of day (UTC), merging days; untimed rows form the NULL hour."""
    return _throughput_by(runs, hour_of_day(F.col(TIME)), "hour_of_day", "hour_start", "hour_end", "images_processed")


def daily_throughput(runs: DataFrame) -> DataFrame:
    """Images per calendar day (UTC) with the day's first and last completion and its rate."""
    return _throughput_by(runs, day_of(F.col(TIME)), "day", "day_start", "day_end", "images_processed")


def completion_odds(runs: DataFrame) -> DataFrame:
    """How likely a site is finished so many hours after its plate's first completion, per batch.

    A Kaplan-Meier estimate: untimed sites count as unfinished up to the table's latest completion,
    rather than being left out, which would make plates look faster than they are. One row per batch
    and hour in which a site finished: ``batch, hours, sites_open, sites_finished, share_finished``.
    Sites still open at the hour's begin are ``sites_open``. Plates without any completion are left
    out. Rows are counted per batch and hour first, so a window sees no more rows than a run has hours.
    """
    clock, hour = F.unix_seconds(TIME), F.lit(3600)
    latest = runs.agg(F.max(clock)).scalar()
    plates = runs.groupBy("batch", "plate").agg(F.min(clock).alias("begun")).where("begun IS NOT NULL")
    last_seen = F.floor((F.coalesce(clock, latest) - F.col("begun")) / hour).cast("int")
    counts = (
        runs.join(plates, ["batch", "plate"])
        .groupBy("batch", last_seen.alias("hours"))
        .agg(F.count(TIME).alias("sites_finished"), F.count(F.lit(1)).alias("seen"))
    )
    by_hour = Window.partitionBy("batch").orderBy("hours")
    still_open = F.sum("seen").over(by_hour.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stays_open = F.log1p(-F.col("sites_finished") / F.col("sites_open"))  # NULL where all of them finish
    all_done = F.max(F.col("sites_finished") == F.col("sites_open")).over(by_hour)
    return (
        counts.withColumn("sites_open", still_open)
        .withColumn("share_finished", F.when(all_done, 1.0).otherwise(-F.expm1(F.sum(stays_open).over(by_hour))))
        .where("sites_finished > 0")
        .select("batch", "hours", "sites_open", "sites_finished", "share_finished")
    )


def sites_in_progress(runs: DataFrame) -> DataFrame:
    """How many sites were being processed at once, per clock hour (UTC) with any in progress.

    A site is in progress for its total execution time, rounded to hundredths of a second, up to its
    completion (excluded). Untimed rows and totals that are infinite or not above 0 are left out.
    Time before the year 1, which a timestamp can't tell, counts neither.

    Starts and ends are first added up per instant. An hour has 360,000 instants, so the running
    count within an hour is bounded however many sites there are. A site adds rows only for the hours
    in which it begins and ends. Those in between are counted for all sites at once.
    """
    tick, hour_ticks = 100, 360_000
    total = total_time(timing_columns(runs))
    clock = F.col("wall_clock_timestamp")
    longest = F.greatest(clock - F.lit(YEAR_ONE), F.lit(0)).cast("double")
    spans = (
        runs.where(clock.isNotNull() & (total > 0) & (total < F.lit(float("inf"))))
        .select(
            (clock * F.lit(tick)).alias("end"),
            F.round(F.greatest(F.least(total, longest), F.lit(0.0)) * F.lit(float(tick))).cast("long").alias("ticks"),
        )
        .where("ticks > 0")
        .select("end", (F.col("end") - F.col("ticks")).alias("start"))
        .withColumn("first", F.floor(F.col("start") / hour_ticks).cast("long"))
        .withColumn("last", F.floor((F.col("end") - 1) / hour_ticks).cast("long"))
    )

    hourly = spans.select("start", "end", F.explode(F.array_distinct(F.array("first", "last"))).alias("hour"))
    begins = F.greatest(F.col("start"), F.col("hour") * hour_ticks)
    ends = F.least(F.col("end"), (F.col("hour") + 1) * hour_ticks)
    changes = F.array(
        F.struct(begins.alias("instant"), F.lit(1).alias("change"), F.lit(1).alias("site"), (ends - begins).alias("busy")),
        F.struct(ends.alias("instant"), F.lit(-1).alias("change"), F.lit(0).alias("site"), F.lit(0).cast("long").alias("busy")),
    )
    instants = (
        hourly.select("hour", F.inline(changes))
        .groupBy("hour", "instant")
        .agg(F.sum("change").alias("change"), F.sum("site").alias("sites"), F.sum("busy").alias("busy"))
    )
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("instant"))
    partly = (
        instants.withColumn("in_progress", running)
        .groupBy("hour")
        .agg(F.sum("sites").alias("sites"), F.sum("busy").alias("busy"), F.max("in_progress").alias("max_in_progress"))
    )
    whole = _hours_covered(spans)
    covered = F.coalesce("covering", F.lit(0))

    def with_covering(column: str, each: int = 1):
        return F.coalesce(column, F.lit(0)) + covered * F.lit(each)

    busy = with_covering("busy", hour_ticks)
    return partly.join(whole, "hour", "full").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        with_covering("sites").alias("sites"),
        (busy / F.lit(float(tick))).alias("busy_seconds"),
        (busy / F.lit(float(hour_ticks))).alias("mean_in_progress"),
        with_covering("max_in_progress").alias("max_in_progress"),
    )


def _hours_covered(spans: DataFrame) -> DataFrame:
    """Hours between the ``first`` and ``last`` one of some span, with how many spans cover them.

    The window runs over clock hours, one row for each in which any span's cover begins or ends.
    """
    change = F.array(
        F.struct((F.col("first") + 1).alias("hour"), F.lit(1).alias("change")),
        F.struct(F.col("last").alias("hour"), F.lit(-1).alias("change")),
    )
    by_hour = Window.orderBy("hour")
    return (
        spans.where(F.col("last") > F.col("first") + 1)
        .select(F.inline(change))
        .groupBy("hour")
        .agg(F.sum("change").alias("change"))
        .select("hour", F.sum("change").over(by_hour).alias("covering"), F.lead("hour").over(by_hour).alias("next"))
        .where("covering > 0")
        .select(F.explode(F.sequence(F.col("hour"), F.col("next") - 1)).alias("hour"), "covering")
    )


# Equivalent SQL over a ``site_runs`` view; tests run them on DuckDB.
LOAD_SUMMARY_SQL = """
SELECT count(*) AS total_records, min(wall_clock_time) AS first_processed, max(wall_clock_time) AS last_processed,
       round((epoch(max(wall_clock_time)) - epoch(min(wall_clock_time))) / 3600.0, 2) AS total_hours
FROM site_runs
"""

_SUMMARY_COLUMNS = """
       count(*) AS total_images, min(wall_clock_time) AS start_time, max(wall_clock_time) AS end_time,
       round((epoch(max(wall_clock_time)) - epoch(min(wall_clock_time))) / 3600.0, 2) AS total_hours,
       round(count(*) / nullif((epoch(max(wall_clock_time)) - epoch(min(wall_clock_time))) / 3600.0, 0), 2)
           AS avg_images_per_hour,
       round((epoch(max(wall_clock_time)) - epoch(min(wall_clock_time))) / nullif(count(wall_clock_time) - 1, 0), 2)
           AS avg_seconds_between_images
"""

RUN_SUMMARY_SQL = f"SELECT {_SUMMARY_COLUMNS} FROM site_runs"

RUN_SUMMARY_BY_BATCH_SQL = f"SELECT batch, {_SUMMARY_COLUMNS} FROM site_runs GROUP BY batch"

PLATE_PROGRESS_SQL = f"SELECT batch, plate, {_SUMMARY_COLUMNS} FROM site_runs GROUP BY batch, plate"

HOURLY_THROUGHPUT_SQL = """
SELECT CAST((CAST(epoch(wall_clock_time) AS BIGINT) % 86400) // 3600 AS INTEGER) AS hour_of_day,
       count(*) AS images_processed, min(wall_clock_time) AS hour_start, max(wall_clock_time) AS hour_end,
       round(count(*) / nullif((epoch(max(wall_clock_time)) - epoch(min(wall_clock_time))) / 3600.0, 0), 2)
           AS images_per_hour
FROM site_runs GROUP BY 1 ORDER BY 1 NULLS LAST
"""

DAILY_THROUGHPUT_SQL = """
SELECT CAST(timezone('UTC', wall_clock_time) AS DATE) AS day,
       count(*) AS images_processed, min(wall_clock_time) AS day_start, max(wall_clock_time) AS day_end,
       round(count(*) / nullif((epoch(max(wall_clock_time)) - epoch(min(wall_clock_time))) / 3600.0, 0), 2)
           AS images_per_hour
FROM site_runs GROUP BY 1 ORDER BY 1 NULLS LAST
"""
