"""Module times over many deliveries, from small stored summaries.

Each delivery of run rows is summed up once: a quantile sketch and a count for every module and
completion day. Reports merge the stored sketches and never read old rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import day_of, timing_columns
from runlens.operators.timings import aggregate_modules, module_rows
from runlens.sources.files import finished_attempts, new_attempt

TIME = "wall_clock_time"
#: Values that a sketch keeps at its top level. Ranks are then off by less than half a percent.
SKETCH_SIZE = 1000


def store_time_sketches(runs: DataFrame, folder: str) -> None:
    """Add a delivery of run rows to the summaries in ``folder``: one per module and UTC day.

    NULL and NaN are no values, and untimed rows are ignored. A delivery that fails leaves nothing that
    reports would read.
    """
    cols = timing_columns(runs)
    if not cols:
        return

    def value(column):
        return F.nanvl(column.cast("double"), F.lit(None).cast("double"))

    metrics = {"runs": lambda c: F.count(value(c)), "sketch": lambda c: F.kll_sketch_agg_double(value(c), SKETCH_SIZE)}
    timed = runs.where(F.col(TIME).isNotNull()).withColumn("day", day_of(F.col(TIME)))
    rows = module_rows(aggregate_modules(timed, ["day"], metrics, cols), ["day"], cols, metrics)
    rows.where("runs > 0").select("module_name", "day", "runs", "sketch").write.parquet(new_attempt(folder))


def recent_module_times(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Typical and slow times of each module over the ``days`` days that end with each day.

    One row per module and day with a value: the exact number of values, and the median and the 95th
    percentile within half a percent of their ranks. Reads only the summaries.
    """
    stored = spark.read.parquet(*finished_attempts(spark, f"{folder.rstrip('/')}/attempt-*"))
    reached = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("last_day")
    merged = (
        stored.select("module_name", "day", "runs", "sketch", reached)
        .groupBy("module_name", "last_day")
        .agg(
            F.sum("runs").alias("runs_recorded"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
            F.max(F.col("day") == F.col("last_day")).alias("has_own"),
        )
        .where("has_own")
    )
    return merged.select(
        "module_name",
        F.col("last_day").alias("day"),
        "runs_recorded",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5).cast("double")).alias("median_seconds"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.95).cast("double")).alias("p95_seconds"),
    )
