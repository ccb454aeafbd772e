"""Per-row positions in the run's completion order, computed without a single-partition window.

The completion order is (wall_clock_time ascending, NULL last, dirname ascending). A plain
``row_number().over(Window.orderBy(...))`` moves every row into one task. Instead:

1. A range-partitioned ``sort`` spreads the rows over many tasks. A per-row tie-breaker makes every
   sort key unique, so even a second (or a directory) that holds a third of all rows is split over
   several range partitions; rows equal in time and dirname are interchangeable, so any split is
   a correct order.
2. ``monotonically_increasing_id`` after the sort encodes (partition, position in partition).
3. The sorted rows are checkpointed to the shared checkpoint folder: the order is fixed once, later
   stages read it back without recomputing the sort, and a lost executor cannot change it.
4. A per-partition aggregate (one row per range partition, so its size is bounded by the shuffle
   partition count) gives each partition's row offset, its last time and the grand total. It is
   broadcast back: the position is offset + index within the partition.

Only ``previous_time`` needs a window, partitioned by range partition, so it is balanced too.
That exchange is itself a range repartition on the partition index, which keeps the output in
completion order for reports that are returned sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import checkpoint_dir

TIME = "wall_clock_time"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in its lower 33 bits


def completion_order(
    runs: DataFrame,
    columns: Sequence[str],
    previous: bool = False,
    time_col: str = TIME,
    tie_col: str = "dirname",
    sort_output: bool = False,
) -> DataFrame:
    """Project ``columns`` and add each row's 1-based ``sequence_number`` in completion order.

    Also adds ``run_start`` (earliest non-NULL time of the table) and ``run_rows`` (row count). With
    ``previous=True`` adds ``previous_time``: the time of the preceding row, NULL on the first row.
    With ``sort_output=True`` the rows come in completion order: the range partitions are kept in
    order (range-partitioned on their index for the ``previous_time`` window), so the final sort
    needs no further exchange.
    """
    checkpoint_dir(runs.sparkSession)
    cols = list(dict.fromkeys([*columns, time_col, tie_col]))
    ordered = (
        runs.select(*cols)
        .withColumn("_tie", F.monotonically_increasing_id())
        .sort(F.col(time_col).asc_nulls_last(), F.col(tie_col).asc_nulls_last(), F.col("_tie").asc())
        .withColumn("_rid", F.monotonically_increasing_id())
        .drop("_tie")
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    by_part = Window.orderBy("_part")
    everything = Window.partitionBy()
    parts = (
        ordered.groupBy("_part")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max_by(time_col, "_local").alias("_last"),
            F.min(time_col).alias("_first"),
        )
        .select(
            "_part",
            F.coalesce(
                F.sum("_rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_offset"),
            F.lag("_last").over(by_part).alias("_carry"),
            F.min("_first").over(everything).alias("run_start"),
            F.sum("_rows").over(everything).alias("run_rows"),
        )
    )
    # One row per non-empty range partition: bounded by the shuffle partition count.
    out = ordered.join(F.broadcast(parts), "_part").withColumn(
        "sequence_number", F.col("_offset") + F.col("_local") + F.lit(1)
    )
    if previous or sort_output:
        # Range partitions of the sort stay whole and in order, so the window needs no other
        # exchange and the output is already in completion order.
        out = out.repartitionByRange(F.col("_part"))
    if previous:
        within = Window.partitionBy("_part").orderBy("_local")
        out = out.withColumn(
            "previous_time",
            F.when(F.col("_local") == 0, F.col("_carry")).otherwise(F.lag(time_col).over(within)),
        )
    if sort_output:
        out = out.sortWithinPartitions("_part", "_local")
    return out.drop("_rid", "_part", "_local", "_offset", "_carry")


def bucket_of(position, rows, buckets: int):
    """Equal-count bucket (1-based) of a 1-based position among ``rows`` rows.

    With q = rows div buckets and m = rows mod buckets, buckets 1..m hold q+1 rows and the rest q;
    with fewer rows than buckets, the first ``rows`` buckets hold one row each.
    """
    b = F.lit(buckets).cast("long")
    q = F.floor(rows / b).cast("long")
    m = F.pmod(rows, b)
    i = position.cast("long") - F.lit(1)
    big = m * (q + F.lit(1))
    return (
        F.when(i < big, F.floor(i / (q + F.lit(1))) + F.lit(1))
        .otherwise(m + F.floor((i - big) / F.greatest(q, F.lit(1))) + F.lit(1))
        .cast("int")
    )
