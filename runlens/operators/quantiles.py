"""Exact percentiles of any number of distinct values, without gathering them in one task.

Equal values are counted first. The counts are sorted over many tasks, running totals give each value
the ranks it takes up, and the values at a percentile's two neighbouring ranks are picked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in its lower 33 bits


def join_on(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of their group; NULL keys equal each other."""
    named = groups.withColumnsRenamed({k: f"_group_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys])
    return rows.join(named, same).drop(*[f"_group_{k}" for k in keys])


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, at: Sequence[float]) -> DataFrame:
    """Percentiles ``at`` of each group's non-NULL values: ``keys`` and the array ``quantiles``.

    A percentile p of n sorted values lies at position ``p * (n - 1)`` and is interpolated linearly.
    Groups without a value don't appear. NaN counts as the largest value.
    """
    checkpoint_dir(values.sparkSession)
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    ordered = (
        counts.sort(*keys, "_value")
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
    )
    # One row per group and range partition of the sort. Only partitions that hold a wanted rank go on.
    group = Window.partitionBy(*keys)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(*keys, "_part").agg(F.sum("_n").alias("_rows"))
    parts = parts.withColumns({"_offset": F.coalesce(F.sum("_rows").over(before), F.lit(0)), "_size": F.sum("_rows").over(group)})
    positions = [F.lit(float(p)) * (F.col("_size") - 1) for p in at]
    wanted = [(F.ceil(p) >= F.col("_offset")) & (F.floor(p) < F.col("_offset") + F.col("_rows")) for p in positions]
    placed = join_on(ordered, parts.where(reduce(lambda a, b: a | b, wanted)), [*keys, "_part"])
    so_far = Window.partitionBy(*keys, "_part").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("_end", F.col("_offset") + F.sum("_n").over(so_far))
    end = F.col("_end")

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= end - F.col("_n")) & (rank < end), F.col("_value")))

    picked = placed.groupBy(*keys).agg(
        *[value_at(F.floor(p)).alias(f"_low_{i}") for i, p in enumerate(positions)],
        *[value_at(F.ceil(p)).alias(f"_high_{i}") for i, p in enumerate(positions)],
        F.first("_size").alias("_size"),
    )
    quantiles = []
    for i, p in enumerate(positions):
        low, high, part = F.col(f"_low_{i}"), F.col(f"_high_{i}"), p - F.floor(p)
        quantiles.append(F.when(low == high, low).otherwise((1 - part) * low + part * high))
    return picked.select(*keys, F.array(*quantiles).alias("quantiles"))
