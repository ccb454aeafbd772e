"""Connected components of a table of links, by alternating large and small stars.

Each round points every node at the smallest node it has seen next to itself. No step gathers a
node's neighbours: a round is two minimums per node and two joins, so a node may have any number
of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.text import settled


def _pointed(links: DataFrame) -> DataFrame:
    """``links`` with the smallest neighbour of each ``a`` as ``least``."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, root``, without the roots.

    ``links`` has two columns of one orderable type, in any direction. Links from a node to itself
    are ignored. Nodes without links don't appear.
    """
    x, y = (F.col(c) for c in links.columns)
    down = links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct()
    down, before = settled(down), None
    while (now := _signature(down)) != before:
        before = now
        both = down.union(down.select(F.col("b"), F.col("a")))
        large = _pointed(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = _pointed(large).select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b"),
        )
        down = settled(small.distinct())
    return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
