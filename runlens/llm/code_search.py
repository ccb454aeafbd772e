"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments, each with an index of its own. A search first looks up
codes that agree with a segment of the query, then those that differ from it in one bit, and so on.
After radius r every code within ``4 r + 3`` bits has been met, because a farther one differs in more
than r bits of each segment. A query is done when its k-th distance is within that range.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.text import settled

SEGMENTS, SEGMENT_BITS = 4, 16


def sign_codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """The 64-bit ``code`` of each vector: a bit is set where a component is above zero.

    Components from the 65th on are folded onto the first 64 by exclusive or, missing ones count as
    zero, and rows with a NULL vector have no code and are left out.
    """
    bits = F.transform(
        F.col(vector_column), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), (i % 64).cast("int"))).otherwise(F.lit(0).cast("long"))
    )
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(F.coalesce(b, F.lit(0).cast("long"))))
    return vectors.where(F.col(vector_column).isNotNull()).select(F.col(id_column).alias("id"), code.alias("code"))


def _segment(code: Column, segment: Column | int) -> Column:
    shift = F.lit(segment) * SEGMENT_BITS if isinstance(segment, int) else segment * SEGMENT_BITS
    return F.call_function("shiftrightunsigned", code, shift.cast("int")).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def _segments(codes: DataFrame) -> DataFrame:
    numbered = codes.withColumn("segment", F.explode(F.array(*[F.lit(i) for i in range(SEGMENTS)])))
    return numbered.withColumn("value", _segment(F.col("code"), F.col("segment")))


def _flips(radius: int) -> Column:
    """All ways to flip ``radius`` bits of a segment, as one constant array."""
    masks = (sum(1 << bit for bit in bits) for bits in combinations(range(SEGMENT_BITS), radius))
    return F.split(F.lit(",".join(map(str, masks))), ",").cast("array<long>")


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of each query among ``codes`` (id, code): ``query_id, rank, id, distance``.

    Queries are the rows for which ``is_query`` holds. A row is not its own neighbour. Distances are
    numbers of differing bits; ties go to the smaller id. A query has fewer neighbours only if there
    are fewer other rows. Rows with equal codes are looked up once, so any number may share a code.
    Rows that repeat an id and its code count once; an id is expected to have one code. Rows with a
    NULL id are left out; an empty table gives an empty result.
    """
    given = codes.where("id IS NOT NULL").select("id", "code", is_query.alias("is_query"))
    rows = settled(given.groupBy("id", "code").agg(F.max("is_query").alias("is_query")))
    # A query's k nearest and itself: no more ids of one code can ever be needed.
    first = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    entries = settled(
        rows.select("id", "code", first.alias("place"))
        .where(F.col("place") <= k + 1)
        .groupBy("code")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    index = settled(_segments(entries))
    waiting = settled(rows.where("is_query").select(F.col("code").alias("query")).distinct())
    best: DataFrame | None = None
    done: list[DataFrame] = []
    # Each code before another in this order holds a nearer id than all of the other's.
    nearest = F.row_number().over(Window.partitionBy("query").orderBy("distance", F.col("ids")[0]))
    for radius in range(SEGMENT_BITS + 1):
        probes = (
            _segments(waiting.select("query", F.col("query").alias("code")))
            .select("query", "segment", "value", F.explode(_flips(radius)).alias("flip"))
            .select("query", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        )
        met = probes.join(index, ["segment", "value"]).select(
            "query", "code", "ids", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance")
        )
        if best is not None:
            met = met.union(best.join(waiting, "query", "left_semi"))
        best = settled(
            met.dropDuplicates(["query", "code"])
            .withColumn("nearest", nearest)
            .where(F.col("nearest") <= k + 1)
            .drop("nearest")
        )
        covered = F.col("distance") <= SEGMENTS * (radius + 1) - 1
        enough = best.where(covered).groupBy("query").agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > k)
        finished = settled(enough.select("query")) if radius < SEGMENT_BITS else waiting
        done.append(best.join(finished, "query", "left_semi"))
        waiting = settled(waiting.join(finished, "query", "left_anti"))
        if waiting.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    asked = rows.where("is_query").select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return (
        asked.join(found, "query")
        .select("query_id", F.explode("ids").alias("id"), "distance")
        .where("id != query_id")
        .select("query_id", rank.alias("rank"), "id", "distance")
        .where(F.col("rank") <= k)
    )
