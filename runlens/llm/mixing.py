"""Mix a corpus from its sources to target weights, by Sainte-Lague apportionment of token blocks.

The mix is a number of equal blocks of words. Each output shard of the mix holds the same number of
blocks, and the blocks are given to sources by the highest quotients ``target / (2 k - 1)`` for a
source's k-th block. That fixes an integer quota per source and shard. Each source lays its
documents end to end in a seeded order and hands out its blocks from the start of that order, shard
by shard, beginning again when it runs out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.text import settled, word_count

#: A source's documents are ordered in this many slices, so that no task sorts a whole source.
ORDER_SLICES = 4096
#: Shards of the mix. Shards hold more blocks rather than being more.
MOST_SHARDS = 4096


def _source_key(source: Column) -> Column:
    """A never-null key that sorts like the source by code point, with NULL last."""
    return F.coalesce(F.concat(F.lit("s"), source.cast("string")), F.lit("t"))


def cyclic_weights(source_sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Give the sources of (source_key, ...) the weights of ``pattern`` in turn, by code point."""
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    return source_sizes.withColumn("weight", F.element_at(weights, (place % len(pattern) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target``: each source's words in the mix.

    ``sources`` has (source_key, source_size, weight), one row per source. The sources share
    ``share`` times all words by weight. No target exceeds ``max_repeats`` times its source's size;
    what a source cannot take goes to the others by weight, until none is above its limit.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    capped = F.col("is_capped")
    left = F.col("total") - F.sum(F.when(capped, F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).over(everything)
    return (
        sources.where(F.col("weight") > 0)
        .withColumn("cap", max_repeats * F.col("source_size").cast("double"))
        .withColumn("total", share * F.sum("source_size").over(everything))
        .withColumn("remaining", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn(
            "is_capped",
            F.col("cap") * F.sum("weight").over(onward) <= F.col("remaining") * F.col("weight"),
        )
        .withColumn("target", F.when(capped, F.col("cap")).otherwise(left * F.col("weight") / open_weight))
        .select("source_key", "source_size", "weight", "target")
    )


def shard_quotas(targets: DataFrame, block_words: int, blocks_per_shard: int) -> DataFrame:
    """Blocks that each source gives to each shard of the mix: (source_key, shard, quota).

    The shards up to the s-th together hold the Sainte-Lague apportionment of all their blocks. A
    larger house never takes a seat away, so the s-th shard's quotas, the differences, are never
    negative, and rounding does not add up over shards. Every source comes close to its target.
    """
    every = Window.partitionBy()
    by_shard = Window.partitionBy("shard")
    n, votes, house = F.col("n_sources"), F.col("target"), F.col("house")
    # Rounding votes / divisor gives at most `house` seats with the first divisor and at least
    # `house` with the second, so the quotients between the two settle the rest.
    sure = F.floor(votes * F.greatest(house - n / 2, F.lit(0.0)) / F.col("votes") + 0.5)
    most = F.floor(votes * (house + n / 2) / F.col("votes") + 0.5) + 1
    seats = (
        targets.where(votes > 0)
        .withColumn("votes", F.sum("target").over(every))
        .withColumn("n_sources", F.count(F.lit(1)).over(every))
        .withColumn("blocks", F.round(F.col("votes") / block_words).cast("long"))
        .withColumn("shard", F.explode(F.expr(f"sequence(0L, greatest(0L, (blocks - 1) div {blocks_per_shard}))")))
        .withColumn("house", F.least((F.col("shard") + 1) * blocks_per_shard, F.col("blocks")))
        .withColumn("sure", F.greatest(sure - 1, F.lit(0)))
        .withColumn("open", house - F.sum("sure").over(by_shard))
        .withColumn("seat", F.explode(F.sequence(F.col("sure"), F.greatest(most, F.col("sure")))))
    )
    first = F.col("seat") == F.col("sure")  # stands for the seats a source has for sure
    rank = F.row_number().over(
        by_shard.orderBy(first, (votes / (2 * F.col("seat") - 1)).desc(), "source_key")
    )
    won = (
        seats.withColumn("won", F.when(first, F.col("sure")).when(rank <= F.col("open"), 1).otherwise(0))
        .groupBy("source_key", "shard")
        .agg(F.sum("won").alias("held"))
    )
    earlier = F.lag("held", 1, 0).over(Window.partitionBy("source_key").orderBy("shard"))
    return won.select("source_key", "shard", (F.col("held") - earlier).alias("quota"))


def _shard_beginnings(quotas: DataFrame, block_words: int) -> DataFrame:
    """Each source's quota over all shards, and where in its words each shard begins: ``shards``, at
    most MOST_SHARDS pairs of ``begin`` and ``shard``."""
    before = Window.partitionBy("source_key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum("quota").over(before), F.lit(0)) * block_words
    begun = quotas.where("quota > 0").select("source_key", "quota", F.struct(begin.alias("begin"), "shard").alias("shard"))
    return begun.groupBy("source_key").agg(F.sum("quota").alias("quota"), F.sort_array(F.collect_list("shard")).alias("shards"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    *,
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 16,
    blocks_per_shard: int = 1 << 18,
    seed: int = 42,
    carry: bool = False,
) -> DataFrame:
    """How many words the mix takes from each row of ``docs`` (doc_id, text, source).

    Sources, ordered by code point with NULL last, weigh ``weights`` in turn. Returns ``doc_id,
    size, source_size, target, taken, shard``, one row per input row: the row's words, its source's
    words and target, the words taken, repeats counted, and the shard of the mix in which they first
    stand (NULL if none are taken). ``taken`` is never above ``max_repeats`` times ``size``. A shard
    holds ``blocks_per_shard`` blocks, or more if there would be too many shards. With ``carry``, a column ``row`` holds the whole input row as a struct.

    A document's repeats are whole: all but the one where a source's last block ends are taken a
    whole number of times. NULL and empty texts have size 0 and are never taken. Rows that repeat
    a doc_id count as documents of their own. An empty table gives an empty result. Other columns
    are ignored. The same rows and seed give the same result, however Spark deals them out.
    """
    sized = docs.select(
        F.col("doc_id"),
        _source_key(F.col("source")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("place"),
        *([F.struct(*[docs[c] for c in docs.columns]).alias("row")] if carry else []),
    ).withColumn("slice", F.pmod(F.col("place"), F.lit(ORDER_SLICES)))
    if not carry:
        sized = settled(sized)  # a few numbers per document, so that texts are read once
    slices = settled(sized.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size")))
    sources = cyclic_weights(slices.groupBy("source_key").agg(F.sum("slice_size").alias("source_size")), weights)
    targets = settled(source_targets(sources, share, max_repeats))
    n_blocks = int((targets.agg(F.sum("target")).first()[0] or 0) / block_words)
    blocks_per_shard = max(blocks_per_shard, -(-n_blocks // MOST_SHARDS))
    quotas = _shard_beginnings(shard_quotas(targets, block_words, blocks_per_shard), block_words)
    limit = max_repeats * F.col("source_size")
    plan = targets.join(quotas, "source_key", "left").withColumn(
        "words", F.least(F.coalesce(F.col("quota"), F.lit(0)) * block_words, limit).cast("long")
    )
    ahead = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_start = F.col("slice_start")

    def in_slice(shard: Column, i: Column) -> Column:
        following = F.get("shards", i + 1)["begin"]
        return (shard["begin"] < slice_start + F.col("slice_size")) & (following.isNull() | (following > slice_start))

    placed = (
        slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(ahead), F.lit(0)))
        .join(plan.select("source_key", "source_size", "target", "words", "shards"), "source_key")
        .withColumn("shards", F.filter("shards", in_slice))
    )
    within = (
        Window.partitionBy("source_key", "slice")
        .orderBy("place", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start, size = F.col("start"), F.col("size")
    rounds = F.expr("words div greatest(source_size, 1)")
    rest = F.expr("words % greatest(source_size, 1)")
    taken = rounds * size + F.least(start + size, rest) - F.least(start, rest)
    begun = F.array_max(F.filter("shards", lambda shard: shard["begin"] <= start))
    return (
        sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(placed, ["source_key", "slice"])
        .withColumn("start", start + F.col("slice_start"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            taken.alias("taken"),
            F.when(taken > 0, begun["shard"]).alias("shard"),
            *(["row"] if carry else []),
        )
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it, to the nearest
    whole copy. Columns stay as they are."""
    taken = mix_sources(docs, weights, carry=True, **options)
    copies = F.round(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    return (
        taken.withColumn("copies", copies)
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
