"""Find near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is cut into 32 segments of two bits, and each segment is mapped to its number of set
bits. The Manhattan distance between two such count vectors is never above the number of differing
bits. So the vectors are joined on a grid, close vectors are kept, and the bits are compared last.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.components import connected_components
from runlens.llm.text import settled

SEGMENTS = 32
#: The lower bit of every segment.
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's 64-bit SimHash as a signed number; 0 if it has no word.

    A-Z are lower-cased. Each run of ``shingle_words`` words, joined by blanks, is hashed with
    XXH64 and seed 42, repeats included; a shorter text is one shingle. A bit is set if it is set
    in over half the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[shingle_words - 1 :] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for some in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return of_texts(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def segment_counts(bits: Column) -> Column:
    """The count vector in one number: segments with 0, 1 and 2 set bits become 00, 01 and 11.

    The Manhattan distance of two vectors is then the number of bits in which they differ.
    """
    upper = F.shiftrightunsigned(bits, 1)
    some = bits.bitwiseOR(upper).bitwiseAND(F.lit(LOW_BITS))
    both = bits.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(max_bits: int) -> list[int]:
    """One grid per choice of three blocks of segments, as the bits that make up its cells.

    The segments are dealt into ``max_bits + 3`` blocks. A Manhattan distance of ``max_bits``
    touches at most ``max_bits`` blocks, so two close vectors agree on at least three whole blocks
    and share a cell of that grid.
    """
    blocks = [0] * (max_bits + 3)
    for segment in range(SEGMENTS):
        blocks[segment % len(blocks)] |= 3 << (2 * segment)
    return [_signed(a | b | c) for a, b, c in combinations(blocks, 3)]


def _differing(x: Column, y: Column) -> Column:
    return F.bit_count(x.bitwiseXOR(y))


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a < b`` of the distinct fingerprints in ``prints`` (bits) that differ in at most
    ``max_bits`` bits."""
    grids = F.array(*[F.struct(F.lit(i).alias("grid"), F.lit(m).alias("mask")) for i, m in enumerate(grid_masks(max_bits))])
    cells = (
        prints.select("bits", segment_counts(F.col("bits")).alias("counts"))
        .select("bits", "counts", F.explode(grids).alias("g"))
        .select("bits", "counts", "g.grid", F.col("counts").bitwiseAND(F.col("g.mask")).alias("cell"))
    )
    x, y = cells.alias("x"), cells.alias("y")
    close = (
        (F.col("x.grid") == F.col("y.grid"))
        & (F.col("x.cell") == F.col("y.cell"))
        & (F.col("x.bits") < F.col("y.bits"))
        & (_differing(F.col("x.counts"), F.col("y.counts")) <= max_bits)
        & (_differing(F.col("x.bits"), F.col("y.bits")) <= max_bits)
    )
    return x.join(y, close).select(F.col("x.bits").alias("a"), F.col("y.bits").alias("b")).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``near_duplicates`` as ``doc_id, text_hash, bits, root, component_id``.

    ``root`` is the group's smallest fingerprint. It tells groups apart whatever their doc_ids are.
    """
    rows = settled(
        docs.select(
            "doc_id",
            fingerprint_column(F.col("text"), shingle_words).alias("bits"),
            F.xxhash64("text").alias("text_hash"),
        )
    )
    prints = settled(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_fingerprints(prints, max_bits)).withColumnRenamed("node", "bits")
    grouped = prints.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Written first, so that the join below may split a fingerprint that very many rows share.
    named = settled(grouped.join(firsts, "root").select("bits", "root", "component_id"))
    return rows.join(named, "bits")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose fingerprints are linked.

    Two fingerprints are linked when at most ``max_bits`` of their bits differ, and groups are what
    links connect. Returns one row per input row: ``doc_id, fingerprint, component_id, text_hash``.
    ``fingerprint`` has 16 hex digits, ``component_id`` is the group's smallest doc_id (NULL if it has none), and
    ``text_hash`` tells apart rows that repeat a doc_id. NULL and empty texts have fingerprint 0 and
    are linked like others. Equal fingerprints are joined once, however many rows share them. Other
    columns are ignored; an empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "text_hash"
    )


def drop_near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` from each group of ``near_duplicates``, with all its columns: the one
    with the smallest doc_id, or one without if none has any. Of rows that repeat that doc_id, one
    stays."""
    order = F.struct(F.col("doc_id").isNull().alias("is_null"), "doc_id", "text_hash")
    stays = _grouped(docs, shingle_words, max_bits).groupBy("root").agg(F.min(order).alias("stays"))
    kept = stays.select(F.col("stays.doc_id").alias("kept_id"), F.col("stays.text_hash").alias("kept_hash"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").groupBy("doc_id", "text_hash").agg(F.first("row").alias("row")).select("row.*")
