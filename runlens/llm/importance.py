"""Draw the documents that look most like a target collection, by hashed word features.

Features are words and, if wanted, pairs of neighbouring words. Each falls into a bucket by its
CRC-32. A document weighs the log ratios of its features' buckets, target against corpus, and Gumbel
noise from its id turns the highest sums into a random draw by weight.

Few words make up most of a text. The frequent ones are broadcast with their CRC states, from which a
pair's CRC goes on without its first word, and frequent pairs with their buckets. All other features
are hashed where they occur, so the bucket totals are exact whichever features are frequent.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.text import settled
from runlens.operators.ordering import completion_order

#: Bytes of texts for ``bytes.translate``: A-Z in lower case, and a blank for all other ASCII
#: characters that are neither letters nor digits.
_CLEAN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20
#: Frequent features of each length that are broadcast, and those a task counts before it forgets
#: the rare ones.
FREQUENT, COUNTED = 1 << 15, 1 << 19


def words_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text in lower case, some at a time."""
    clean = (text or b"").translate(_CLEAN)
    start = 0
    while start < len(clean):
        end = clean.find(b" ", start + PIECE)
        end = len(clean) if end < 0 else end
        yield clean[start:end].split()
        start = end


class WordStates(dict):
    """CRC states of frequent words; those of others are computed and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of frequent pairs; those of others go on from the first word's state."""

    def __init__(self, known: dict, states: WordStates, buckets: int) -> None:
        super().__init__(known)
        self._states, self._buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self._states[pair[0]]) % self._buckets


class FeatureBuckets:
    """The buckets of a text's features."""

    def __init__(self, words: list[bytes], pairs: list[tuple[bytes, bytes]], max_words: int, buckets: int) -> None:
        self.states = WordStates((word, crc32(word)) for word in words)
        known = {(a, b): crc32(b" " + b, self.states[a]) % buckets for a, b in pairs}
        self.pairs = PairBuckets(known, self.states, buckets)
        self.max_words, self.buckets = max_words, buckets

    def of_text(self, text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
        """For each piece of the text its number of words and the buckets of its features."""
        before: list[bytes] = []
        for words in words_of(text):
            found = np.fromiter(map(self.states.__getitem__, words), np.int64, len(words)) % self.buckets
            if self.max_words > 1:
                row = before + words
                pairs = np.fromiter(map(self.pairs.__getitem__, zip(row, row[1:])), np.int64, max(0, len(row) - 1))
                found, before = np.concatenate([found, pairs]), row[-1:]
            yield len(words), found


def _frequent(texts: DataFrame, max_words: int) -> list[list]:
    """The most frequent words, and pairs if ``max_words`` is 2, as far as tasks kept count."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [Counter() for _ in range(max_words)]
        for batch in batches:
            for text in batch["text"]:
                before: list[bytes] = []
                for words in words_of(text):
                    counts[0].update(words)
                    if max_words > 1:
                        row = before + words
                        counts[1].update(zip(row, row[1:]))
                        before = row[-1:]
            counts = [c if len(c) < COUNTED else Counter(dict(c.most_common(FREQUENT))) for c in counts]
        for length, found in enumerate(counts, 1):
            top = found.most_common(FREQUENT)
            features = [b" ".join(feature) if length > 1 else feature for feature, _ in top]
            yield pd.DataFrame({"length": length, "feature": features, "n": [n for _, n in top]})

    found = texts.mapInPandas(counted, "length int, feature binary, n long").groupBy("length", "feature").agg(F.sum("n").alias("n"))
    frequent = []
    for length in range(1, max_words + 1):
        top = found.where(F.col("length") == length).orderBy(F.col("n").desc(), "feature").limit(FREQUENT)
        features = [bytes(row.feature) for row in top.select("feature").collect()]
        frequent.append(features if length == 1 else [tuple(f.split(b" ")) for f in features])
    return frequent + [[]] * (2 - max_words)


def _bucket_totals(texts: DataFrame, features, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in features.value.of_text(text):
                    totals += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": held, "n": totals[held]})

    sums = texts.mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in sums.collect():  # one row per bucket
        totals[row.bucket] = row.n
    return totals


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight: a thousand times the log ratio of the
    bucket's smoothed shares of the target and of the corpus, rounded down."""
    n, in_target, in_corpus = len(target), float(target.sum()), float(corpus.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * (in_corpus + n) / ((s + 1.0) * (in_target + n)))) for t, s in zip(target.tolist(), corpus.tolist())],
        np.int64,
    )


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like ``target``.

    ``docs`` has (doc_id, text) and ``target`` (text). Words are runs of letters, digits and characters
    beyond ASCII, in lower case. Features are runs of up to ``max_words`` (1 or 2) neighbouring words.
    Returns one row per document: ``doc_id, n_features, weight, score, rank``. ``rank`` counts the
    drawn ones from the highest score, and is NULL for all others; the smaller doc_id goes first
    among equal scores, a NULL one last.

    A NULL or empty text has no features and weight 0. A NULL doc_id draws noise as an empty one.
    Repeated rows are documents of their own. Other columns are ignored. An empty target or table
    is no error; without documents the result is empty.
    """
    if max_words not in (1, 2):
        raise ValueError("max_words must be 1 or 2")
    context = docs.sparkSession.sparkContext
    texts, target_texts = (frame.select(F.col("text").cast("binary").alias("text")) for frame in (docs, target))
    features = context.broadcast(FeatureBuckets(*_frequent(texts, max_words), max_words, buckets))
    gains = context.broadcast(
        bucket_gains(_bucket_totals(target_texts, features, buckets), _bucket_totals(texts, features, buckets))
    )

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        rows = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(rows, texts):
            for n_words, found in features.value.of_text(text):
                row += n_words, len(found), gains.value[found].sum()
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    hashed = F.conv(F.substring(F.sha2(drawn_by.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / F.lit(4294967296.0))))
    scored = settled(
        docs.select("doc_id", weighed(F.col("text").cast("binary")).alias("found"))
        .select("doc_id", "found.*")
        .withColumn("score", F.col("weight") + noise)
    )
    is_open = F.col("n_words") >= min_words
    drawn = scored.where(is_open).count() * percent // 100
    ranked = completion_order(
        scored.withColumn("place", F.when(is_open, -F.col("score"))),
        ["doc_id", "n_features", "weight", "score"],
        time_col="place",
        tie_col="doc_id",
    )
    rank = F.col("sequence_number").cast("long")
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place").isNotNull() & (rank <= drawn), rank).alias("rank")
    )
