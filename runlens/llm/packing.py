"""Pack tokenized documents into training sequences of a fixed length, by a genetic algorithm.

Documents longer than a sequence are cut; every other piece stays whole. The pieces are dealt into
shards of a few thousand. On each shard, several islands evolve packings of their own: a child takes
whole well-filled sequences from one parent, drops from the other parent every sequence that shares
a piece with them, and fits the displaced pieces where they fit best. After each epoch an island
passes its best packing to the next island.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.text import settled

#: Pieces per shard, on average.
SHARD_PIECES = 8192
ISLANDS, EPOCHS = 2, 2
POPULATION, CHILDREN = 4, 12
#: Encoded words that a worker remembers; it forgets all of them when there are more.
REMEMBERED_WORDS = 1_200_000


class WordEncoder:
    """Token ids of texts, as packed little-endian 32-bit numbers.

    For tokenizers that drop white space and split words between letters and punctuation: each
    word is encoded once, apart from the full stops and commas behind it, and remembered. Some
    letters end in a combining mark when they are normalised, which then belongs to the stop.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        self._ends_apart: dict[str, bool] = {}
        suffix = json.loads(self._tokenizer.to_str())["model"].get("end_of_word_suffix")
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        if suffix:
            self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, text: str | None) -> bytes:
        words = (text or "").encode().split()
        new = {word for word in set(words) if word not in self._known}
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known, new = {}, set(words)
        if new:
            self._learn(new)
        return b"".join(map(self._known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        parts = {word: self._without_stop(word) for word in words}
        new = [part.decode() for part in {part for pair in parts.values() for part in pair} if part not in self._known]
        letters = [part for part in new if part.isalpha()]
        others = [part for part in new if not part.isalpha()]
        # Words of letters are encoded in one text, which is several times faster, and told apart
        # by the tokens that end a word. A few letters break a word when they are normalised.
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
        if len(ends) == len(letters):
            packed = ids.tobytes()
            for part, start, end in zip(letters, [0, *ends.tolist()], ends.tolist()):
                self._known[part.encode()] = packed[start:end]
        else:
            others = new
        found = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self._known.update((part.encode(), array("I", x.ids).tobytes()) for part, x in zip(others, found))
        self._known.update((word, self._known[stem] + self._known[stop]) for word, (stem, stop) in parts.items())

    def _without_stop(self, word: bytes) -> tuple[bytes, bytes]:
        stem = word.rstrip(b".,")
        return (stem, word[len(stem) :]) if self._is_apart(stem.decode()[-1:]) else (word, b"")

    def _is_apart(self, last: str) -> bool:
        """Whether a character is a letter or digit to its end, also when normalised."""
        if last not in self._ends_apart:
            normalizer = self._tokenizer.normalizer
            normal = normalizer.normalize_str(last) if normalizer else last
            self._ends_apart[last] = last.isalnum() and normal[-1:].isalnum()
        return self._ends_apart[last]


@lru_cache(maxsize=1)
def encoder_of(path: str) -> WordEncoder:
    """One encoder per worker process, kept from task to task."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, *, capacity: int, end_id: int) -> DataFrame:
    """Cut every row of ``docs`` (doc_id, text) into pieces of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``. Returns ``doc_id, piece, start, length,
    ids_crc32``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    step, end = 4 * capacity, array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = encoder.encode(text) + end
                rows += [
                    (doc_id, i, at // 4, len(ids[at : at + step]) // 4, crc32(ids[at : at + step]))
                    for i, at in enumerate(range(0, len(ids), step))
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


class _Bins:
    """Open sequences by free room, with the tightest fit found by one bit search."""

    def __init__(self, capacity: int, free: np.ndarray) -> None:
        self.capacity, self.count = capacity, len(free)
        self.by_free: dict[int, list[int]] = {}
        self.mask = 0
        for i, room in enumerate(free.tolist()):
            self._put(i, room)

    def _put(self, i: int, room: int) -> None:
        if room:
            self.by_free.setdefault(room, []).append(i)
            self.mask |= 1 << room

    def fit(self, size: int) -> int:
        """Place a piece where it leaves the least room, or in a new sequence."""
        if above := self.mask >> size:
            room = size + (above & -above).bit_length() - 1
            open_here = self.by_free[room]
            i = open_here.pop()
            if not open_here:
                self.mask ^= 1 << room
        else:
            i, room = self.count, self.capacity
            self.count += 1
        self._put(i, room - size)
        return i


def best_fit(sizes: np.ndarray, order: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece when pieces are fitted in ``order``."""
    bins, packing = _Bins(capacity, np.empty(0, np.int64)), np.empty(len(sizes), np.int64)
    packing[order] = [bins.fit(size) for size in sizes[order].tolist()]
    return packing


def quality(packing: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences first; then more uneven ones, whose room is in few places."""
    fill = np.bincount(packing, sizes)
    return -len(fill), float(((fill / capacity) ** 2).sum())


def cross(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of two packings: well-filled sequences of ``other`` put whole into ``one``."""
    fill = np.bincount(other, sizes)
    chosen = (fill >= np.median(fill)) & (rng.random(len(fill)) < 0.5)
    injected = chosen[other]
    broken = np.zeros(one.max() + 1, bool)
    broken[one[injected]] = True
    displaced = np.flatnonzero(broken[one] & ~injected)
    kept = ~broken[one]
    child = np.where(kept, one, one.max() + 1 + other)
    child[displaced] = -1
    placed = np.flatnonzero(child >= 0)
    _, child[placed] = np.unique(child[placed], return_inverse=True)
    bins = _Bins(capacity, capacity - np.bincount(child[placed], sizes[placed]).astype(np.int64))
    displaced = displaced[np.argsort(-sizes[displaced], kind="stable")]
    child[displaced] = [bins.fit(size) for size in sizes[displaced].tolist()]
    return child


def evolve(sizes: np.ndarray, capacity: int, elites: list[np.ndarray], seed: int) -> np.ndarray:
    """The best packing that an island finds, starting from ``elites`` and packings of its own.

    It stops early at a packing with as few sequences as the sum of all sizes allows.
    """
    rng = np.random.default_rng(seed)
    least = -(-int(sizes.sum()) // capacity)
    ranked = [*elites, best_fit(sizes, np.argsort(-sizes, kind="stable"), capacity)]
    key = lambda packing: quality(packing, sizes, capacity)
    ranked.sort(key=key, reverse=True)
    if -key(ranked[0])[0] <= least:
        return ranked[0]
    while len(ranked) < POPULATION:
        ranked.append(best_fit(sizes, np.argsort(-sizes * rng.uniform(0.8, 1.0, len(sizes))), capacity))
    for _ in range(CHILDREN):
        one, other = rng.choice(len(ranked), 2, replace=False)
        ranked.append(cross(ranked[one], ranked[other], sizes, capacity, rng))
        ranked.sort(key=key, reverse=True)
        ranked.pop()
        if -key(ranked[0])[0] <= least:
            break
    return ranked[0]


def _evolved(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """One epoch on every island of (shard, island, sizes, elites)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [
                evolve(np.asarray(sizes, np.int64), capacity, [np.asarray(x, np.int64) for x in elites], hash((shard, island, epoch)) % 2**32)
                for shard, island, sizes, elites in zip(batch["shard"], batch["island"], batch["sizes"], batch["elites"])
            ]
            yield batch[["shard", "island", "sizes"]].assign(best=best)

    return islands.mapInPandas(run, "shard long, island int, sizes array<long>, best array<long>")


def _migrated(islands: DataFrame) -> DataFrame:
    """Hand each island its own best packing and that of the island before it."""
    after = F.transform(F.sequence(F.lit(0), F.lit(1)), lambda step: ((F.col("island") + step) % ISLANDS).cast("int"))
    return (
        islands.withColumn("island", F.explode(after))
        .groupBy("shard", "island")
        .agg(F.first("sizes").alias("sizes"), F.sort_array(F.collect_list("best")).alias("elites"))
    )


def _offsets(islands: DataFrame, capacity: int) -> DataFrame:
    """Each shard's best packing, as the sequence and the place there of each piece."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bins, offsets = [], []
            for sizes, elites in zip(batch["sizes"], batch["elites"]):
                sizes = np.asarray(sizes, np.int64)
                best = max((np.asarray(x, np.int64) for x in elites), key=lambda x: quality(x, sizes, capacity))
                order = np.argsort(best, kind="stable")
                ends = np.cumsum(sizes[order])
                starts = ends - sizes[order]
                first = np.r_[True, np.diff(best[order]) > 0]
                offset = np.empty_like(sizes)
                offset[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
                bins.append(best)
                offsets.append(offset)
            yield pd.DataFrame({"shard": batch["shard"], "bins": bins, "offsets": offsets})

    return islands.mapInPandas(place, "shard long, bins array<long>, offsets array<long>")


def pack_documents(docs: DataFrame, tokenizer: str, *, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. Returns one row per
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. ``piece`` counts from 0,
    ``start`` is the number of the document's ids before it, ``ids_crc32`` the checksum of its ids as
    little-endian 32-bit numbers, and ``offset`` its place in the sequence, without gaps from 0.

    NULL and empty texts are documents of one token, ``end_id``. Rows that repeat a doc_id are
    packed as documents of their own. Other columns are ignored; an empty table gives an empty
    result.
    """
    pieces = settled(
        token_pieces(docs, tokenizer, capacity=capacity, end_id=end_id).withColumn("row_id", F.monotonically_increasing_id())
    )
    full = F.col("length") == capacity  # such a piece is a sequence by itself
    n_shards = pieces.where(~full).count() // SHARD_PIECES + 1
    shards = (
        pieces.where(~full)
        .groupBy(F.pmod(F.xxhash64("row_id"), F.lit(n_shards)).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("row_id", *[c for c in pieces.columns if c != "row_id"]))).alias("pieces"))
    )
    islands = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("pieces.length").alias("sizes"),
        F.array().cast("array<array<long>>").alias("elites"),
    )
    for epoch in range(EPOCHS):
        islands = _migrated(_evolved(islands, capacity, epoch))
    packed = (
        shards.join(_offsets(islands.where("island = 0"), capacity), "shard")
        .select("shard", F.inline(F.arrays_zip("pieces", "bins", "offsets")))
        .select("pieces.*", (F.shiftleft("shard", 24) + F.col("bins")).alias("sequence_id"), F.col("offsets").alias("offset"))
    )
    alone = pieces.where(full).withColumns({"sequence_id": -1 - F.col("row_id"), "offset": F.lit(0).cast("long")})
    return packed.unionByName(alone).drop("row_id")
