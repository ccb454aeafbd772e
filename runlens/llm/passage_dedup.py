"""Remove passages that an earlier document holds too, to the word.

A window is a run of ``window`` words. First, each task sketches the word runs that anchor its
windows: equal windows have equal anchors. The merged count-min sketch may count an anchor too often,
never too rarely. So only windows whose anchor it has seen twice can repeat, and only those are
grouped exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from hashlib import sha256
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

#: Words of an anchor, the run with the smallest hash within a window.
ANCHOR = 6
#: The sketch has ROWS rows of counters, cut into slices of up to 2**SLICE_BITS that are merged each
#: in a task. Counters stop at two, and two means repeated. There is a counter in a row for every
#: COUNTED_BYTES of text, up to 2**MOST_ROW_BITS. A worker holds one bit for each counter: 256 MB at
#: most. Text beyond some 30 GB makes more windows pass that don't repeat, which costs time but
#: changes no result.
ROWS, COUNTED_BYTES, MOST_ROW_BITS, SLICE_BITS = 2, 8, 30, 24
#: Words that are hashed at a time.
CHUNK_WORDS = 1 << 18
#: Anchors or windows that a task holds before it passes them on, and texts that it rebuilds at a time.
HELD, HELD_TEXTS = 1 << 21, 256

_PRIME = np.uint64(0x9E3779B185EBCA87)
_PRIMES = (np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def run_hashes(words: np.ndarray, n: int, prime: np.uint64) -> np.ndarray:
    """A hash of every run of ``n`` words, from the words' hashes."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        total = total * prime + words[i : i + len(total)]
    return _mixed(total)


class WordWindows:
    """The windows of some documents: ``row`` and ``place`` tell where each begins."""

    def __init__(self, texts: list[list[bytes]], window: int) -> None:
        words = np.array([xxh3_64_intdigest(w) for text in texts for w in text], np.uint64)
        sizes = np.array([len(text) for text in texts], np.int64)
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(texts)), sizes)
        self._whole = np.flatnonzero(np.arange(len(words)) + window <= ends[row])
        self.row = row[self._whole]
        self.place = self._whole - (ends - sizes)[self.row]
        self._words, self._window = words, window

    def anchors(self) -> np.ndarray:
        size = min(ANCHOR, self._window)
        runs = run_hashes(self._words, size, _PRIME)
        n = max(0, len(self._words) - self._window + 1)
        least = runs[:n]
        for i in range(1, self._window - size + 1):
            least = np.minimum(least, runs[i : i + n])
        return least[self._whole]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of each window."""
        first, second = (run_hashes(self._words, self._window, prime) for prime in _PRIMES)
        return first[self._whole], second[self._whole]


def _chunks(texts: pd.Series) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Split texts into words, some at a time, with the number of texts before them."""
    start, words, n = 0, [], 0
    for i, text in enumerate(texts):
        words.append((text or "").encode().split())
        n += len(words[-1])
        if n >= CHUNK_WORDS:
            yield start, words
            start, words, n = i + 1, [], 0
    if words:
        yield start, words


def _held(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Join small parts into ones of about HELD rows, so that a task's memory doesn't grow with it."""
    some, n = [], 0
    for part in parts:
        some.append(part)
        n += len(part[0])
        if n >= HELD:
            yield [np.concatenate(column) for column in zip(*some)]
            some, n = [], 0
    if some:
        yield [np.concatenate(column) for column in zip(*some)]


def _row_bits(docs: DataFrame) -> int:
    """The base-2 logarithm of the counters in a row of the sketch, by the length of all texts."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max((n_bytes // COUNTED_BYTES).bit_length(), 16), MOST_ROW_BITS)


def _counters(anchors: np.ndarray, row_bits: int) -> list[np.ndarray]:
    """Each anchor's counter in each row of the sketch, numbered over all rows."""
    shift = np.uint64(64 - row_bits)
    return [((_mixed(anchors * prime) >> shift).astype(np.uint32) + np.uint32(i << row_bits)) for i, prime in enumerate(_PRIMES[:ROWS])]


def _packed(numbers: np.ndarray) -> bytes:
    """Sorted numbers as the compressed steps between them, most of which fit a byte."""
    return compress(np.diff(numbers, prepend=np.uint32(0)).astype(np.uint32).tobytes(), 1)


def _unpacked(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(decompress(steps), np.uint32), dtype=np.uint32)


def _sketched(window: int, row_bits: int) -> Callable:
    """Sketch a task's texts: the numbers of counters at one, and at two, in each slice."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for _, texts in _chunks(batch["text"]):
                found = WordWindows(texts, window)
                anchors = found.anchors()
                # Neighbouring windows share one occurrence of their anchor.
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (found.row[1:] != found.row[:-1])
                yield tuple(_counters(anchors[new], row_bits))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for seen in _held(counted(batches)):
            counters, counts = np.unique(np.concatenate(seen), return_counts=True)
            slices = counters >> np.uint32(SLICE_BITS)
            for part in np.unique(slices):
                own = slices == part
                inside = counters[own] - (np.uint32(part) << np.uint32(SLICE_BITS))
                one, two = _packed(inside[counts[own] == 1]), _packed(inside[counts[own] > 1])
                yield pd.DataFrame({"slice": [int(part)], "one": [one], "two": [two]})

    return sketch


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up sketches as they come in; yield the bits of the counters that reach two."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, one, two in zip(batch["slice"], batch["one"], batch["two"]):
            counts = sums.setdefault(part, np.zeros(1 << SLICE_BITS, np.uint8))
            one, two = _unpacked(one), _unpacked(two)
            counts[one] = np.minimum(counts[one] + 1, 2)
            counts[two] = 2
    for part, counts in sums.items():
        yield pd.DataFrame({"slice": [part], "bits": [np.packbits(counts == 2, bitorder="little").tobytes()]})


def repeated_counters(docs: DataFrame, window: int, row_bits: int) -> np.ndarray:
    """The merged sketch of all texts, as one bit for each counter: whether it reached two."""
    sketches = docs.select("text").mapInPandas(_sketched(window, row_bits), "slice int, one binary, two binary")
    size = 1 << (SLICE_BITS - 3)
    slices = max(1, ROWS << row_bits >> SLICE_BITS)
    bits = np.zeros(slices * size, np.uint8)
    for row in sketches.repartition(slices, "slice").mapInPandas(_merged, "slice int, bits binary").toLocalIterator():
        bits[row.slice * size : (row.slice + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return bits


def _suspects(docs: DataFrame, window: int, repeated, row_bits: int) -> DataFrame:
    """The windows that may repeat: ``key, more, order_id, text_key, run``.

    Where texts that a task holds at once have a window in common, all but the first of them are
    settled: they lose it. The others are open, so that few rows ask about a window, however many
    documents hold it. Both come from one read: which texts a task holds may differ from read to
    read, and a window must not be taken for settled by one and for open by the other.

    An open window has its hash in ``key`` and half of a second one in the upper half of ``more``, and
    ``run`` is 0. Settled ones come as runs of ``run`` windows at neighbouring places, with a key that
    spreads them. The lower half of ``more`` is the place, or the run's first.
    """

    def found_in(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        bits = repeated.value
        for batch in batches:
            ids, text_keys = batch["order_id"].to_numpy(), batch["text_key"].to_numpy()
            for start, texts in _chunks(batch["text"]):
                found = WordWindows(texts, window)
                passed = np.ones(len(found.row), bool)
                for counter in _counters(found.anchors(), row_bits):
                    passed &= (bits[counter >> np.uint32(3)] >> (counter & np.uint32(7)).astype(np.uint8) & 1).astype(bool)
                first, second = found.keys()
                row = start + found.row[passed]
                more = (second[passed] & np.uint64(0xFFFFFFFF00000000)) | found.place[passed].astype(np.uint64)
                yield first[passed].view(np.int64), more.view(np.int64), ids[row], text_keys[row]

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, more, ids, text_keys in _held(found_in(batches)):
            order = np.lexsort((ids, more >> 32, key))
            same = np.r_[False, (np.diff(key[order]) == 0) & (np.diff(more[order] >> 32) == 0)][: len(order)]
            group_start = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
            settled = np.zeros(len(order), bool)
            settled[order] = ids[order] > ids[order][group_start]
            left = ~settled
            yield pd.DataFrame({"key": key[left], "more": more[left], "order_id": ids[left], "text_key": text_keys[left], "run": 0})
            if settled.any():
                place, ids, text_keys = more[settled] & 0xFFFFFFFF, ids[settled], text_keys[settled]
                new = np.r_[True, (np.diff(place) != 1) | (np.diff(ids) != 0) | (np.diff(text_keys) != 0)]
                starts = np.flatnonzero(new)
                run = np.diff(np.r_[starts, len(new)])
                place, ids, text_keys = place[starts], ids[starts], text_keys[starts]
                yield pd.DataFrame({"key": ids ^ text_keys, "more": place, "order_id": ids, "text_key": text_keys, "run": run})

    return docs.mapInPandas(suspects, "key long, more long, order_id long, text_key long, run int")


def _shrunk(texts: pd.Series) -> pd.Series:
    """Whole texts compressed, which take up a third less of a shuffle than its own compression leaves."""
    shrink = ZstdCompressor(level=1).compress
    return pd.Series([shrink((text or "").encode()) for text in texts], dtype="object")


def kept_words(words: list[bytes], runs: np.ndarray | None, window: int) -> list[bytes]:
    """The words that no window of ``runs`` covers.

    A run has its first window's place in the lower half, and in the upper half how many windows
    begin there and right after it; 0 counts as 1.
    """
    if runs is None or not len(runs):
        return words
    runs = np.asarray(runs, np.int64)
    places = runs & 0xFFFFFFFF
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + np.maximum(runs >> 32, 1) - 1 + window, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def remove_repeated_passages(docs: DataFrame, *, window: int = 13) -> DataFrame:
    """Remove from every row of ``docs`` (doc_id, text) what earlier documents hold too.

    A word goes if it lies in a run of ``window`` words that also begins in a document with a smaller
    doc_id. Runs are judged on the texts as they are, not on what is left of them. Returns one row
    per input row: ``doc_id, n_words, n_removed, kept_sha256, kept_text``, with the words that stay
    joined by blanks.

    doc_id is a whole number; a NULL one counts as larger than all others. NULL, empty and short
    texts lose nothing. Rows that share a doc_id take nothing from each other. Other columns are
    ignored; an empty table gives an empty result. Write ``docs`` first if it comes out of a shuffle:
    a task that is repeated after a lost executor must find its rows in the same order.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(sys.maxsize)).alias("order_id"),
        F.xxhash64("text").alias("text_key"),
        "text",
    )
    row_bits = _row_bits(docs)
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_counters(rows, window, row_bits))
    same_window = Window.partitionBy("key", F.shiftright("more", 32))  # a row or few from each task
    is_open = F.col("run") == 0
    place = F.col("more").bitwiseAND(F.lit(0xFFFFFFFF))
    runs = (
        _suspects(rows.drop("doc_id"), window, repeated, row_bits)
        .withColumn("first_id", F.min(F.when(is_open, F.col("order_id"))).over(same_window))
        .where(~is_open | (F.col("order_id") > F.col("first_id")))
        .groupBy("order_id", "text_key")
        .agg(F.collect_set(F.shiftleft(F.col("run").cast("long"), 32).bitwiseOR(place)).alias("runs"))
    )

    def without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grown = ZstdDecompressor().decompress
        for batch in batches:
            for start in range(0, len(batch), HELD_TEXTS):
                some = batch.iloc[start : start + HELD_TEXTS]
                n_words, n_removed, texts = [], [], []
                for text, runs in zip(some["text"], some["runs"]):
                    words = grown(text).split()
                    kept = kept_words(words, runs, window)
                    n_words.append(len(words))
                    n_removed.append(len(words) - len(kept))
                    texts.append(b" ".join(kept))
                yield pd.DataFrame(
                    {
                        "doc_id": some["doc_id"],
                        "n_words": n_words,
                        "n_removed": n_removed,
                        "kept_sha256": [sha256(x).hexdigest() for x in texts],
                        "kept_text": [x.decode() for x in texts],
                    }
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        rows.withColumn("text", F.pandas_udf(_shrunk, "binary")("text"))
        .join(runs, ["order_id", "text_key"], "left")
        .select("doc_id", "text", "runs")
        .mapInPandas(without, f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string, kept_text string")
    )
