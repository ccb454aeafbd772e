"""Repeated passages against a plain version."""

from __future__ import annotations

import random
from hashlib import sha256

import pandas as pd
from pyspark import TaskContext

from runlens.llm import passage_dedup
from tests.llm.helpers import SCHEMA, documents, same_columns_but_text


def plain(rows, window):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    order = lambda i: (i is None, i)
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(first.get(key, order(i)), order(i))
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < order(i):
                gone.update(range(at, at + window))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        out.append((str(i), len(words), len(gone), sha256(kept).hexdigest(), kept.decode()))
    return sorted(out)


def check(spark, rows, window):
    got = passage_dedup.remove_repeated_passages(documents(spark, rows), window=window).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == plain(rows, window)


def test_matches_a_plain_version(spark):
    rng = random.Random(11)
    passages = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (13, 14, 40, 12)]
    rows = []
    for i in range(120):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(60))]
        for passage in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((i, " ".join(words), "s"))
    rows += [(120, None, "s"), (121, "", "s"), (None, rows[3][1] + " x", "s"), (5, rows[6][1], "s"), rows[7], (122, "é " * 3000, "s")]
    check(spark, rows, 13)


def test_short_windows_and_odd_tables(spark):
    check(spark, [(2, "a b c d", "s"), (1, "x b c y", "s"), (3, "c d a b", "s")], 2)
    assert passage_dedup.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    assert passage_dedup.remove_repeated_passages(same_columns_but_text(spark, ["a " * 20, None])).count() == 2


def test_texts_may_be_dealt_anew_at_each_read(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(i, f"a{i} {passage} b{i}", "s") for i in range(60)]

    def dealt(batches):
        for batch in batches:
            rng = random.Random(TaskContext.get().stageId())
            places = [rng.randrange(4) for _ in rows]
            for task in batch["id"]:
                yield pd.DataFrame([r for r, place in zip(rows, places) if place == task], columns=["doc_id", "text", "source"])

    docs = spark.range(0, 4, 1, 4).mapInPandas(dealt, "doc_id long, text string, source string")
    got = passage_dedup.remove_repeated_passages(docs, window=13).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(i, 20 if i else 0) for i in range(60)]


def test_sketch_grows_with_the_text(spark):
    bits = [passage_dedup._row_bits(documents(spark, [(1, "word " * n, "s"), (2, None, "s")])) for n in (1, 100_000, 400_000)]
    assert bits == [16, 16, 18]


def test_sketch_does_not_depend_on_how_much_a_task_holds(monkeypatch):
    monkeypatch.setattr(passage_dedup, "CHUNK_WORDS", 50)
    texts = [" ".join(f"w{(i * j) % 37}" for j in range(40)) for i in range(1, 60)]

    def sketch():
        frames = passage_dedup._sketched(13, 16)(iter([pd.DataFrame({"text": texts})]))
        return {int(f["slice"][0]): f["bits"][0] for f in passage_dedup._merged(frames)}

    whole = sketch()
    monkeypatch.setattr(passage_dedup, "HELD", 40)
    assert sketch() == whole and any(any(bits) for bits in whole.values())
