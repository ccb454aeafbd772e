"""The whole pipeline on a small corpus that is made up for the test, from documents to packed pieces."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from runlens.llm.packing import pack_documents


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(12)
    plain = [f"w{i}" for i in range(600)]
    texts = {}
    for i in range(900):
        words = rng.choices(plain, k=rng.randrange(30, 200))
        if i % 5 == 0:  # invented insults
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["grumbok", "snarfle", "vexlings"]))
        texts[i] = words
    copies = {900 + i: texts[i * 5 + 1] for i in range(40)}
    near = {950 + i: [*texts[i * 5 + 2] * 3, "new"] for i in range(40)} | {1000 + i: texts[i * 5 + 2] * 3 for i in range(40)}
    return {i: " ".join(words) for i, words in (texts | copies | near).items()}


def test_from_documents_to_pieces(spark, corpus, scratch):
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in corpus.items()] + [(5000, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(0, 900) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()

    kept = {row.doc_id for row in pieces}
    toxic = {i for i in range(0, 900, 5)}
    assert len(kept & toxic) <= 2
    pairs = [(i * 5 + 1, 900 + i) for i in range(40)] + [(950 + i, 1000 + i) for i in range(40)]
    assert all(not {a, b} <= kept for a, b in pairs)  # one of each pair of copies at most

    # Every document comes whole, as often as the mix takes it.
    lengths = {}
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    alone = pack_documents(spark.createDataFrame([(i, corpus[i]) for i in kept if i in corpus], "doc_id long, text string"), tokenizer)
    for row in alone.collect():
        lengths[row.doc_id] = lengths.get(row.doc_id, 0) + row.length
    packed, places = {}, {}
    for row in pieces:
        packed[row.doc_id] = packed.get(row.doc_id, 0) + row.length
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert all(packed[i] in (n, 2 * n) for i, n in lengths.items())
    for parts in places.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096


def test_stages_keep_columns_and_take_empty_tables(spark, scratch):
    empty = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], empty).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
    docs = spark.createDataFrame([(1, "one text", "en", "a", 8), (2, None, None, None, None)], empty)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
