"""Toxicity scores on made-up texts, by held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from runlens.llm import toxicity
from tests.llm.helpers import SCHEMA, documents, same_columns_but_text

LABELS = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def corpus():
    """Made up: a fifth of the texts hold invented insults; half of all texts are labelled."""
    rng = random.Random(7)
    plain = [f"w{i}" for i in range(400)]
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 5 == 0
        words = rng.choices(plain, k=rng.randrange(20, 120))
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["Grumbok", "snarfle,", "vexlings"]))
        rows.append((i, " ".join(words), "s"))
        if i % 2 or toxic and i % 3:
            labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_texts_are_told_apart(spark, corpus):
    rows, labels = corpus
    got = toxicity.score_toxicity(documents(spark, rows), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out]
    assert 250 < len(held) < 500
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in held]) > 0.98


def test_model_does_not_depend_on_partitions(spark, corpus, monkeypatch):
    monkeypatch.setattr(toxicity, "GROUP_TEXTS", 400)
    rows, labels = corpus
    known = spark.createDataFrame(labels, LABELS)
    few, many = (
        {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, rows, slices=n), known).collect()} for n in (1, 60)
    )
    assert few == pytest.approx(many, abs=1e-6)


def test_held_out_labels_are_never_used(spark, corpus):
    rows, labels = corpus
    docs = documents(spark, rows[:300])
    held = {r.doc_id for r in docs.select("doc_id", toxicity.is_held_out(docs.doc_id).alias("h")).where("h").collect()}
    turned = [(i, 1 - t if i in held else t) for i, t in labels]
    one, two = (
        {r.doc_id: r.score for r in toxicity.score_toxicity(docs, spark.createDataFrame(x, LABELS)).collect()}
        for x in (labels, turned)
    )
    assert one == pytest.approx(two)


def test_odd_tables(spark):
    labels = spark.createDataFrame([(0, 1), (1, None), (None, 1)], LABELS)
    assert toxicity.score_toxicity(spark.createDataFrame([], SCHEMA), labels).count() == 0
    docs = same_columns_but_text(spark, ["", None, "x " * 50000, "x"])
    scores = toxicity.score_toxicity(docs.union(docs), spark.createDataFrame([], LABELS)).collect()
    assert len(scores) == 8 and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.drop_toxic(docs, labels, threshold=1.1).columns == docs.columns
