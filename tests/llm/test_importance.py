"""The draw by importance against a plain version of the same rule."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from runlens.llm import importance
from runlens.llm.importance import draw_like_target
from tests.llm.helpers import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, max_words):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:]) if max_words > 1]


def plain(docs, target, max_words, buckets, percent=10, min_words=20):
    def total(texts):
        return Counter(crc32(f.encode()) % buckets for t in texts for f in features(t, max_words)[1])

    corpus, wanted = total(t for _, t in docs), total(target)
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    found = []
    for doc_id, text in docs:
        words, own = features(text, max_words)
        weight = 0
        for f in own:
            b = crc32(f.encode()) % buckets
            weight += math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append([doc_id, len(own), weight, score, None, len(words)])
    eligible = sorted((r for r in found if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in found), key=str)


@pytest.mark.parametrize("max_words", [1, 2])
def test_equals_plain_version(spark, monkeypatch, max_words):
    monkeypatch.setattr(importance, "FREQUENT", 3)  # most features are rare ones
    monkeypatch.setattr(importance, "PIECE", 64)  # texts are read in many pieces
    rng = random.Random(5)
    words = ["The", "cat", "Ärger", "x1", "naïve", "dog", "ÉCLAIR", "it"]
    texts = [", ".join(rng.choices(words, [30, 9, 5, 5, 2, 2, 1, 1], k=rng.randrange(60))) for _ in range(200)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(1000, None), (1001, ""), (None, " ".join(words * 5)), (1002, "--- !")]
    target = ["the dog, the DOG", None, "éclair Ärger"]
    frame = documents(spark, [(i, t, None) for i, t in docs])
    found = draw_like_target(frame, spark.createDataFrame([(t,) for t in target], "text string"), max_words=max_words, buckets=97)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain(docs, target, max_words, 97)


def test_empty_tables_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a " * 30, 9, 9)] * 20, "doc_id long, text string, score int, place int")
    empty = frame.limit(0)
    assert draw_like_target(empty, empty).count() == 0
    ranks = [row["rank"] for row in draw_like_target(frame, empty).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 20
