"""Mixing against a plain Sainte-Lague apportionment and hand-worked targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from runlens.llm import mixing
from tests.llm.helpers import SCHEMA, documents, same_columns_but_text


def plain_seats(votes: dict[str, float], house: int) -> Counter:
    seats: Counter = Counter({k: 0 for k in votes})
    for _ in range(house):
        seats[min(votes, key=lambda k: (-votes[k] / (2 * seats[k] + 1), k))] += 1
    return seats


@pytest.mark.parametrize("seed", range(4))
def test_quotas_are_the_apportionment_of_every_prefix_of_shards(spark, seed):
    rng = random.Random(seed)
    votes = {f"s{i:02}": float(rng.choice([3, 40, 700, 5000]) + rng.randrange(50)) for i in range(rng.randrange(1, 12))}
    targets = spark.createDataFrame(list(votes.items()), "source_key string, target double")
    got = defaultdict(Counter)
    for row in mixing.shard_quotas(targets, block_words=10, blocks_per_shard=37).collect():
        assert row.quota >= 0
        got[row.shard][row.source_key] += row.quota
    blocks, held = round(sum(votes.values()) / 10), Counter()
    for shard in range(max(1, -(-blocks // 37))):
        held.update(got[shard])
        assert +held == +plain_seats(votes, min((shard + 1) * 37, blocks))


def test_targets_stop_at_the_limit_and_the_rest_is_shared_by_weight(spark):
    sources = spark.createDataFrame(
        [("sa", 10, 3.0), ("sb", 100, 1.0), ("sc", 90, 2.0)], "source_key string, source_size long, weight double"
    )
    got = {r.source_key: r.target for r in mixing.source_targets(sources, 1.5, 2).collect()}
    # 300 words: sa stops at 20, and 280 go 1 to 2, of which sc can take 180.
    assert got == pytest.approx({"sa": 20, "sb": 100, "sc": 180})


def test_mix_comes_near_its_targets_whole_and_repeatable(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randrange(1, 40)), rng.choice(["b", "a", "a", "a", None, "é"])) for i in range(400)]
    rows += [(400, None, "a"), (401, " \t\n", None), (402, "  x", "b")] + rows[:5]
    one = mixing.mix_sources(documents(spark, rows), (3, 1, 2), block_words=4).collect()
    two = mixing.mix_sources(documents(spark, rows, slices=7), (3, 1, 2), block_words=4).collect()
    assert sorted(one) == sorted(two) and len(one) == len(rows)
    taken, target = Counter(), {}
    for row in one:
        assert 0 <= row.taken <= 2 * row.size
        taken[row.target] += row.taken
        target[row.source_size] = row.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(target))
    assert all(abs(taken[t] - t) <= 8 for t in target.values())
    assert {r.doc_id: r["size"] for r in one if r.doc_id >= 400} == {400: 0, 401: 0, 402: 2}


def test_shards_hold_their_blocks(spark):
    rng = random.Random(6)
    rows = [(i, " ".join("w" * rng.randrange(1, 9)), rng.choice("aab")) for i in range(2000)]
    mix = mixing.mix_sources(documents(spark, rows), (1, 1), share=0.5, block_words=4, blocks_per_shard=100).collect()
    words = Counter()
    for row in mix:
        assert (row.shard is None) == (row.taken == 0)
        words[row.shard] += row.taken
    full = [n for shard, n in words.items() if shard is not None and shard < max(s for s in words if s is not None)]
    # A document on the edge of two shards counts for the first, once for each source.
    assert len(full) > 5 and all(abs(n - 400) <= 2 * 8 for n in full)


def test_empty_table_and_clashing_columns(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), (1, 2)).count() == 0
    docs = same_columns_but_text(spark, ["a b c", "", None, "d"])
    assert mixing.mix_sources(docs, (1,)).count() == 4
    mixed = mixing.mixed_documents(docs, (1,), block_words=1)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {0, 3}


def test_mixed_documents_repeat_whole_rows(spark):
    docs = documents(spark, [(i, "one two three four", "a" if i % 4 else "b") for i in range(80)])
    mixed = mixing.mixed_documents(docs, (1, 5), block_words=1)
    copies = {r.source: r.n for r in mixed.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert copies == {"a": 80, "b": 40}  # b stops at twice its 20 documents
