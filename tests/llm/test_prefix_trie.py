"""The conversation trie against one that is built from plain tuples."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from runlens.llm.prefix_trie import TernaryTree, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    found = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        joined = ",".join(map(str, sorted(ends[node])))
        found.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node],
            sum(not children[x] for x in below), saved, sha256(joined.encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def rows_of(conversations):
    return [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]


def result(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


def test_equals_plain_trie_over_many_ranges(spark):
    rng = random.Random(3)
    said = [("user", "a b c"), ("assistant", "a b c"), ("user", "d"), ("assistant", ""), ("", "e f")]
    conversations = {c: [rng.choice(said) for _ in range(rng.randrange(7))] for c in range(300)}
    conversations |= {c: [said[0], said[1]] for c in range(300, 700)}  # one that very many repeat
    conversations[999] = [rng.choice(said) for _ in range(300)]
    frame = spark.createDataFrame(rows_of(conversations), SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # eight ranges, that share beginnings
    try:
        assert result(prefix_trie(frame, ids)) == plain_trie(conversations)
    finally:
        spark.conf.set(coalesce, before)


def test_odd_rows(spark):
    rows = [
        (1, None, None, None), (1, 2, "user", "x y"), (1, 2, "user", "x y"),
        (2, 0, "", ""), (None, 0, "user", "left out"),
    ]
    frame = spark.createDataFrame([(*r, "k", 1, b"p") for r in rows], f"{SCHEMA}, key string, depth int, path binary")
    expected = {1: [("", ""), ("user", "x y"), ("user", "x y")], 2: [("", "")]}
    assert result(prefix_trie(frame)) == plain_trie(expected)
    assert prefix_trie(frame.limit(0)).count() == 0
    assert result(prefix_trie(frame.limit(0), spark.createDataFrame([(5,)], "conv_id long"))) == plain_trie({5: []})


def test_tree_keeps_each_beginning_once():
    tree = TernaryTree()
    paths = [tree.insert(turns) for turns in ([2, 1], [1], [3, 1], [2, 5], [2, 1])]
    assert paths[0] == paths[4] and paths[0][1] == paths[3][1]
    assert len(tree.turn) == 7 and np.all(np.array(tree.parent[1:]) < np.arange(1, 7))
