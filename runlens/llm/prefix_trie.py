"""Find the beginnings that conversations share, as one trie over all of them.

A conversation is a sequence of turns, and a turn's key is a 128-bit hash of its role and text.
Conversations are sorted by their sequences and cut into ranges of rows, so that one beginning or one
conversation that very many share is split too. Each range numbers its turns in a dictionary and
builds a ternary search tree. All nodes with conversations outside the range lie on the paths of its
first and its last conversation. Only those are merged between ranges; all others are final.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.text import word_count
from runlens.session import work_dir

KEY_BYTES = 16
#: Nodes that a task passes on at a time, and conversation ids in one text of them.
HELD, HELD_IDS = 1 << 16, 1 << 16

NODE = (
    "node_key binary, parent_key binary, path_id long, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string, ends array<string>, first_end long"
)


def _median_order(n: int) -> Iterator[int]:
    """0 to n - 1, each range's middle before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


class TernaryTree:
    """A trie whose nodes keep their children as a binary search tree of turn numbers.

    Node 0 is the root, the empty beginning. A node's number is greater than its parent's.
    """

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self._low, self._high, self._down = [0], [0], [0]

    def _add(self, turn: int, parent: int) -> int:
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self._low, self._high, self._down):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> list[int]:
        """The nodes of the sequence's beginnings, from the root to the whole sequence."""
        node, path = 0, [0]
        for turn in turns:
            links, at = self._down, node
            while (below := links[at]) and self.turn[below] != turn:
                links, at = (self._low if turn < self.turn[below] else self._high), below
            if not below:
                below = links[at] = self._add(turn, node)
            node = below
            path.append(node)
        return path


def _path_keys(keys: bytes) -> list[bytes]:
    """A key for each beginning of a sequence of turn keys, the empty one first."""
    state = md5()
    found = [state.digest()]
    for at in range(0, len(keys), KEY_BYTES):
        state.update(keys[at : at + KEY_BYTES])
        found.append(state.copy().digest())
    return found


def _id_texts(ids: np.ndarray) -> list[str]:
    """The ids in decimal, comma-joined, in texts of a bounded length."""
    return [",".join(map(str, ids[at : at + HELD_IDS].tolist())) for at in range(0, len(ids), HELD_IDS)]


def range_nodes(conv_ids: np.ndarray, paths: list[bytes], words: list[np.ndarray], range_id: int) -> Iterator[pd.DataFrame]:
    """The nodes of some conversations, sorted by path and then by id.

    Nodes on the first and the last path have a ``node_key``, and what they hold of themselves
    (whether they are leaves, and their own savings) is left to the merge. Their numbers are sums over
    the range. A node on both paths counts once, and stands in the last path with zeros.
    """
    starts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]
    counts = np.diff([*starts, len(paths)])
    _, numbers = np.unique(np.frombuffer(b"".join(paths[i] for i in starts), f"S{KEY_BYTES}"), return_inverse=True)
    cuts = np.cumsum([0, *(len(paths[i]) // KEY_BYTES for i in starts)])
    tree, ends, node_words, edges = TernaryTree(), {}, {0: 0}, {}
    for i in _median_order(len(starts)):
        path = tree.insert(numbers[cuts[i] : cuts[i + 1]].tolist())
        ends[path[-1]] = i
        node_words.update(zip(path[1:], words[starts[i]]))
        if i in (0, len(starts) - 1):
            edges[i] = path

    n = len(tree.turn)
    least, members = [np.iinfo(np.int64).max] * n, [0] * n
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    on_edge = set().union(*edges.values())
    for node in range(n - 1, -1, -1):  # children before their parents
        if node in ends:
            i = ends[node]
            least[node] = min(least[node], int(conv_ids[starts[i]]))
            members[node] += int(counts[i])
        if node not in on_edge:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * int(node_words[node])
        if node:
            above = tree.parent[node]
            least[above] = min(least[above], least[node])
            members[above] += members[node]
            children[above] += node not in on_edge
            leaves[above] += leaves[node]
            saved[above] += saved[node]

    def ids_at(node: int) -> np.ndarray:
        i = ends.get(node)
        return conv_ids[:0] if i is None else conv_ids[starts[i] : starts[i] + counts[i]]

    edge_keys: dict[int, bytes] = {}
    rows = []
    for side, (i, path) in enumerate(sorted(edges.items())):
        keys = _path_keys(paths[starts[i]])
        for place, node in enumerate(path):
            above = keys[place - 1] if place else None
            row = (keys[place], above, 2 * range_id + side, None, tree.depth[node], None, 0, 0, 0, 0, int(node_words[node]), None, None, None)
            if node not in edge_keys:
                edge_keys[node] = keys[place]
                ids = ids_at(node)
                sums = least[node], tree.depth[node], None, members[node], children[node], leaves[node], saved[node]
                row = (*row[:3], *sums, row[10], None, _id_texts(ids), int(ids[0]) if len(ids) else None)
            rows.append(row)
    columns = [field.split()[0] for field in NODE.split(", ")]
    for node in range(n):
        if node not in on_edge:
            above = tree.parent[node]
            digest = sha256(",".join(map(str, ids_at(node).tolist())).encode()).hexdigest()
            known = edge_keys.get(above), None, least[node], tree.depth[node], None if above in on_edge else least[above]
            rows.append((None, *known, members[node], children[node], leaves[node], saved[node], None, digest, None, None))
        if len(rows) >= HELD:
            yield pd.DataFrame(rows, columns=columns, dtype=object)
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def _nodes_of_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids, paths, words, range_id = [], [], [], 0
    for batch in batches:
        if len(batch):
            range_id = int(batch["range_id"].iloc[0])
        ids.append(batch["conv_id"].to_numpy(np.int64))
        paths += [bytes(path) for path in batch["path"]]
        words += list(batch["words"])
    if paths:
        yield from range_nodes(np.concatenate(ids), paths, words, range_id)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash the texts of each node in order, holding no more than one batch of them."""
    node, state = None, None
    for batch in batches:
        for key, text in zip(batch["node_key"], batch["ends"]):
            if key != node:
                if state:
                    yield pd.DataFrame({"node_key": [node], "ends_sha256": [state.hexdigest()]})
                node, state = key, sha256(text.encode())
            else:
                state.update(b"," + text.encode())
    if state:
        yield pd.DataFrame({"node_key": [node], "ends_sha256": [state.hexdigest()]})


def _merged(edges: DataFrame) -> DataFrame:
    """Merge the nodes that ranges share: one row per ``node_key`` with final numbers."""
    nodes = edges.groupBy("node_key").agg(
        F.any_value("parent_key").alias("parent_key"),
        F.any_value("words").alias("words"),
        F.min("conv_id").alias("conv_id"),
        F.any_value("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("inner_children"),
        F.min("path_id").alias("home"),
    )
    below = nodes.groupBy(F.col("parent_key").alias("node_key")).agg(F.count(F.lit(1)).alias("edge_children"))
    n_children = F.col("inner_children") + F.coalesce("edge_children", F.lit(0))
    nodes = nodes.join(below, "node_key", "left").select(
        "node_key", "parent_key", "conv_id", "depth", "n_convs", n_children.alias("n_children"), "home",
        (n_children == 0).cast("long").alias("own_leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("own_saved"),
    )
    # Each node gives its own leaf and savings to its beginnings along one path, its home.
    onward = Window.partitionBy("path_id").orderBy(F.col("depth").desc())
    at_home = F.col("path_id") == F.col("home")

    def total(inner: str, own: str) -> Column:
        return (F.col(inner) + F.sum(F.when(at_home, F.col(own)).otherwise(0)).over(onward)).alias(inner)

    sums = (
        edges.select("node_key", "path_id", "depth", "n_leaves", "saved_tokens")
        .join(nodes.select("node_key", "home", "own_leaf", "own_saved"), "node_key")
        .select("node_key", total("n_leaves", "own_leaf"), total("saved_tokens", "own_saved"))
        .groupBy("node_key")
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    texts = (
        edges.where("first_end IS NOT NULL")
        .select("node_key", "first_end", F.posexplode("ends").alias("part", "ends"))
        .repartition("node_key")
        .sortWithinPartitions("node_key", "first_end", "part")
        .select("node_key", "ends")
    )
    digests = texts.mapInPandas(_digests, "node_key binary, ends_sha256 string")
    return nodes.join(sums, "node_key").join(digests, "node_key", "left")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's rows are ordered by turn, NULL first, and rows that share a turn by role and a
    hash of their text; all count, repeated ones too. A NULL role or text is an empty one. ``conversations``
    (conv_id) may add conversations without any turn. Rows with a NULL conv_id belong to no
    conversation and are left out. Other columns are ignored, and without conversations there are no
    nodes.

    Returns one row per node, a sequence of ``depth`` turns with which some conversation begins:

    - ``conv_id``: the smallest of its conversations, and ``parent_conv_id`` that of its parent;
    - ``n_convs`` conversations, ``n_children`` and ``n_leaves`` (childless nodes at or below it);
    - ``saved_tokens``: words that needn't be processed again, at or below it, if each node's last
      turn is processed once and not once for each of its conversations;
    - ``ends_sha256``: the hash of the ids of the conversations that end here, in order.

    A task holds the turn keys of its range, and 20 bytes for every turn of one conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.char_length(role), F.lit(":"), role, text).cast("binary"))
    one = F.struct(
        F.col("turn").isNotNull(), F.col("turn"), role.alias("role"), key.alias("key"), word_count(F.col("text")).cast("int").alias("words")
    )
    listed = turns.select("conv_id", one.alias("one"))
    if conversations is not None:
        listed = listed.union(conversations.select("conv_id", F.lit(None)))
    sequences = (
        listed.where("conv_id IS NOT NULL")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list("one")).alias("turns"))
        .select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.words").alias("words"))
    )
    spark = turns.sparkSession
    folder = work_dir(spark, "trie-nodes")
    (
        sequences.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select("*", F.spark_partition_id().alias("range_id"))
        .mapInPandas(_nodes_of_range, NODE)
        .write.parquet(folder)
    )
    nodes = spark.read.parquet(folder)
    # Two paths for each range, so this table doesn't grow with the number of conversations. Its
    # size is known once it is written, and Spark broadcasts it if it is small.
    merged_folder = work_dir(spark, "trie-edges")
    _merged(nodes.where("node_key IS NOT NULL")).write.parquet(merged_folder)
    merged = spark.read.parquet(merged_folder)

    above = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("above_id"))
    inner = nodes.where("node_key IS NULL")
    empty = F.lit(sha256(b"").hexdigest())
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return (
        inner.where("parent_key IS NULL").select(*columns)
        .union(inner.where("parent_key IS NOT NULL").join(above, "parent_key").withColumn("parent_conv_id", F.col("above_id")).select(*columns))
        .union(
            merged.join(above, "parent_key", "left")
            .withColumns({"parent_conv_id": F.col("above_id"), "ends_sha256": F.coalesce("ends_sha256", empty)})
            .select(*columns)
        )
    )
