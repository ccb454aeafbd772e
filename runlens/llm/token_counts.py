"""Count the word pieces of texts under greedy longest-match splitting, without building pieces.

The vocabulary is kept as a trie with failure links. Where no longer match exists, a link leads to
the node for what is left of the word once the longest pieces before it are split off, and the
number of those pieces is stored with the link. So a word takes one step per byte, however often
its longest match has to be revised.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame

#: Words whose count a worker remembers; it forgets all of them when there are more.
REMEMBERED_WORDS = 500_000


class PieceCounter:
    """Counts pieces of words. A piece that can begin a word starts with a blank."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self._step: dict[int, int] = {}  # node and byte to node; node 0 is the root
        is_piece, above = [False], [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                node = self._step.setdefault(key, len(is_piece))
                if node == len(is_piece):
                    is_piece.append(False)
                    above.append((key >> 8, byte))
            is_piece[node] = node > 0
        self._link_all(is_piece, above)
        self._known: dict[bytes, int] = {}

    def _link_all(self, is_piece: list[bool], above: list[tuple[int, int]]) -> None:
        """Set each node's link (-1: the word cannot be split) and the pieces it splits off."""
        depth = [0] * len(above)
        for node in range(1, len(above)):
            depth[node] = depth[above[node][0]] + 1
        self._link, self._popped = [-1] * len(above), [0] * len(above)
        for node in sorted(range(1, len(above)), key=depth.__getitem__):
            if is_piece[node]:
                self._link[node], self._popped[node] = 0, 1
                continue
            parent, byte = above[node]
            at, popped = self._link[parent], self._popped[parent]
            while at >= 0 and at << 8 | byte not in self._step:
                at, popped = self._link[at], popped + self._popped[at]
            if at >= 0:
                self._link[node], self._popped[node] = self._step[at << 8 | byte], popped

    def count_word(self, word: bytes) -> int:
        """Pieces of one word; 1 if it cannot be split, as it is one unknown token then."""
        step, link, popped = self._step, self._link, self._popped
        node = count = 0
        for byte in b" " + word:
            while (further := step.get(node << 8 | byte)) is None:
                if link[node] < 0:
                    return 1
                count += popped[node]
                node = link[node]
            node = further
        while node:
            if link[node] < 0:
                return 1
            count += popped[node]
            node = link[node]
        return count

    def count(self, text: str | None) -> tuple[int, int]:
        """Words and pieces of a text."""
        words = (text or "").encode().split()
        known = self._known
        new = {word for word in set(words) if word not in known}
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = set(words)
        for word in new:
            known[word] = self.count_word(word)
        return len(words), sum(map(known.__getitem__, words))


def word_pieces(vocabulary: Iterable[str], continues: str = "##") -> list[bytes]:
    """Pieces of a vocabulary that marks those inside a word with a prefix."""
    return [
        piece.removeprefix(continues).encode() if piece.startswith(continues) else b" " + piece.encode()
        for piece in vocabulary
    ]


@lru_cache(maxsize=1)
def counter_of(path: str) -> PieceCounter:
    """The counter for a file of base64 pieces and ranks, one line each; one per worker process."""
    with open(path, "rb") as lines:
        return PieceCounter([base64.b64decode(line.split()[0]) for line in lines if line.strip()])


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words and greedy word pieces of every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a file of base64 pieces that every executor can read. Returns
    ``doc_id, n_words, n_tokens``. A text's words are split one by one; NULL and empty texts have
    none. Repeated rows are counted each, other columns are ignored, and an empty table gives an
    empty result.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = counter_of(vocabulary)
        for batch in batches:
            counts = [counter.count(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_words": [c[0] for c in counts], "n_tokens": [c[1] for c in counts]}
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(counted, f"doc_id {id_type}, n_words long, n_tokens long")
