"""Piece counts against plain greedy splitting and a public implementation of it."""

from __future__ import annotations

import base64

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from runlens.llm import token_counts
from tests.llm.helpers import SCHEMA, documents, same_columns_but_text

LETTERS = "abc"


def vocabulary_strategy():
    piece = st.text(LETTERS, min_size=1, max_size=5)
    return st.lists(st.one_of(piece, piece.map("##".__add__)), min_size=1, max_size=25, unique=True)


@settings(max_examples=400, deadline=None)
@given(vocabulary_strategy(), st.lists(st.text(LETTERS + "d", min_size=1, max_size=12), max_size=5))
def test_counts_match_word_piece(vocabulary, words):
    known = {piece: i for i, piece in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(models.WordPiece(known, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    counter = token_counts.PieceCounter(token_counts.word_pieces(vocabulary))
    text = " ".join(words)
    assert counter.count(text) == (len(words), len(tokenizer.encode(text).ids))


def test_tables(spark, tmp_path):
    pieces = [bytes([i]) for i in range(256)] + [b" a", b" ab", b"bc", b"cde"]
    path = tmp_path / "pieces"
    path.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    rows = [(0, "abcde a", "s"), (1, None, "s"), (2, " \n", "s"), (3, "abc " * 40000, None), (0, "abcde a", "s")]
    got = token_counts.count_tokens(documents(spark, rows), str(path)).collect()
    # " abcde" is " ab", "cde"; "abc" is " ab", "c".
    assert sorted(map(tuple, got)) == [(0, 2, 3), (0, 2, 3), (1, 0, 0), (2, 0, 0), (3, 40000, 80000)]
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), str(path)).count() == 0
    assert token_counts.count_tokens(same_columns_but_text(spark, ["a", None]), str(path)).count() == 2
