"""Packing against the tokenizer itself and the rules of a packing."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runlens.llm import packing
from tests.llm.helpers import SCHEMA, documents, same_columns_but_text


@pytest.fixture(scope="module")
def path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("ab.,'s 3\n\x1ć İΣ<|>"), st.characters(exclude_categories=["Cs"]))))
def test_words_encode_like_whole_texts(path, tokenizer, text):
    expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert packing.encoder_of(path).encode(text) == expected


@pytest.mark.parametrize("letter", ["\u09df", "\u095c", "\ufb2a", "\u0130", "é", "e\u0301", "ß", "\u1100\u1161", "५", "²", "ⅷ"])
def test_stops_behind_letters_that_are_normalised(path, tokenizer, letter):
    text = f"a{letter}. {letter}, b{letter}., {letter} a{letter}"
    expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert packing.WordEncoder(path).encode(text) == expected


def check_packing(rows, pieces, tokenizer, capacity):
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for i, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at : at + capacity]
            expected.append((doc_id, i, at, len(part), crc32(np.array(part, "<u4").tobytes())))
    assert sorted((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces) == sorted(expected)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_are_packed_whole_without_gaps(spark, path, tokenizer):
    rng = random.Random(8)
    rows = [(i, "the cat, sat. " * rng.randrange(0, 12), "s") for i in range(300)]
    rows += [(300, None, "s"), (301, "", "s"), (302, "long é " * 400, "s")] + rows[:3]
    pieces = packing.pack_documents(documents(spark, rows), path, capacity=64).collect()
    n = check_packing(rows, pieces, tokenizer, 64)
    sizes = np.array([p.length for p in pieces])
    assert n <= packing.best_fit(sizes, np.argsort(-sizes), 64).max() + 1


def test_odd_tables(spark, path):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0
    assert packing.pack_documents(same_columns_but_text(spark, ["a", None]), path).count() == 2


def test_children_are_whole_packings_and_evolution_beats_best_fit():
    rng = np.random.default_rng(0)
    better = 0
    for seed in range(8):
        sizes = rng.integers(200, 500, 120)
        first = packing.best_fit(sizes, np.argsort(-sizes, kind="stable"), 1000)
        other = packing.best_fit(sizes, rng.permutation(120), 1000)
        child = packing.cross(first, other, sizes, 1000, rng)
        assert np.bincount(child, sizes).max() <= 1000 and child.min() == 0
        found = packing.evolve(sizes, 1000, [], seed)
        assert np.bincount(found, sizes).max() <= 1000
        assert found.max() <= first.max()
        better += packing.quality(found, sizes, 1000) > packing.quality(first, sizes, 1000)
    assert better
