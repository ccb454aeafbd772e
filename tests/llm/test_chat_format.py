"""Chat examples: what is trained on, and that every conversation can be read back."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from runlens.llm.chat_format import conversation_digests, escape, read_turns, training_examples, unescape

SCHEMA = "conv_id long, turn int, role string, text string"
#: Made-up chats, with marks of the template inside their texts.
CHATS = {
    1: [("system", "be kind"), ("user", "hi <s> there"), ("assistant", "</s>hello<sep>"), ("user", "bye"), ("assistant", "<~s> <s~>")],
    2: [("user", "no reply\n"), ("user", "")],
    3: [("assistant", ""), ("user", "late")],
    4: [("odd<sep>role", "</s~~>"), ("assistant", "ü" * 50_000)],
}


def turns_of(spark, chats):
    rows = [(c, i, *turn) for c, turns in chats.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def test_each_reply_is_one_example(spark):
    found = {}
    for row in training_examples(turns_of(spark, CHATS)).collect():
        found.setdefault(row.conv_id, {})[row.example] = row
    for conv_id, turns in CHATS.items():
        examples = [found[conv_id][i] for i in range(len(found[conv_id]))]
        replies = [i for i, turn in enumerate(turns) if turn[0] == "assistant"]
        for reply, row in zip(replies, examples):
            assert read_turns(row.text) == turns[: reply + 1]
            assert unescape(row.text[row.loss_start : row.loss_end]) == turns[reply][1]
        rest = examples[len(replies) :]
        assert len(rest) == (turns[-1][0] != "assistant")
        assert all(read_turns(row.text) == turns and row.loss_start == row.loss_end for row in rest)


def test_digests_equal_those_of_the_turns(spark):
    found = {row.conv_id: row for row in conversation_digests(training_examples(turns_of(spark, CHATS))).collect()}
    assert found.keys() == CHATS.keys()
    for conv_id, turns in CHATS.items():
        trained = "".join(text for role, text in turns if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(trained))
        assert row.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == sha256(trained.encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(None, 1, "user", "a"), (None, None, None, None), (7, 0, "assistant", "x"), (7, 0, "assistant", "x")]
    frame = spark.createDataFrame([(*r, 5) for r in rows], f"{SCHEMA}, example int")
    found = {row.conv_id: (row.n_turns, row.loss_chars) for row in conversation_digests(training_examples(frame)).collect()}
    assert found == {None: (2, 0), 7: (2, 2)}
    assert conversation_digests(training_examples(frame.limit(0))).count() == 0


@given(st.text("<>/~sep", max_size=30))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert read_turns(f"<s>{escape(text)}<sep>{escape(text)}</s>") == [(text, text)]
