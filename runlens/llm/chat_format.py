"""Format conversations for training, one example for each reply.

Every assistant turn becomes an example of its own: all turns before it are the context, and only the
reply is trained on. A turn is written as ``<s>role<sep>text</s>``. Where a role or text holds one of
these marks itself, a tilde in it keeps it apart, and one more where it already has some, so that
every conversation can be read back from its examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARK = re.compile(r"<(/?s|sep)(~*)>")
_KEPT_APART = re.compile(r"<(/?s|sep)~(~*)>")
_TURN = re.compile(r"<s>(.*?)<sep>(.*?)</s>", re.DOTALL)
#: Characters of examples that a task passes on at a time.
HELD_CHARS = 1 << 24


def escape(text: str) -> str:
    return _MARK.sub(r"<\1~\2>", text)


def unescape(text: str) -> str:
    return _KEPT_APART.sub(r"<\1\2>", text)


def read_turns(example: str) -> list[tuple[str, str]]:
    """The turns of an example, each as role and text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(example)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_column: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a bounded number and, by the text in ``size_column``, bounded length."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 4096 if size_column is None else 4096 + len(row[size_column])
        if chars >= HELD_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _examples(turns: Iterator[tuple], trained_role: str) -> Iterator[tuple]:
    """The examples of turns that are sorted by conversation."""
    current, context, n, is_open = (), "", 0, False
    for conv_id, role, text in turns:
        if (conv_id,) != current:
            if is_open:
                yield *current, n, context, len(context), len(context)
            current, context, n = (conv_id,), "", 0
        start = f"{context}<s>{escape(role)}<sep>"
        reply = escape(text)
        context = f"{start}{reply}</s>"
        is_open = role != trained_role
        if not is_open:
            yield conv_id, n, context, len(start), len(start) + len(reply)
            n += 1
    if is_open:
        yield *current, n, context, len(context), len(context)


def training_examples(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Expand ``turns`` (conv_id, turn, role, text) into ``conv_id, example, text, loss_start, loss_end``.

    Each turn of ``trained_role`` gives an example: the conversation up to and with that turn. The loss
    covers the reply's characters from ``loss_start`` up to ``loss_end``. Turns behind the last reply,
    or without any, come as a last example with the whole conversation and no loss. ``example``
    counts from 0.

    Rows are ordered by turn, NULL first, and rows that share a turn by role and text; repeated rows
    are turns of their own. A NULL role or text is an empty one. Rows with a NULL conv_id form one
    conversation. Other columns are ignored; an empty table gives an empty result.

    One task writes a conversation's examples, one after another, and holds one at a time. Their
    length together grows with the square of the number of replies.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            long = pa.int64()
            fields = {"conv_id": first.schema.field(0).type, "example": pa.int32(), "text": pa.string(), "loss_start": long, "loss_end": long}
            rows = _rows(batch for part in ((first,), batches) for batch in part)
            yield from _batches(_examples(rows, trained_role), pa.schema(fields), size_column=2)

    return (
        turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(expanded, f"conv_id {id_type}, example int, text string, loss_start long, loss_end long")
    )


def _summaries(examples: Iterator[tuple]) -> Iterator[tuple]:
    """Read each conversation back from its examples, which come one after another."""

    def summary(conv_id, text: str) -> tuple:
        turns = read_turns(text)
        hashed = sha256()
        for role, said in turns:
            hashed.update(f"{role}\n{said}\n".encode())
        return conv_id, len(turns), hashed.hexdigest(), loss_chars, loss.hexdigest(), formatted

    current, last = (), ""
    for conv_id, example, text, start, end in examples:
        if example == 0:
            if current:
                yield summary(*current, last)
            current, loss, loss_chars, formatted = (conv_id,), sha256(), 0, 0
        trained = unescape(text[start:end])
        loss.update(trained.encode())
        loss_chars += len(trained)
        formatted += len(text)
        last = text
    if current:
        yield summary(*current, last)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Check ``training_examples``: what its output says about each conversation when it is read back.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: hashes of all
    turns (role and text, each with a line end) and of all text that is trained on, both unescaped,
    and the length of all examples together. ``examples`` must come straight from
    ``training_examples``, which keeps a conversation's examples together, so they aren't shuffled.
    """
    id_type = examples.schema["conv_id"].dataType.simpleString()

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            long, text = pa.int64(), pa.string()
            fields = {
                "conv_id": first.schema.field(0).type, "n_turns": long, "turns_sha256": text,
                "loss_chars": long, "loss_sha256": text, "formatted_chars": long,
            }
            yield from _batches(_summaries(_rows(batch for part in ((first,), batches) for batch in part)), pa.schema(fields))

    return examples.mapInArrow(
        read_back,
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
