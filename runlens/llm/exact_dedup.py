"""Find documents whose texts are the same but for white space.

Rows are grouped by a 128-bit hash of the text. The bytes inside every group are compared, so that
different texts that share a hash stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.text import settled, without_space


def content_hash(text: Column) -> Column:
    """The text's 128-bit hash as 16 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def _shared_hashes(docs: DataFrame, hashed: Callable[[Column], Column]) -> DataFrame:
    """Hashes that different texts share. Copies meet within each task before anything is
    shuffled, so a group of any size sends one text per task."""
    content = without_space(F.col("text"))
    return (
        docs.select(hashed(content).alias("key"), content.alias("content"))
        .distinct()
        .groupBy("key")
        .count()
        .where("count > 1")
        .select("key", F.lit(True).alias("is_shared"))
    )


def _keyed(docs: DataFrame, hashed: Callable[[Column], Column], *columns: Column) -> DataFrame:
    """``columns`` and the ``key`` of each row's text: its hash, followed by the text itself where
    different texts share that hash."""
    content = without_space(F.col("text"))
    keyed = docs.select(*columns, content.alias("content"), hashed(content).alias("key"))
    shared = settled(_shared_hashes(docs, hashed))
    if not shared.isEmpty():
        apart = F.concat(F.col("key"), F.col("content").cast("binary"))
        keyed = keyed.join(shared, "key", "left").withColumn("key", F.when(F.col("is_shared"), apart).otherwise(F.col("key")))
    return keyed


def _preference(*last: str) -> Column:
    """Sorts first the row of a group that stays."""
    return F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), *last)


def _n_chars() -> Column:
    return F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars")


def exact_duplicates(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by equal text.

    Texts are equal when they are identical after all white space is deleted; NULL counts as
    empty. In each group the row with the most characters in its original text stays, then the one
    with the smallest doc_id (a NULL id comes last). Of rows that repeat both, one stays. Returns
    one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``. ``keep_id`` is the
    doc_id of the row that stays and ``text_sha256`` the hash of the text without white space, in
    lower-case hex. Other columns are ignored; an empty table gives an empty result.
    """
    keyed = _keyed(docs, hashed, F.col("doc_id"), _n_chars(), F.monotonically_increasing_id().alias("row_id"))
    rows = settled(
        keyed.select("doc_id", "n_chars", "row_id", "key", F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"))
    )
    # Spark splits a large group's rows over tasks only where both sides of the join are plain tables.
    groups = settled(
        rows.groupBy("key").agg(F.count(F.lit(1)).alias("group_size"), F.min(_preference("row_id")).alias("stays"))
    )
    return rows.join(groups, "key").select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("stays.row_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, one per text, with all their columns."""
    keyed = _keyed(docs, hashed, F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id"), _n_chars())
    return keyed.groupBy("key").agg(F.min_by("row", _preference()).alias("row")).select("row.*")
