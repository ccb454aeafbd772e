"""Small made-up document tables for the corpus operators."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, source string"


def documents(spark, rows, schema=SCHEMA, slices=3):
    """Rows dealt over a few partitions."""
    return spark.createDataFrame(rows, schema).repartition(slices)


def same_columns_but_text(spark, texts):
    """A table whose other columns carry names that the operators use themselves."""
    clashing = "key string, hash string, row int, size int, content string, bits int, n_chars int"
    return spark.createDataFrame(
        [(i, t, "a", "k", "h", i, 1, "c", 5, -1) for i, t in enumerate(texts)],
        f"{SCHEMA}, {clashing}",
    )
