"""What the corpus operators share: the definition of a word, and tables cut from their lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.session import checkpoint_dir

#: White space is the ASCII blank and the control characters tab to carriage return. A word is a
#: maximal run of anything else.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without_space(text: Column) -> Column:
    """The text with every white-space character deleted; empty for NULL."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", "")


def settled(frame: DataFrame) -> DataFrame:
    """The frame computed once and written to the cluster's shared checkpoint folder."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
