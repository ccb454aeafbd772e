"""Turn raw documents into packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns a table that is written before the next
stage reads it. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from runlens.llm.exact_dedup import drop_exact_duplicates
from runlens.llm.mixing import mixed_documents
from runlens.llm.packing import pack_documents
from runlens.llm.simhash import drop_near_duplicates
from runlens.llm.toxicity import drop_toxic
from runlens.session import work_dir


def without_toxic_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(docs, spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, max_repeats=2)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed_to_weights),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``<tables>/documents.parquet`` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        folder = work_dir(spark, name)
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
