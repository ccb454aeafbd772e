"""The corpus operators with production parameters, each as a function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import (
    code_search,
    exact_dedup,
    html_text,
    importance,
    mixing,
    packing,
    passage_dedup,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)

#: Which sites' pages are taken: a host with its subdomains, and the beginning of a path.
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers, which every executor can read."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixing.mix_sources(_table(spark, tables, "documents"), weights=(3, 1, 2), share=1.5, max_repeats=2)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.score_toxicity(_table(spark, tables, "documents"), _table(spark, tables, "labels"), threshold=0.3)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Words and greedy word pieces of every document, to budget training before tokenizing."""
    return token_counts.count_tokens(_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 4096 tokens."""
    return packing.pack_documents(
        _table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1
    )


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"), shingle_words=3, max_bits=3)
    return found.drop("text_hash")


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the character models."""
    return url_filter.judge_urls(_table(spark, tables, "pages"), URL_RULES)


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, tables, "pages"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, compared by the signs of their components.

    They are exact as such. Vectors that are nearest by angle can be others, unless close ones share most
    signs.
    """
    codes = code_search.sign_codes(_table(spark, tables, "embeddings"), "vec_id", "embedding")
    return code_search.nearest_codes(codes, F.col("id") % 100 == 0, k=10)


def unrepeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 13-word runs that earlier ones hold."""
    return passage_dedup.remove_repeated_passages(_table(spark, tables, "documents"), window=13).drop("kept_text")


def benchmark_like(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are those of the benchmark."""
    return importance.draw_like_target(
        _table(spark, tables, "documents"), _table(spark, tables, "benchmark"), percent=10, min_words=20, max_words=1, buckets=10_000, seed=2024
    )
