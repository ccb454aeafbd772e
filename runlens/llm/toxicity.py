"""Score texts for toxicity with classifiers learnt from confirmed toxic examples and plain text.

Only some toxic texts are marked, and unmarked text holds toxic ones too. Non-negative
positive-unlabelled learning corrects for them: the risk of calling text clean is that of all
unlabelled text less the share ``prior`` that is toxic, and that difference is kept from falling
below zero. The corpus is dealt by a hash into groups of equal size. A numpy classifier is fitted to
the confirmed examples and each group; the model is their mean, however Spark reads the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = re.compile(r"\w+")
#: Steps of the fit, its step size, and the strength that pulls weights to zero.
STEPS, RATE, DECAY = 300, 0.5, 1e-3
#: A word is used if its share among toxic examples differs from that in the corpus by this many
#: standard errors of as many texts drawn from the corpus.
MIN_Z = 6.0
#: Texts that one classifier is fitted to, and the memory of a task that fits one.
GROUP_TEXTS = 1 << 15
#: Letters of a word's beginning, which stands for its inflected forms.
STEM = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model on the words that a text holds."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[w] for w in words_of(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, without punctuation, and their beginnings,
    marked by a hyphen."""
    words = set(_WORDS.findall(text.lower())) if text else set()
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


def _incidence(texts: list[list[int]], n_words: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Rows and columns of the entries of a text-by-word table, and its number of rows."""
    rows = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    return rows, np.fromiter((i for x in texts for i in x), np.int64, len(rows)), len(texts)


def fit_nnpu(positive: list[list[int]], unlabelled: list[list[int]], n_words: int, prior: float) -> tuple[np.ndarray, float]:
    """Fit a logistic model to texts given as lists of word numbers, by gradient descent on the
    non-negative risk. Words whose share doesn't differ clearly get weight 0."""
    p_row, p_col, n_p = _incidence(positive, n_words)
    u_row, u_col, n_u = _incidence(unlabelled, n_words)
    p_share = (np.bincount(p_col, minlength=n_words) + 0.5) / (n_p + 1)
    u_share = (np.bincount(u_col, minlength=n_words) + 0.5) / (n_u + 1)
    error = np.sqrt(u_share * (1 - u_share) * (1 / n_p + 1 / n_u))
    used = np.abs(p_share - u_share) > MIN_Z * error
    p_row, p_col = p_row[used[p_col]], p_col[used[p_col]]
    u_row, u_col = u_row[used[u_col]], u_col[used[u_col]]
    weights, bias = np.zeros(n_words), float(np.log(prior / (1 - prior)))

    def gradient(rows, cols, slope):
        return np.bincount(cols, slope[rows], n_words) / len(slope), slope.mean()

    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-(np.bincount(p_row, weights[p_col], n_p) + bias)))
        u = 1 / (1 + np.exp(-(np.bincount(u_row, weights[u_col], n_u) + bias)))
        clean_risk = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        p_as_toxic, p_as_clean = gradient(p_row, p_col, p - 1), gradient(p_row, p_col, p)
        u_as_clean = gradient(u_row, u_col, u)
        step = []
        for toxic, clean, unlabelled_clean in zip(p_as_toxic, p_as_clean, u_as_clean):
            rest = unlabelled_clean - prior * clean
            step.append(prior * toxic + rest if clean_risk >= 0 else -rest)
        # Rare and common words learn at one pace: each step is scaled by the word's spread.
        weights -= RATE * (step[0] / (u_share * (1 - u_share) + 0.01) + DECAY * weights) * used
        bias -= RATE * step[1]
    return weights, _calibrated(np.bincount(u_row, weights[u_col], n_u), prior)


def _calibrated(logits: np.ndarray, prior: float) -> float:
    """The bias with which the mean score of unlabelled texts is the class prior."""
    low, high = -8.0, 8.0
    for _ in range(40):
        middle = (low + high) / 2
        if (1 / (1 + np.exp(-(logits + middle)))).mean() > prior:
            high = middle
        else:
            low = middle
    return (low + high) / 2


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, max_examples: int = 2000, min_texts: int = 3) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text), all of it unlabelled text, and ``labels`` (doc_id, toxic).

    At most ``max_examples`` confirmed toxic texts are used, picked by a hash of their doc_id, and
    words that fewer than ``min_texts`` of them hold are ignored. The class prior is the share of
    toxic rows among the labels. Without a toxic text or a clean label, the model is constant.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    n, n_toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("toxic").cast("int")), F.lit(0))).first()
    prior = float(np.clip((n_toxic + 0.5) / (n + 1), 0.001, 0.9))
    constant = ToxicityModel({}, float(np.log(prior / (1 - prior))))
    picked = known.where("toxic = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left_semi")

    def word_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"words": [sorted(words_of(x)) for x in batch["text"]]})

    examples = [row.words for row in texts.select("text").mapInPandas(word_lists, "words array<string>").toLocalIterator()]
    held = Counter(w for words in examples for w in words)
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, k in held.items() if k >= min_texts))}
    if not vocabulary:
        return constant
    positive = [[vocabulary[w] for w in words if w in vocabulary] for words in examples]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, positive))  # bounded by max_examples

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, _ = shared.value
        for batch in batches:
            words = [sorted(vocabulary[w] for w in words_of(x) & vocabulary.keys()) for x in batch["text"]]
            yield pd.DataFrame({"part": batch["part"], "words": words})

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        vocabulary, positive = shared.value
        weights, bias = fit_nnpu(positive, list(texts["words"]), len(vocabulary), prior)
        used = np.flatnonzero(weights)
        return pd.DataFrame({"word": [-1, *used], "weight": [bias, *weights[used]], "size": float(len(texts))})

    n_parts = -(-docs.count() // GROUP_TEXTS)
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, n_parts))).cast("int")
    texts = docs.select(part.alias("part"), "text").mapInPandas(numbered, "part int, words array<int>")
    parts = texts.groupBy("part").applyInPandas(fit, "word int, weight double, size double")
    sums = parts.groupBy("word").agg(F.sum(F.col("weight") * F.col("size")).alias("weight"), F.sum("size").alias("size"))
    total = {row.word: (row.weight, row["size"]) for row in sums.collect()}  # at most the vocabulary
    if -1 not in total:
        return constant
    everything = total[-1][1]
    names = list(vocabulary)
    return ToxicityModel({names[i]: w / everything for i, (w, _) in total.items() if i >= 0}, total[-1][0] / everything)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of whole texts, from 0 to 1; NULL and empty texts get its base rate."""

    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(x) for x in texts], dtype="float64")

    return of_texts(text)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a fixed quarter, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.3, **options) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): ``doc_id, held_out, score, predicted``.

    The model learns from the documents and labels that ``is_held_out`` doesn't keep out.
    ``predicted`` is 1 from a score of ``threshold``. Scores depend on the text alone. Repeated
    rows get equal scores; other columns are ignored; an empty table gives an empty result.
    """
    model = learn_toxicity(docs.where(~is_held_out(F.col("doc_id"))), labels.where(~is_held_out(F.col("doc_id"))), **options)
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.3, **options) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    model = learn_toxicity(docs.where(~is_held_out(F.col("doc_id"))), labels.where(~is_held_out(F.col("doc_id"))), **options)
    return docs.where(toxicity_score(model, docs["text"]) < threshold)
