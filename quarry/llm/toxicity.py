"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only positives are confirmed, so the unlabelled texts hold unknown toxic ones.  The
classifier minimises the non-negative positive-unlabelled risk (Kiryo et al., 2017): the
loss on unlabelled text as negatives, less what the positives among it must contribute
according to the class prior, never below zero.  It is linear in which words and word
beginnings a text holds, so a text's length does not dilute a few telling words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import WordCache
from quarry.sources.tables import read_table

# Texts the classifier is fitted on, at most; every text is scored.
MAX_POSITIVES = 2_000
MAX_UNLABELLED = 5_000
# Features must occur in so many of the positives, and so many standard errors more often than
# in unlabelled text.
MIN_POSITIVES = 3
MIN_Z = 4.0
PREFIXES = (4, 5, 6)
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-"
# Words whose features a scoring task remembers at a time.  Large corpora hold millions of different
# words, and each worker on a machine has its own memory of them.
SCORED_WORDS = 100_000


def word_features(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings, which inflected forms share."""
    word = word.strip(PUNCTUATION)
    return (word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)) if word else ()


# For fitting, which reads its few texts more than once.
_fitted_word_features = lru_cache(maxsize=200_000)(word_features)


def text_features(text: str) -> set[str]:
    return {f for word in set(text.lower().split()) for f in _fitted_word_features(word)}


def weighted_features(weights: dict[str, float]) -> WordCache:
    """Of each word, the features that have a weight; only SCORED_WORDS words are remembered."""
    return WordCache(lambda word: tuple([f for f in word_features(word) if f in weights]), SCORED_WORDS)


def _sparse(texts: list[str], index: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the features that each text holds."""
    found = [[index[f] for f in text_features(t) if f in index] for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    return rows, np.fromiter((c for f in found for c in f), np.int64, len(rows))


def telling_features(positives: list[str], unlabelled: list[str]) -> list[str]:
    """Features clearly more common in the positives than in unlabelled text."""
    among = Counter(f for t in positives for f in text_features(t))
    usual = Counter(f for t in unlabelled for f in text_features(t))
    n, m = len(positives), len(unlabelled)

    def z(feature: str) -> float:
        rate = (usual[feature] + 1) / (m + 2)
        return (among[feature] / n - rate) / math.sqrt(rate * (1 - rate) * (1 / n + 1 / m))

    return sorted(f for f, k in among.items() if k >= min(MIN_POSITIVES, n) and z(f) >= MIN_Z)


def fit_positive_unlabelled(
    positives: list[str],
    unlabelled: list[str],
    prior: float,
    steps: int = 300,
    rate: float = 0.05,
    sparsity: float = 2e-4,
) -> tuple[dict[str, float], float]:
    """Feature weights and bias that minimise the non-negative positive-unlabelled risk.

    Without positives or unlabelled texts nothing can be learnt: no weights and a bias of
    minus infinity, so every text scores 0.
    """
    if not positives or not unlabelled:
        return {}, -math.inf
    positives = list(dict.fromkeys(positives))  # copies are no further evidence
    names = telling_features(positives, unlabelled)
    index = {f: i for i, f in enumerate(names)}
    (pr, pc), (ur, uc) = _sparse(positives, index), _sparse(unlabelled, index)
    prior = min(max(prior, 1e-4), 0.99)
    weight, bias = np.zeros(len(names)), math.log(prior / (1 - prior))
    mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    def gradient(rows: np.ndarray, columns: np.ndarray, by_row: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(columns, by_row[rows], len(names)), by_row.sum())

    for step in range(1, steps + 1):
        zp = np.bincount(pr, weight[pc], len(positives)) + bias
        zu = np.bincount(ur, weight[uc], len(unlabelled)) + bias
        # Logistic loss: of a positive log(1 + exp(-z)), of a negative log(1 + exp(z)).
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        down = gradient(ur, uc, sigmoid(zu) / len(zu)) - prior * gradient(pr, pc, sigmoid(zp) / len(zp))
        if negative_risk >= 0:
            slope = down - prior * gradient(pr, pc, sigmoid(-zp) / len(zp))
        else:  # overfitted: step back up until the estimate is possible again
            slope = -down
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
        weight -= move[:-1]
        bias -= move[-1]
        # Features whose slope is only noise go back to zero.
        keep = np.abs(slope[:-1]) > sparsity
        weight = np.where(keep, weight, np.sign(weight) * np.maximum(np.abs(weight) - rate * 0.5, 0))
    return {f: float(w) for f, w in zip(names, weight) if abs(w) > 1e-3}, float(bias)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, chosen by id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[dict[str, float], float]:
    """Fit on up to MAX_POSITIVES toxic and MAX_UNLABELLED other texts, chosen by a hash of the id.

    The class prior is the share of toxic rows among the labels outside the held-out fifth.
    """
    learnt = labels.where(~held_out(doc_id)).select(F.col(doc_id).alias("_id"), F.col("toxic").alias("_toxic"))
    toxic = learnt.where(F.col("_toxic") == 1)
    prior = learnt.where(F.col("_toxic").isNotNull()).agg(F.avg((F.col("_toxic") == 1).cast("int"))).first()[0] or 0.0
    order = (F.xxhash64("_id"), F.col("_id"))
    texts = docs.where(~held_out(doc_id)).select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).where("_text != ''")
    chosen = toxic.select("_id").distinct().orderBy(*order).limit(MAX_POSITIVES)
    positives = texts.join(F.broadcast(chosen), "_id").select("_text").limit(MAX_POSITIVES)
    sample = texts.select("_id").orderBy(*order).limit(MAX_UNLABELLED)
    unlabelled = texts.join(F.broadcast(sample), "_id").select("_text").limit(MAX_UNLABELLED)
    return fit_positive_unlabelled(
        [r[0] for r in positives.toLocalIterator()], [r[0] for r in unlabelled.toLocalIterator()], prior
    )


def score_toxicity(
    docs: DataFrame, model: tuple[dict[str, float], float], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row.

    A null text scores as an empty one: the bias alone.
    """
    weights, bias = model

    # Only the texts go to Python and only the scores come back, however wide the rows are.
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = weighted_features(weights)
        for batch in batches:
            out = []
            for content in batch:
                hits = {f for fs in map(known.__getitem__, set((content.as_py() or "").lower().split())) if fs for f in fs}
                z = bias + sum(weights[f] for f in sorted(hits))
                out.append(1 / (1 + math.exp(-z)) if z > -700 else 0.0)
            yield pa.array(out, pa.float64())

    return docs.select(F.col(doc_id).alias("doc_id"), score(F.col(text)).alias("score")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
