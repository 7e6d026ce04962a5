"""Shared training utilities for the small classifiers: folds, bounded sampling and logistic regression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.shingles import Similarity
from pixelframe.llm.tables import store
from pixelframe.llm.texts import map_texts, readable

MAX_EXAMPLES = 50_000

_NEWTON_STEPS = 100


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` ``(text, label)`` rows from the labelled documents by hashing their ids.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are dropped. If an id has several texts, the
    lexicographically smallest is used. Near-duplicates with the same label are approximately deduplicated, so that
    no large cluster dominates the sample.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    # Downsample first, so that each task does not send a full sample to the single task that applies the limit.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(valid_labels.count() + 1))
    sampled = (
        consistent_labels.filter(hash_bucket < max_examples)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(
        F.min(readable("text")).alias("text")
    )
    clusters = examples.withColumn(
        "family", map_texts(_min_shingle_hash, "long", "text")
    ).groupBy("family", "label")
    return store(
        clusters.agg(F.min("text").alias("text")).select(
            "text", F.col("label").cast("int")
        ),
        "examples",
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    shingles = Similarity().shingles(texts)
    min_hashes = np.append(shingles.hashes.view(np.int64), 0)[shingles.offsets[:-1]]
    return pa.array(min_hashes, mask=shingles.n_words == 0)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit logistic regression weights with the L2 penalty ``ridge / 2 * ||w||^2``, using damped Newton steps."""
    signed_features = features * (2.0 * labels - 1)[:, None]

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signed_features @ weights).sum()
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        errors = np.exp(-np.logaddexp(0, signed_features @ weights))
        hessian = (
            signed_features.T * (errors * (1 - errors))
        ) @ signed_features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, signed_features.T @ errors - ridge * weights)
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
