"""Near-duplicate detection using ProbMinHash (Ertl, 2020) on weighted word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.banding import Bands, cluster_texts
from pixelframe.llm.shingles import Shingles, Similarity, mix64, random_numbers
from pixelframe.llm.tables import split_by_keys, store
from pixelframe.llm.texts import digest, map_texts

TARGET_RECALL = 0.9999
MAX_HASHES = 128


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute one signature per text. The per-slot collision probability equals the probability Jaccard similarity.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a random slot. A slot
    keeps the shingle with the earliest arrival. Sampling stops for a shingle once its arrival time exceeds that of
    every slot in its signature, so a long text costs little more than one arrival per shingle.
    """
    n_texts = len(shingles.n_words)
    min_times = np.full(n_texts * n_slots, np.inf)
    signatures = np.zeros(n_texts * n_slots, np.uint64)
    hashes = shingles.hashes
    weights = shingles.weights
    doc_indices = shingles.owners
    last_times, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        n_arrivals = n_drawn // 2 + 1
        draws = mix64(hashes ^ random_numbers(n_drawn, n_arrivals)[:, None])
        intervals = -np.log(((draws >> 24) + 0.5) / (1 << 40))
        times = last_times + np.cumsum(intervals, axis=0) / weights
        slot_indices = doc_indices * n_slots + (
            ((draws & 0xFFFFFF) * n_slots) >> 24
        ).astype(np.int64)
        np.minimum.at(min_times, slot_indices.ravel(), times.ravel())
        is_earliest = times == min_times[slot_indices]
        signatures[slot_indices[is_earliest]] = np.broadcast_to(
            hashes, slot_indices.shape
        )[is_earliest]
        is_active = (
            times[-1] < min_times.reshape(n_texts, n_slots).max(axis=1)[doc_indices]
        )
        hashes = hashes[is_active]
        weights = weights[is_active]
        doc_indices = doc_indices[is_active]
        last_times = times[-1][is_active]
        n_drawn += n_arrivals
    return signatures.reshape(n_texts, n_slots)


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return one ``(doc_id, class_id, class_size, is_duplicate)`` row per input row; other columns are ignored.

    A cluster is a connected component of exact and near duplicates, and ``class_id`` is its smallest id. Every edge is
    verified, and a pair exactly at the threshold is found with probability ``recall``. All but one row per cluster are
    marked as duplicates, even if the rows are identical. Null ids sort last, so ``class_id`` is null only if all ids in
    the cluster are null. Texts without words cluster only by exact match, with all null and empty texts in one cluster.
    Empty input gives an empty result.
    """
    return _assign_clusters(docs, similarity, recall).select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id"))
        .otherwise(F.col("first.doc_id"))
        .alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("row") != F.col("first.row"), F.lit(False)).alias(
            "is_duplicate"
        ),
    )


def drop_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Drop the rows that :func:`find_duplicate_clusters` marks as duplicates, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    clustered = _assign_clusters(docs, similarity, recall).filter("size > 1")
    is_non_canonical = (F.col("digest") != F.col("first.digest")).alias("is_beaten")
    clustered_digests = store(
        clustered.select("digest", is_non_canonical).distinct(), "contested-texts"
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        digest("text").alias("digest"),
        _dedup_sort_key().alias("precedence"),
    )
    candidates, unique_rows = split_by_keys(rows, clustered_digests, "digest")
    deduped = candidates.groupBy("digest").agg(
        F.min_by("row", "precedence").alias("row")
    )
    return unique_rows.select("row.*").union(
        deduped.join(clustered_digests.filter("is_beaten"), "digest", "anti").select(
            "row.*"
        )
    )


def _assign_clusters(
    docs: DataFrame, similarity: Similarity, recall: float
) -> DataFrame:
    """Return each row's id, digest and row number with its cluster's ``size`` and ``first`` row (null if singleton)."""
    bands = Bands.tuned(similarity.threshold, recall, MAX_HASHES)

    def compute_lsh_buckets(texts: pa.Array) -> pa.Array:
        shingles = similarity.shingles(texts)
        return bands.buckets(
            compute_signatures(shingles, bands.n_hashes), shingles.n_words > 0
        )

    clusters = cluster_texts(
        docs.select("text"),
        map_texts(compute_lsh_buckets, "array<long>", "text"),
        similarity,
    )
    rows = docs.select("doc_id", digest("text").alias("digest")).join(
        clusters.drop("is_banded"), "digest"
    )
    rows = store(rows, "classified-rows", numbered="row")
    cluster_aggs = [
        F.min(_dedup_sort_key("digest", "row")).alias("first"),
        F.count("*").alias("size"),
    ]
    cluster_stats = store(
        rows.groupBy("text_class").agg(*cluster_aggs).filter("size > 1"),
        "duplicate-groups",
    )
    return rows.join(cluster_stats, "text_class", "left")


def _dedup_sort_key(*tie_breakers: str) -> Column:
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", *tie_breakers)
