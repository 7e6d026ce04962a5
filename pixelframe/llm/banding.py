"""Cluster near-duplicates from MinHash signatures using LSH banding, exact verification and connected components.

Two texts share an edge if they collide in a band and pass the exact similarity check. The clusters are exactly the
connected components of that graph, but are computed without materialising every pair in a bucket:

1. Deduplicate identical texts into one item before any join.
2. Compare each bucket member with the bucket's pivot, its most representative member. This resolves duplicate groups.
3. In buckets that still span several components, prune members that overlap too little with any other component.
4. Compare the remaining members outside the bucket's largest component with the other members in bounded-size tiles.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm import ragged
from pixelframe.llm.components import connected_components, relabel
from pixelframe.llm.shingles import TOLERANCE, Similarity, random_numbers, hash_rows
from pixelframe.llm.tables import join_sparse, split_by_keys, store
from pixelframe.llm.texts import chunks, digest, map_texts, readable

# Approximate bytes of text on each side of a tile. Every text counts as at least _MIN_TEXT_BYTES.
TILE_BYTES = 1 << 20
_MIN_TEXT_BYTES = 1 << 10


@dataclass(frozen=True)
class Bands:
    """LSH parameters that split a signature into ``count`` bands of ``rows`` hashes."""

    count: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Bands":
        """Return the most selective banding whose collision probability at ``threshold`` is at least ``recall``."""
        for rows in range(max_hashes, 0, -1):
            band_match_prob = threshold**rows
            n_bands = (
                1
                if band_match_prob >= recall
                else math.ceil(math.log1p(-recall) / math.log1p(-band_match_prob))
            )
            if n_bands * rows <= max_hashes:
                return cls(n_bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {threshold}"
        )

    @property
    def n_hashes(self) -> int:
        return self.count * self.rows

    def buckets(self, signatures: np.ndarray, is_eligible: np.ndarray) -> pa.Array:
        """Return one bucket key per band for each eligible signature, and an empty list for the others."""
        keys = hash_rows(
            signatures[is_eligible].reshape(-1, self.count, self.rows)
        ) ^ random_numbers(0, self.count)
        return ragged.to_lists(
            keys.view(np.int64).ravel(),
            ragged.lengths_to_offsets(is_eligible * self.count),
        )


def cluster_texts(
    rows: DataFrame, buckets: Column, similarity: Similarity
) -> DataFrame:
    """Cluster texts using their LSH ``buckets``, returning ``(digest, text_class, is_banded)`` per distinct text."""
    rows = rows.withColumn("digest", digest("text"))
    items = rows.select("digest", buckets.alias("buckets")).dropDuplicates(["digest"])
    items = store(items, "signatures", numbered="item")
    members = _find_bucket_collisions(items)
    texts = _get_candidate_texts(members, items, rows)

    components = connected_components(_find_pivot_edges(members, texts, similarity))
    clusters = items.select(
        "digest",
        F.col("item").alias("text_class"),
        (F.size("buckets") > 0).alias("is_banded"),
    )
    clusters = relabel(clusters, "text_class", components)
    unresolved = _find_unresolved_buckets(members, components)
    if not unresolved.isEmpty():
        eligible = store(
            unresolved.join(_compute_slack(unresolved, texts, similarity), "item"),
            "hopeful-members",
        )
        clusters = relabel(
            clusters,
            "text_class",
            connected_components(_find_edges_by_tile(eligible, texts, similarity)),
        )
    return clusters


def _find_bucket_collisions(items: DataFrame) -> DataFrame:
    """Return ``(bucket, item, size, pivot)`` for multi-item buckets. The pivot is the member with most collisions."""
    members = items.select("item", F.explode("buckets").alias("bucket"))
    shared = store(
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"),
        "shared-buckets",
    )
    members = store(join_sparse(members, shared, "bucket"), "bucket-members")
    collision_counts = members.groupBy("item").agg(F.sum("size").alias("collisions"))
    pivot_col = F.max_by("item", "collisions").alias("pivot")
    pivots = store(
        members.join(collision_counts, "item").groupBy("bucket").agg(pivot_col),
        "pivots",
    )
    return store(members.join(pivots, "bucket"), "collisions")


def _get_candidate_texts(
    members: DataFrame, items: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return ``(item, text)`` for colliding items, prefiltering so that very few other texts are shuffled."""
    candidates = store(
        items.select("digest", "item").join(members, "item", "left_semi"),
        "colliding-items",
    )
    prefiltered, _ = split_by_keys(rows.select("digest", "text"), candidates, "digest")
    texts = prefiltered.dropDuplicates(["digest"]).join(candidates, "digest")
    return store(
        texts.select("item", readable("text").alias("text")), "colliding-texts"
    )


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    pairs = (
        members.filter("item != pivot")
        .select("item", F.col("pivot").alias("other"))
        .distinct()
    )
    pairs = pairs.join(texts, "item").join(texts.toDF("other", "other_text"), "other")
    return pairs.filter(
        map_texts(similarity.holds, "boolean", "text", "other_text")
    ).select("item", "other")


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(bucket, item, component)`` for buckets whose non-pivot members span multiple components."""
    members = members.filter("size > 2 AND item != pivot").select(
        "bucket", "item", F.col("item").alias("component")
    )
    members = store(relabel(members, "component", components), "labelled-members")
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = store(
        members.groupBy("bucket").agg(is_mixed).filter("is_mixed").select("bucket"),
        "mixed-buckets",
    )
    return store(members.join(mixed_buckets, "bucket"), "unsettled-members")


def _compute_slack(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(item, slack, n_bytes)`` for members that could still match an item in another component.

    Slack is the weight of an item's shingles found in no other component, divided by the weight of the rest. The
    similarity of two items in different components is at most ``1 / (1 + slack + other slack)``. This bound prunes
    documents that share only a template or a passage, at a cost linear in their length.
    """

    def extract_shingles(chunk: pa.Array) -> pa.Array:
        batch = similarity.shingles(chunk)
        fields = {
            "shingle": batch.hashes.view(np.int64),
            "share": batch.weights / batch.totals[batch.owners],
        }
        return ragged.to_lists(ragged.to_structs(**fields), batch.offsets)

    shingles_col = map_texts(
        extract_shingles, "array<struct<shingle long, share double>>", "text"
    ).alias("shingles")
    n_bytes = F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES)).alias(
        "n_bytes"
    )
    items = texts.join(
        members.select("item", "component").dropDuplicates(["item"]), "item"
    )
    items = store(items.select("item", "component", n_bytes, shingles_col), "shingles")
    shingles = items.select("item", "component", "n_bytes", F.inline("shingles"))
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shared = store(
        shingles.groupBy("shingle")
        .agg(is_shared)
        .filter("is_shared")
        .select("shingle"),
        "shared-shingles",
    )
    slack_col = (1 / F.sum("share") - 1).alias("slack")
    slack_by_item = (
        shingles.join(shared, "shingle").groupBy("item", "n_bytes").agg(slack_col)
    )
    return slack_by_item.filter(F.col("slack") <= _max_slack(similarity))


def _max_slack(similarity: Similarity) -> float:
    return 1 / (similarity.threshold - TOLERANCE) - 1


def _find_edges_by_tile(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find edges between components by comparing members outside a bucket's largest component with the whole bucket."""
    stats = members.groupBy("bucket", "component").agg(
        F.sum("n_bytes").alias("size"), F.min("slack").alias("slack")
    )
    buckets = stats.groupBy("bucket").agg(
        F.max_by("component", "size").alias("largest"),
        F.min("slack").alias("least_slack"),
        F.ceil((F.sum("size") - F.max("size")) / TILE_BYTES).alias("n_rows"),
        F.ceil(F.sum("size") / TILE_BYTES).alias("n_columns"),
    )
    members = members.join(
        store(buckets.filter("n_rows > 0"), "tiled-buckets"), "bucket"
    )
    members = members.filter(
        F.col("slack") + F.col("least_slack") <= _max_slack(similarity)
    ).join(texts, "item")

    def hash_index(count_col: str) -> Column:
        return F.pmod(F.xxhash64("item"), F.col(count_col))

    def explode_indices(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    base_cols = ["bucket", "component", "text"]
    probes = members.filter("component != largest")
    probes = probes.select(
        *base_cols,
        hash_index("n_rows").alias("row"),
        explode_indices("n_columns").alias("column"),
    )
    targets = members.select(
        *base_cols,
        explode_indices("n_rows").alias("row"),
        hash_index("n_columns").alias("column"),
    )
    tiles = probes.withColumn("is_outsider", F.lit(True)).union(
        targets.withColumn("is_outsider", F.lit(False))
    )
    return tiles.groupBy("bucket", "row", "column").applyInArrow(
        find_tile_edges, "item long, other long"
    )


def _find_spanning_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return a minimal set of edges connecting the components that share near-duplicates within a tile."""
    batches = [
        similarity.shingles(chunk["text"])
        for chunk in chunks(tile.select(["text"]).to_batches())
    ]
    unique_hashes, shingle_ids = np.unique(
        np.concatenate([batch.hashes for batch in batches]), return_inverse=True
    )
    weights = np.concatenate([batch.weights for batch in batches])
    offsets = ragged.lengths_to_offsets(
        np.concatenate([np.diff(batch.offsets) for batch in batches])
    )
    row_ids = ragged.offsets_to_parent_indices(offsets)
    totals = ragged.sums(weights, offsets)
    labels = tile["component"].to_numpy().copy()
    is_probe = tile["is_outsider"].to_numpy()

    edges = []
    for probe in np.flatnonzero(is_probe):
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights = np.zeros(len(unique_hashes), np.int64)
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        aligned_weights = probe_weights[shingle_ids]
        common = np.flatnonzero(
            (aligned_weights > 0) & (~is_probe & (labels != labels[probe]))[row_ids]
        )
        probe_totals = np.full(len(totals), totals[probe])
        is_match = similarity.is_reached(
            row_ids[common],
            aligned_weights[common],
            weights[common],
            probe_totals,
            totals,
        )
        matched_labels = np.unique(labels[is_match])
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["item", "other"]
    )
