"""Approximate nearest-neighbour graph construction using NN-descent (Dong, Charikar and Li, 2011).

Nodes are hash-partitioned into shards that fit in one task, and edges stay within a shard. This avoids reshuffling a
vector for each of its edges, and keeps the number of passes and the search beam width from growing with the table.

A neighbour's neighbour is likely to be a neighbour, so each pass runs a local join: the forward and reverse neighbours
of each node are compared pairwise, and every node keeps the nearest candidates found so far. All neighbour lists are
bounded by the degree, even in dense regions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm import ragged
from pixelframe.llm.tables import store
from pixelframe.llm.texts import map_chunks

DEGREE = 24
MAX_PASSES = 12
# NN-descent stops when a pass reduces the mean edge distance by less than this fraction.
MIN_IMPROVEMENT = 0.01
# Approximate maximum number of nodes per shard. Shards are smaller if their vectors would exceed ``_SHARD_BYTES``.
NODES_PER_SHARD = 32_768

_SHARD_BYTES = 64 << 20
_GROUPS_PER_BATCH = 32
_CANDIDATES_PER_BATCH = 1 << 20
# Edges kept from the random initialization, so that a search can escape otherwise disconnected clusters.
_N_LONG_RANGE_EDGES = 4
_NODES_SCHEMA = "node long, vector binary, links array<long>"


@dataclass(frozen=True)
class VectorSpace:
    """Binary layout of packed vectors. The input precision is preserved, so distances are unchanged."""

    dimensions: int
    element_type: str

    @classmethod
    def of(cls, vectors: DataFrame) -> "VectorSpace":
        """Infer the space from the most common length among the valid vectors, preferring the largest on ties."""
        length_counts = (
            vectors.filter(_is_valid_row())
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        modal_length = length_counts.agg(
            F.max(F.struct("count", "length"))["length"]
        ).first()[0]
        is_float32 = (
            vectors.schema["embedding"].dataType.elementType.typeName() == "float"
        )
        return cls(modal_length or 1, "float" if is_float32 else "double")

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(np.float32 if self.element_type == "float" else np.float64)

    def pack(self, vectors: DataFrame) -> DataFrame:
        """Pack the valid ``(vec_id, embedding)`` rows of this dimensionality into binary ``(vec_id, vector)`` rows."""
        n_bytes = self.dimensions * self.dtype.itemsize

        def pack_vectors(embeddings: pa.Array) -> pa.Array:
            return ragged.to_binary(
                embeddings.flatten().to_numpy(),
                np.arange(len(embeddings) + 1) * n_bytes,
            )

        valid_rows = vectors.filter(
            _is_valid_row() & (F.size("embedding") == self.dimensions)
        )
        packed = map_chunks(
            pack_vectors,
            "binary",
            F.col("embedding").cast(f"array<{self.element_type}>"),
        )
        return valid_rows.select(F.col("vec_id").cast("long"), packed.alias("vector"))

    def unpack(self, packed: pa.Array) -> np.ndarray:
        return (
            ragged.from_binary(packed)[0].view(self.dtype).reshape(-1, self.dimensions)
        )


@dataclass(frozen=True)
class NeighbourGraph:
    """``nodes(node, vector, links)`` has one row per distinct vector; ``members(node, vec_id)`` maps nodes to ids."""

    space: VectorSpace
    nodes: DataFrame
    members: DataFrame
    n_nodes: int
    n_parts: int

    @property
    def part(self) -> Column:
        """The shard id of a row of ``nodes``. All of a node's neighbours are in the same shard."""
        return _shard_id(self.n_parts)


def build_graph(
    vectors: DataFrame,
    degree: int = DEGREE,
    max_passes: int = MAX_PASSES,
    part_nodes: int = NODES_PER_SHARD,
) -> NeighbourGraph:
    """Build a neighbour graph from the valid ``(vec_id, embedding)`` rows; other columns are ignored.

    A row is skipped if its id is null, or if its vector is null, is all zeros, has a null or non-finite component, or
    differs from the most common length. Equal vectors share a node, duplicate rows count once, and empty input gives an
    empty graph.
    """
    space = VectorSpace.of(vectors)
    rows = store(space.pack(vectors), "packed-vectors")
    # The smallest vec_id is not a unique node id, since the same id may appear with several vectors.
    nodes = store(
        rows.select("vector").distinct().sortWithinPartitions("vector"),
        "distinct-vectors",
        numbered="node",
    )
    members = store(
        rows.join(nodes, "vector").select("node", "vec_id").distinct(), "node-members"
    )
    n_nodes = nodes.count()
    vector_bytes = space.dimensions * space.dtype.itemsize
    n_shards = max(
        math.ceil(n_nodes / part_nodes),
        math.ceil(n_nodes * vector_bytes / _SHARD_BYTES),
        1,
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_shard_graph(shard.sort_by("node"), space, degree, max_passes)

    group_ids = _assign_random_groups(math.ceil(n_nodes / (2 * degree * n_shards)))
    sharded = nodes.withColumns(
        {"part": _shard_id(n_shards).cast("int"), "meetings": group_ids}
    )
    adjacency = (
        sharded.repartitionById(n_shards, "part")
        .groupBy("part")
        .applyInArrow(build_shard, _NODES_SCHEMA)
    )
    return NeighbourGraph(
        space, store(adjacency, "neighbour-graph"), members, n_nodes, n_shards
    )


def _is_valid_row() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("part"), "vector"), F.lit(n_shards))


def _assign_random_groups(n_groups: int) -> Column:
    """Assign each node of a shard to two small groups using independent hashes, so that the groups overlap."""
    group_ids = [
        F.pmod(F.xxhash64(F.lit(salt), "vector"), F.lit(max(n_groups, 1))) * 2 + salt
        for salt in range(2)
    ]
    return F.array(*group_ids)


def _build_shard_graph(
    shard: pa.Table, space: VectorSpace, degree: int, max_passes: int
) -> pa.Table:
    """Compute a shard's ``links`` by NN-descent from the random groups in ``meetings``. Edges use row indices."""
    vectors = space.unpack(shard["vector"].combine_chunks())
    group_ids = shard["meetings"].combine_chunks()
    groups = pa.table(
        {"node": group_ids.flatten(), "other": group_ids.value_parent_indices()}
    )
    edges = initial_edges = _refine_edges(
        _build_edge_table(*np.zeros((3, 0), np.int64)), groups, vectors, degree, degree
    )
    mean_distance = _mean_edge_distance(edges)
    for _ in range(max_passes if len(shard) > 2 * degree else 0):
        edges = _refine_edges(
            edges,
            _add_reverse_edges(edges, degree),
            vectors,
            math.ceil(degree / 4),
            degree,
        )
        prev_distance = mean_distance
        mean_distance = _mean_edge_distance(edges)
        if abs(prev_distance - mean_distance) <= MIN_IMPROVEMENT * prev_distance:
            break

    nodes, neighbours = _distinct_pairs(
        pa.concat_tables(
            [
                _add_reverse_edges(edges, degree),
                _select_nearest_edges(initial_edges, _N_LONG_RANGE_EDGES),
            ]
        )
    )
    links = ragged.to_lists(
        shard["node"].to_numpy()[neighbours],
        np.searchsorted(nodes, np.arange(len(shard) + 1)),
    )
    return shard.select(["node", "vector"]).append_column("links", links)


def _add_reverse_edges(edges: pa.Table, degree: int) -> pa.Table:
    return pa.concat_tables(
        [
            edges,
            _select_nearest_edges(
                edges.rename_columns(["other", "node", "distance"]), degree
            ),
        ]
    )


def _mean_edge_distance(edges: pa.Table) -> float:
    return edges["distance"].to_numpy().sum(dtype=np.float64) / max(len(edges), 1)


def _distinct_pairs(edges: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated ``(node, other)`` pairs as two arrays."""
    pairs = np.sort(edges["node"].to_numpy() << 32 | edges["other"].to_numpy())
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _refine_edges(
    edges: pa.Table,
    groups: pa.Table,
    vectors: np.ndarray,
    n_candidates: int,
    degree: int,
) -> pa.Table:
    """Run a local join on the ``other`` values of each ``node`` in ``groups``; keep the shortest old and new edges."""
    candidates = _generate_candidate_edges(
        *_distinct_pairs(groups), vectors, n_candidates
    )
    while True:
        bounds = _compute_distance_bounds(edges, len(vectors), degree)
        accepted = []
        n_accepted = 0
        for nodes, neighbours, distances in candidates:
            is_within_bound = distances <= bounds[nodes]
            accepted.append(
                (
                    nodes[is_within_bound],
                    neighbours[is_within_bound],
                    distances[is_within_bound],
                )
            )
            n_accepted += is_within_bound.sum()
            if n_accepted >= _CANDIDATES_PER_BATCH:
                break
        if not n_accepted:
            return edges
        edges = _select_nearest_edges(
            pa.concat_tables(
                [edges, _build_edge_table(*map(np.concatenate, zip(*accepted)))]
            ),
            degree,
        )


def _compute_distance_bounds(edges: pa.Table, n_nodes: int, degree: int) -> np.ndarray:
    """Return, for each node, the distance above which a candidate cannot be among its ``degree`` nearest neighbours."""
    nodes = edges["node"].to_numpy()
    kth_indices = np.flatnonzero(_rank_within_node(nodes) == degree - 1)
    bounds = np.full(n_nodes, np.inf, np.float32)
    bounds[nodes[kth_indices]] = edges["distance"].to_numpy()[kth_indices]
    return bounds


def _generate_candidate_edges(
    group_ids: np.ndarray, nodes: np.ndarray, vectors: np.ndarray, n_candidates: int
) -> Iterator[tuple]:
    """Yield edges from each node to its ``n_candidates`` nearest group members, using one matrix product per group."""
    _, offsets, sizes = np.unique(group_ids, return_index=True, return_counts=True)
    for size in np.unique(sizes[sizes > 1]):
        starts = offsets[sizes == size]
        k = min(n_candidates, size - 1)
        for batch_starts in np.array_split(
            starts, math.ceil(len(starts) / _GROUPS_PER_BATCH)
        ):
            group_nodes = nodes[batch_starts[:, None] + np.arange(size)]
            points = vectors[group_nodes].astype(np.float64)
            points -= points[:, :1].copy()
            sq_distances = points @ points.transpose(0, 2, 1)
            sq_norms = np.einsum("mii->mi", sq_distances).copy()
            sq_distances *= -2
            sq_distances += sq_norms[:, :, None] + sq_norms[:, None, :]
            sq_distances[:, np.arange(size), np.arange(size)] = np.inf
            nearest = np.argsort(sq_distances, axis=2)[:, :, :k]
            distances = np.sqrt(
                np.maximum(np.take_along_axis(sq_distances, nearest, axis=2), 0)
            )
            neighbours = np.take_along_axis(group_nodes[:, None, :], nearest, axis=2)
            yield np.repeat(group_nodes, k), neighbours.ravel(), _to_float32(
                distances.ravel()
            )


def _select_nearest_edges(edges: pa.Table, degree: int) -> pa.Table:
    """Return each node's ``degree`` shortest distinct edges, sorted by node and distance."""
    edges = edges.group_by(["node", "other"], use_threads=False).aggregate(
        [("distance", "min")]
    )
    nodes, neighbours, distances = (
        edges[name].to_numpy() for name in ("node", "other", "distance_min")
    )
    order = np.argsort(nodes << 32 | neighbours)
    # Non-negative floats sort in the same order as their bit patterns.
    order = order[
        np.argsort((nodes << 32 | distances.view(np.int32))[order], kind="stable")
    ]
    top_indices = order[_rank_within_node(nodes[order]) < degree]
    return _build_edge_table(
        nodes[top_indices], neighbours[top_indices], distances[top_indices]
    )


def _rank_within_node(nodes: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based rank among the entries of the same node. ``nodes`` must be sorted."""
    return np.arange(len(nodes)) - np.searchsorted(nodes, nodes)


def _to_float32(distances: np.ndarray) -> np.ndarray:
    return np.fmin(distances, np.finfo(np.float32).max).astype(np.float32)


def _build_edge_table(
    nodes: np.ndarray, neighbours: np.ndarray, distances: np.ndarray
) -> pa.Table:
    return pa.table(
        {"node": nodes, "other": neighbours, "distance": _to_float32(distances)}
    )
