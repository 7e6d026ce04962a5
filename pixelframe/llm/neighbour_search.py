"""Approximate nearest neighbour (ANN) search over a neighbour graph, using beam search for any number of queries.

Each query maintains a beam of the nearest nodes visited so far. Each iteration visits the unvisited neighbours of the
nodes just added to the beam, and the search stops when no node is added. A shuffle cogroups every graph shard with
every query batch, so traversal stays within a task and only each query's top candidates for that shard are emitted.
Neither the graph nor the queries are broadcast.
"""

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.batches import Batches, map_batches, slices
from pixelframe.llm.neighbour_graph import NeighbourGraph, VectorSpace
from pixelframe.llm.tables import store
from pixelframe.runtime import broadcast_model, cores

# Sized for vectors with no cluster structure, because missing the recall target means rerunning the search.
BEAM_WIDTH = 320
MIN_RECALL = 0.93
RECALL_SAMPLE_SIZE = 200

_ENTRY_POINTS = 32
# Shards are replicated for each query batch, so use small batches only when cores would otherwise be idle.
_MIN_BATCH, _MAX_BATCH = 64, 4096
_CANDIDATES_SCHEMA = "query_id long, vec_id long, distance double"

log = logging.getLogger(__name__)


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = MIN_RECALL,
    width: int = BEAM_WIDTH,
) -> DataFrame:
    """Run :func:`search`, doubling the beam width until recall against brute-force search reaches ``min_recall``.

    Recall is measured on ``RECALL_SAMPLE_SIZE`` queries, sampled by hash, and returned in ``audited_recall``.
    """
    sample_ids = (
        queries.select("vec_id")
        .distinct()
        .orderBy(F.xxhash64("vec_id"))
        .limit(RECALL_SAMPLE_SIZE)
    )
    ground_truth = store(
        exact_search(
            graph, queries.join(F.broadcast(sample_ids), "vec_id", "left_semi"), k
        ),
        "true-neighbours",
    )
    while True:
        results = store(search(graph, queries, k, width), "found-neighbours")
        recall = compute_recall(results, ground_truth)
        if recall >= min_recall:
            return results.withColumn("audited_recall", F.lit(recall))
        if width >= graph.n_nodes:
            raise RuntimeError(
                f"The graph allows a recall of only {recall:.3f}; build it with a higher degree"
            )
        log.warning(
            "A beam of %d nodes gives a recall of %.3f; searching again with twice as many",
            width,
            recall,
        )
        width *= 2


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int = 10, width: int = BEAM_WIDTH
) -> DataFrame:
    """Return the approximate top ``k`` as ``(query_id, rank, vec_id, score)`` for each query ``(vec_id, embedding)``.

    ``score`` is the double-precision Euclidean distance, with ties broken by the smaller id. A query's own id is
    excluded, and fewer than ``k`` rows are returned if there are too few candidates. Queries that cannot be indexed
    return no rows. An id with multiple vectors appears once, with its minimum distance.
    """
    space, packed_queries = graph.space, store(
        graph.space.pack(queries).distinct(), "search-targets"
    )
    n_queries = packed_queries.count()
    batches_to_fill_cores = math.ceil(4 * cores(queries.sparkSession) / graph.n_parts)
    n_batches = max(
        math.ceil(n_queries / _MAX_BATCH),
        min(batches_to_fill_cores, n_queries // _MIN_BATCH),
        1,
    )

    def search_cogroup(nodes: pa.Table, query_batch: pa.Table) -> pa.Table:
        return _search_shard(nodes, query_batch, space, k, max(width, k + 1))

    member_ids = (
        _limit_members_per_node(graph, k)
        .groupBy("node")
        .agg(F.collect_list("vec_id").alias("ids"))
    )
    nodes = graph.nodes.join(member_ids, "node").withColumns(
        {"part": graph.part, "draw": F.xxhash64("vector")}
    )
    packed_queries = packed_queries.withColumn(
        "batch", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_batches))
    )
    node_groups, query_groups = (
        df.repartition(graph.n_parts * n_batches, "part", "batch").groupBy(
            "part", "batch"
        )
        for df in (
            nodes.withColumn("batch", _explode_range(n_batches)),
            packed_queries.withColumn("part", _explode_range(graph.n_parts)),
        )
    )
    return _select_top_k(
        node_groups.cogroup(query_groups).applyInArrow(
            search_cogroup, _CANDIDATES_SCHEMA
        ),
        k,
    )


def exact_search(graph: NeighbourGraph, queries: DataFrame, k: int = 10) -> DataFrame:
    """Compute the ground truth for :func:`search` in one full scan. The query set must be small enough to broadcast."""
    space = graph.space
    broadcast_queries = broadcast_model(space.pack(queries).distinct().toArrow())

    def score_batches(batches: Batches) -> Batches:
        query_ids = broadcast_queries.value["vec_id"].to_numpy()
        query_vectors = space.unpack(broadcast_queries.value["vector"].combine_chunks())
        for batch in slices(batches, 2048):
            vectors = space.unpack(batch["vector"])
            ids = batch["vec_id"].to_numpy()
            for query_id, query_vector in zip(query_ids, query_vectors):
                yield _select_nearest_ids(
                    query_id, ids, _euclidean_distances(vectors, query_vector), k + 1
                )

    candidates = graph.nodes.join(_limit_members_per_node(graph, k), "node").select(
        "vec_id", "vector"
    )
    return _select_top_k(map_batches(candidates, score_batches, _CANDIDATES_SCHEMA), k)


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, counting distance ties as hits, or 1 if there are none."""
    max_distances = ground_truth.groupBy("query_id").agg(
        F.max("score").alias("farthest")
    )
    n_true = ground_truth.count()
    return (
        results.join(max_distances, "query_id").filter("score <= farthest").count()
        / n_true
        if n_true
        else 1.0
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))


def _search_shard(
    nodes: pa.Table, queries: pa.Table, space: VectorSpace, k: int, width: int
) -> pa.Table:
    """Find each query's ``k + 1`` nearest ids, starting from fixed entry points and its own node, if in this shard."""
    results = [_select_nearest_ids(0, np.zeros(0, np.int64), np.zeros(0), 0)]
    if len(nodes) and len(queries):
        nodes = nodes.sort_by("node")
        packed = nodes["vector"].combine_chunks()
        ids = nodes["ids"].combine_chunks()
        adjacency = _build_neighbour_matrix(nodes)
        vectors = space.unpack(packed)
        query_vectors = space.unpack(queries["vector"].combine_chunks())
        entry_points = np.argsort(nodes["draw"].to_numpy())[:_ENTRY_POINTS]
        query_nodes = (
            pc.index_in(queries["vector"], value_set=packed)
            .fill_null(int(entry_points[0]))
            .to_numpy()
        )
        for query_id, query_vector, query_node in zip(
            queries["vec_id"].to_numpy(), query_vectors, query_nodes
        ):
            beam, distances = _beam_search(
                vectors,
                adjacency,
                np.union1d(entry_points, [query_node]),
                query_vector,
                width,
            )
            members = ids.take(beam)
            distances = np.repeat(distances, members.value_lengths().to_numpy())
            results.append(
                _select_nearest_ids(
                    query_id, members.flatten().to_numpy(), distances, k + 1
                )
            )
    return pa.Table.from_batches(results).combine_chunks()


def _build_neighbour_matrix(nodes: pa.Table) -> np.ndarray:
    """Return the row indices of each node's neighbours, padded with its own index. ``nodes`` must be sorted by node."""
    links = nodes["links"].combine_chunks()
    degrees = links.value_lengths().to_numpy()
    matrix = np.repeat(np.arange(len(nodes))[:, None], degrees.max(), axis=1)
    neighbours = np.searchsorted(nodes["node"].to_numpy(), links.flatten().to_numpy())
    matrix[np.arange(degrees.max()) < degrees[:, None]] = neighbours
    return matrix


def _beam_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    frontier: np.ndarray,
    query_vector: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search for one query from the initial ``frontier`` and return the final beam and its distances."""
    beam = frontier[:0]
    distances = np.zeros(0)
    visited = np.zeros(len(vectors), bool)
    while len(frontier):
        visited[frontier] = True
        nodes = np.append(beam, frontier)
        distances = np.append(
            distances, _euclidean_distances(vectors.take(frontier, 0), query_vector)
        )
        cutoff = (
            np.partition(distances, width - 1)[width - 1]
            if len(nodes) > width
            else math.inf
        )
        within_cutoff = np.flatnonzero(distances <= cutoff)
        top_indices = within_cutoff[
            np.lexsort((nodes[within_cutoff], distances[within_cutoff]))[:width]
        ]
        is_neighbour = np.zeros_like(visited)
        is_neighbour[adjacency[nodes[top_indices[top_indices >= len(beam)]]]] = True
        beam = nodes[top_indices]
        distances = distances[top_indices]
        frontier = np.flatnonzero(is_neighbour & ~visited)
    return beam, distances


def _euclidean_distances(vectors: np.ndarray, query_vector: np.ndarray) -> np.ndarray:
    differences = vectors.astype(np.float64)
    differences -= query_vector.astype(np.float64)
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def _select_nearest_ids(
    query_id: int, ids: np.ndarray, distances: np.ndarray, count: int
) -> pa.RecordBatch:
    order = np.lexsort((ids, distances))
    nearest = order[np.sort(np.unique(ids[order], return_index=True)[1])[:count]]
    columns = [np.full(len(nearest), query_id), ids[nearest], distances[nearest]]
    return pa.record_batch(columns, ["query_id", "vec_id", "distance"])


def _limit_members_per_node(graph: NeighbourGraph, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per node, since other ids with the same vector cannot be in any top ``k``."""
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    return (
        graph.members.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    scored = (
        candidates.filter("query_id != vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
