"""Tests for NN-descent and greedy graph search, using brute-force k-NN as the reference."""

import math

import numpy as np
import pytest

from pixelframe.batches import create_local_dataframe
from pixelframe.llm import queries
from pixelframe.llm.neighbour_graph import build_graph
from pixelframe.llm.neighbour_search import exact_search, nearest_neighbours, search
from tests.llm import support
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jobs import started_jobs

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
POINTS = (
    np.random.default_rng(0).normal(size=(900, 6)) + np.repeat([0, 0, 50], 300)[:, None]
)


def brute_force_knn(points, query_points, k):
    rows = []
    for query_id, query_vector in query_points:
        candidates = sorted(
            (math.dist(point, query_vector), vec_id)
            for vec_id, point in points
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
        ]
    return rows


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def graph(spark):
    return build_graph(
        create_local_dataframe(spark, list(enumerate(POINTS.tolist())), VECTOR_SCHEMA),
        degree=10,
    )


def test_nn_descent_graph_has_high_recall(graph):
    vec_id_by_node = dict(collect_rows(graph.members))
    edges = [
        (vec_id_by_node[node], 0, vec_id_by_node[neighbour])
        for node, neighbours in collect_rows(graph.nodes.drop("vector"))
        for neighbour in neighbours
    ]
    assert len(vec_id_by_node) == len(POINTS) and len(edges) <= len(POINTS) * 24
    assert (
        compute_recall(
            edges,
            brute_force_knn(list(enumerate(POINTS)), list(enumerate(POINTS))[::9], 5),
        )
        > 0.95
    )


def test_search_finds_neighbours_of_unseen_vectors_in_both_clusters(spark, graph):
    query_points = [(-n, (POINTS[30 * n] + 0.3).tolist()) for n in range(1, 30)]
    expected = brute_force_knn(list(enumerate(POINTS)), query_points, 5)
    query_df = create_local_dataframe(spark, query_points, VECTOR_SCHEMA)
    assert (
        compute_recall(collect_rows(search(graph, query_df, 5, width=16)), expected)
        > 0.95
    )
    assert_same_rows(exact_search(graph, query_df, 5), expected, 1e-12)


def test_search_does_not_trigger_a_job_per_hop(spark, graph):
    query_df = create_local_dataframe(
        spark,
        [(-n, (POINTS[30 * n] + 0.3).tolist()) for n in range(1, 30)],
        VECTOR_SCHEMA,
    )
    with started_jobs(spark) as jobs:
        assert len(search(graph, query_df, 5, width=16).collect()) == 29 * 5
    assert len(jobs) <= 15


def test_search_covers_all_graph_partitions(spark):
    points = [
        *enumerate(POINTS.tolist()),
        *((n, POINTS[0].tolist()) for n in range(1000, 1020)),
    ]
    partitioned_graph = build_graph(
        create_local_dataframe(spark, points, VECTOR_SCHEMA), degree=10, part_nodes=200
    )
    partition_by_node = dict(
        collect_rows(partitioned_graph.nodes.select("node", partitioned_graph.part))
    )
    assert len(partition_by_node) == len(POINTS) and set(
        partition_by_node.values()
    ) == set(range(5))
    assert all(
        partition_by_node[node] == partition_by_node[neighbour]
        for node, neighbours in collect_rows(partitioned_graph.nodes.drop("vector"))
        for neighbour in neighbours
    )
    result = search(
        partitioned_graph,
        create_local_dataframe(spark, points[::7], VECTOR_SCHEMA),
        5,
        width=64,
    )
    assert_same_rows(result, brute_force_knn(points, points[::7], 5), 1e-12)


def test_beam_width_increases_until_target_recall_is_met(spark, caplog):
    points = list(enumerate(np.random.default_rng(1).normal(size=(150, 30)).tolist()))
    vectors = create_local_dataframe(spark, points, VECTOR_SCHEMA)
    actual = collect_rows(
        nearest_neighbours(
            build_graph(vectors, degree=4, max_passes=0), vectors, k=3, width=8
        )
    )
    assert "searching again" in caplog.text
    assert (
        compute_recall(actual, brute_force_knn(points, points, 3))
        == pytest.approx(actual[0][4])
        and actual[0][4] >= 0.9
    )


def test_query_skips_invalid_rows_and_breaks_ties_by_id(spark, tmp_path):
    points = [(n, [1.0, 2.0]) for n in range(100, 130)] + [
        (n, [n % 3 + 5.0, n % 5]) for n in range(15)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *points,
        *points[:3],
        (None, [1.0, 2.0]),
        *((100 * n, vector) for n, vector in enumerate(invalid_vectors, 2)),
    ]
    result = queries.nearest_embeddings(
        spark, support.write_corpus_tables(tmp_path, embeddings=rows)
    )
    assert result.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    expected = brute_force_knn(
        points, [point for point in points if point[0] % 100 == 0], 10
    )
    assert_same_rows(result.drop("audited_recall"), expected, 1e-15)


@pytest.mark.parametrize("n_points", [1, 3])
def test_search_returns_all_candidates_when_fewer_than_k(spark, n_points):
    points = [(n, [n + 0.1]) for n in range(n_points)]
    vectors = create_local_dataframe(spark, points, VECTOR_SCHEMA)
    assert_same_rows(
        search(build_graph(vectors), vectors), brute_force_knn(points, points, 10)
    )
