"""Tests for materialized intermediate tables and sparse joins."""

import pytest

from pixelframe.llm import tables
from pixelframe.llm.tables import join_sparse, split_by_keys, store
from pixelframe.runtime import cores, forced_settings, get_shared_folder
from tests.support.compare import collect_rows


@pytest.mark.parametrize("merges_partitions", [True, False])
def test_small_table_is_written_to_few_files_in_shared_folder(spark, merges_partitions):
    settings = {
        "spark.sql.shuffle.partitions": 50,
        "spark.sql.adaptive.coalescePartitions.enabled": merges_partitions,
    }
    with forced_settings(spark, settings):
        stored_df = store(
            spark.range(900).selectExpr("id % 300 AS id").distinct(),
            "test",
            numbered="row",
        )
    ids, row_ids = zip(*collect_rows(stored_df))
    assert sorted(ids) == list(range(300)) and len(set(row_ids)) == 300
    assert len(stored_df.inputFiles()) <= cores(spark)
    assert all(
        get_shared_folder(spark).rpartition("/")[2] in path
        for path in stored_df.inputFiles()
    )


def test_key_filter_has_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_keys(
        spark.range(5000), spark.range(0, 5000, 100), "id"
    )
    assert (
        50 <= candidates_df.count() < 400
        and candidates_df.union(unmatched_df).distinct().count() == 5000
    )


def test_sparse_join_keeps_all_matches_with_undersized_filter(spark, monkeypatch):
    monkeypatch.setattr(tables, "FILTER_BITS", 8)
    assert join_sparse(spark.range(5000), spark.range(0, 5000, 100), "id").count() == 50
