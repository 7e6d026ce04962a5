"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from types import SimpleNamespace

import pytest

from pixelframe import runtime
from pixelframe.queries import (
    catalogue,
    digits,
    features,
    network,
    pixels,
    scores,
    storage,
)
from tests.support.compare import get_executed_plan


def count_python_operators(df):
    return len(
        re.findall(
            r"EvalPython|MapInArrow|MapInPandas|FlatMapGroups", get_executed_plan(df)
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        catalogue.label_from_path,
        catalogue.class_inventory,
        digits.labelled_digit_vectors,
        digits.one_hot_labels,
        digits.validation_holdout,
        features.class_centroids,
        features.feature_coverage,
        pixels.drop_alpha,
        scores.accuracy_and_loss,
        storage.folder_usage,
    ],
)
def test_relational_queries_have_no_python_operators(spark, sample_tables, query):
    assert count_python_operators(query(spark, sample_tables)) == 0


@pytest.mark.parametrize(
    "query",
    [
        digits.digits_predict,
        digits.worst_digit_errors,
        network.grey_colour_agreement,
        network.network_class_by_label,
        network.pooled_embeddings,
        network.spatial_feature_maps,
        network.top_five_classes,
        pixels.approx_distinct_colours,
        pixels.channel_statistics,
        pixels.dual_rgb_tensors,
        pixels.model_input_tensors,
        pixels.pixels_to_image,
        pixels.resize_bicubic,
    ],
)
def test_chained_udfs_use_one_python_operator(spark, sample_tables, query):
    assert count_python_operators(query(spark, sample_tables)) == 1


@pytest.mark.parametrize(
    "query, unread",
    [
        (catalogue.label_from_path, "data"),
        (digits.first_n_examples, "pixels"),
        (features.attach_features, "data"),
        (features.feature_coverage, "data"),
        (scores.confusion_matrix, "probability"),
        (storage.folder_usage, "content"),
    ],
)
def test_unused_large_columns_are_pruned(spark, sample_tables, query, unread):
    assert f"{unread}#" not in get_executed_plan(query(spark, sample_tables))


def test_filters_are_pushed_down_to_scan(spark, sample_tables):
    with runtime.default_conf(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "EqualTo(phase,test)" in get_executed_plan(
            scores.confusion_matrix(spark, sample_tables)
        )
        assert "GreaterThan(height,0)" in get_executed_plan(
            network.pooled_embeddings(spark, sample_tables)
        )


def test_limits_are_applied_before_the_shuffle(spark, sample_tables):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(digits.worst_digit_errors(spark, sample_tables)),
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        scores.preview_scores(spark, sample_tables)
    )


def test_spread_repartitions_only_under_partitioned_input(spark):
    assert "Exchange" not in get_executed_plan(
        runtime.spread(spark.range(100, numPartitions=50), "id")
    )
    assert runtime.spread(
        spark.range(100, numPartitions=1), "id"
    ).rdd.getNumPartitions() == runtime.cores(spark)


@pytest.mark.parametrize(
    "n_keys, join",
    [(10, "BroadcastHashJoin"), (runtime.BROADCAST_ROWS + 1, "SortMergeJoin")],
)
def test_broadcast_if_small_respects_row_threshold(spark, n_keys, join):
    assert join in get_executed_plan(
        spark.range(5).join(
            runtime.broadcast_if_small(spark.range(n_keys)), "id", "left_anti"
        )
    )


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert runtime.scratch_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs://a/b/"}), "x"
    ).startswith("hdfs://a/b/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_folder(make_cluster_session({}), "x")


def test_core_count_uses_max_executors_with_dynamic_allocation():
    conf = {
        "spark.dynamicAllocation.enabled": "true",
        "spark.dynamicAllocation.maxExecutors": "1000",
    }
    context = SimpleNamespace(defaultParallelism=2)
    assert (
        runtime.cores(
            SimpleNamespace(
                conf={**conf, "spark.executor.cores": "4"}, sparkContext=context
            )
        )
        == 4000
    )
