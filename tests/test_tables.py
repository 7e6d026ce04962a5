"""Tests for CSV exports, keyed tables and the feature table."""

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pixelframe import runtime
from pixelframe.batches import create_local_dataframe
from pixelframe.kernels.backbones import LayerBackbone
from pixelframe.operators import joins
from pixelframe.plans import feature_store
from pixelframe.plans.feature_export import export_features
from pixelframe.plans.projection import build_projection_table
from pixelframe.sources.keyed_table import KeyedTable
from pixelframe.sources.tables import IMAGE_FIELDS, SCHEMAS
from tests.support.builders import (
    day,
    make_image_row,
    random_image,
    read_files,
    make_tiny_backbone,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_rows

PAIR_SCHEMA = "name string, number int"


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)


@pytest.fixture
def counting_model(tmp_path_factory):
    """Return a model that counts the images it processes, using a file shared across tasks."""
    counter_path = tmp_path_factory.mktemp("tally") / "images"

    class CountingBackbone(LayerBackbone):
        def run(self, images, outputs):
            with counter_path.open("a") as file:
                file.write("|" * sum(image.any() for image in images))
            return super().run(images, outputs)

        @property
        def n_seen(self):
            return counter_path.stat().st_size

    return CountingBackbone(make_tiny_backbone().layers, make_tiny_backbone().spec)


def photos(spark, image_ids):
    return create_local_dataframe(
        spark,
        [make_image_row(f"class/{n}", random_image(n)) for n in image_ids],
        IMAGE_FIELDS,
    )


def test_ml_vectors_round_trip_through_export(spark, tmp_path):
    rows = [("", "a,b", Vectors.dense(0.1, 1e-300)), ("c", None, None)]
    exported_df = export_features(
        spark.createDataFrame(rows, ["origin", "label", "features"]), f"{tmp_path}/out"
    )
    assert (
        sorted(exported_df.select("origin", "label", "dense_features").collect())
        == rows
    )


def test_keyed_table_applies_changes_in_order_across_compactions(
    spark, tmp_path, either_join
):
    table, expected = (
        KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"], max_batches=3),
        {},
    )
    assert table.read().count() == 0
    for changes in [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "x": None},
        {"a": None, None: 3},
        {"a": 4},
        {"b": None},
    ]:
        table.merge(
            create_local_dataframe(spark, list(changes.items()), PAIR_SCHEMA),
            deleted=F.col("number").isNull(),
        )
        expected |= changes
        assert_same_rows(table.read(), [row for row in expected.items() if row[1]])
    assert len(table.superseded()) == 4


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"])
    table.merge(create_local_dataframe(spark, [("a", 1)], PAIR_SCHEMA))
    failing_df = spark.range(4).select(
        F.lit("a").alias("name"), (F.lit(1) / (F.col("id") - 3)).alias("number")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.merge(failing_df)
    assert collect_rows(table.read()) == [("a", 1)]
    table.merge(create_local_dataframe(spark, [("a", 2)], PAIR_SCHEMA))
    assert collect_rows(table.read()) == [("a", 2)]


def test_hash_filter_has_no_false_negatives_and_join_removes_false_positives(
    spark, monkeypatch
):
    large_df = spark.range(300_000)
    keys_df = spark.range(0, 300_000, 100)
    assert (
        3000
        < joins.candidates(large_df, keys_df, "id", n_bits=1 << 17).count()
        < 12_000
    )
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FILTER_BITS", 1 << 17)
    assert_same_rows(
        joins.semi_join_keys(large_df, keys_df, "id"), collect_rows(keys_df)
    )


def test_backfill_embeds_each_photo_once(spark, tmp_path, counting_model, either_join):
    for image_ids in (range(3), range(5), range(5)):
        features_df = feature_store.backfill(
            photos(spark, image_ids), counting_model, f"{tmp_path}/features"
        )
    assert_same_rows(
        features_df.select("origin", "run_no"),
        [(f"class/{n}", 1 if n < 3 else 2) for n in range(5)],
    )
    assert counting_model.n_seen == 5


def test_merge_embeds_only_latest_puts_and_is_idempotent(
    spark, tmp_path, counting_model
):
    table = feature_store.feature_table(spark, str(tmp_path))
    feature_store.load_photos(table, photos(spark, range(3)), make_tiny_backbone())
    puts = [
        (n, "put", day(n % 5), day(9), make_image_row("class/0", random_image(n)))
        for n in range(20)
    ]
    delete = (50, "delete", day(0), day(9), make_image_row("class/1", random_image(1)))
    arrivals_df = create_local_dataframe(
        spark, [*puts, delete], SCHEMAS["photo_arrivals"]
    )

    feature_store.merge_changes(table, arrivals_df, counting_model)

    assert_same_rows(
        table.read().select("origin", "arrival_id"),
        [("class/0", 19), ("class/2", None)],
    )
    assert counting_model.n_seen == 1
    merged_rows = collect_rows(table.read())
    feature_store.merge_changes(table, arrivals_df, make_tiny_backbone())
    assert_same_rows(table.read(), merged_rows, tolerance=0)


def test_fitting_and_projecting_share_one_inference_pass(spark, counting_model):
    assert (
        len(
            collect_rows(
                build_projection_table(photos(spark, range(4)), counting_model)
            )
        )
        == 4
    )
    assert counting_model.n_seen == 4
