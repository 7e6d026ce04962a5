"""Tests for image backbones, model files and inference on DataFrame columns."""

from dataclasses import replace

import numpy as np
import onnxruntime
import pytest

from pixelframe import runtime
from pixelframe.batches import create_local_dataframe
from pixelframe.functions.images import image_column, to_model_input
from pixelframe.kernels.backbones import LayerBackbone
from pixelframe.kernels.layers import forward
from pixelframe.kernels.pixels import InputSpec
from pixelframe.operators import inference
from pixelframe.queries.network import pretrained_network_features
from pixelframe.sources.model_files import read_backbone, write_layers
from pixelframe.sources.tables import IMAGE_FIELDS
from tests.support.brute_force import ReferenceTables
from tests.support.builders import (
    make_conv_layers,
    make_image_row,
    random_image,
    make_tiny_backbone,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.onnx_files import write_onnx

OUTPUTS = ("feature_map", "embedding", "probabilities")
OTHER_SPEC = InputSpec(8, 12, "rgb", means=(120, 110, 100), scales=(0.5, 1.0, 2.0))


@pytest.fixture
def photos(spark):
    rows = [
        make_image_row(str(n), random_image(n, 3 + n, 7, (1, 3, 4)[n % 3]))
        for n in range(6)
    ]
    return create_local_dataframe(
        spark, [*rows, ("broken", 1, 1, 3, 16, b"")], IMAGE_FIELDS
    )


def run_inference(df, model):
    return df.withColumn(
        "out", inference.model_outputs(image_column(), model, OUTPUTS)
    ).select("origin", "out.*")


def test_fused_inference_matches_separate_operators(photos):
    model = make_tiny_backbone(OTHER_SPEC)
    expected = [("broken", None, None, None)]
    tensors_df = photos.filter("origin != 'broken'").select(
        "origin", to_model_input(image_column(), OTHER_SPEC)
    )
    for origin, tensor in collect_rows(tensors_df):
        feature_map = forward(model.trunk, np.reshape(tensor, (1, 8, 12, 3)))
        expected.append(
            (
                origin,
                feature_map.ravel(),
                feature_map.mean(axis=(0, 1, 2)),
                forward(model.layers[-1:], feature_map)[0],
            )
        )
    assert_same_rows(run_inference(photos, model), expected, 1e-5)


def test_onnx_model_matches_layer_backbone(photos, tmp_path):
    model = make_tiny_backbone(OTHER_SPEC)
    write_onnx(model, f"{tmp_path}/model.onnx")
    onnx_model = read_backbone(
        f"{tmp_path}/model.onnx", replace(OTHER_SPEC, channels_first=True)
    )
    expected = collect_rows(run_inference(photos, model))
    assert_same_rows(run_inference(photos, onnx_model), expected, 1e-5)
    assert_same_rows(
        run_inference(
            photos, replace(onnx_model, output_names={"embedding": "absent"})
        ),
        expected,
        1e-5,
    )
    with pytest.raises(ValueError, match="is named as its feature_map"):
        replace(onnx_model, output_names={"feature_map": "absent"}).run(
            np.zeros((1, 8, 12, 3), np.uint8), OUTPUTS
        )


def test_rescaling_preserves_model_outputs(photos):
    model = make_tiny_backbone(OTHER_SPEC)
    assert_same_rows(
        run_inference(photos, model.rescaled((0.1, 0.2, 0.3))),
        collect_rows(run_inference(photos, model)),
        1e-5,
    )


def test_embedding_is_independent_of_other_rows_in_batch(spark):
    rows = [make_image_row(str(n % 3), random_image(n % 3)) for n in range(75)]
    embeddings_df = (
        create_local_dataframe(spark, rows, IMAGE_FIELDS)
        .coalesce(2)
        .select(inference.embed(image_column(), make_tiny_backbone()))
    )
    assert embeddings_df.distinct().count() == 3


@pytest.mark.parametrize("activation", ["relu", "linear"])
@pytest.mark.parametrize(
    "shapes",
    [[(2, 3, 256)], [(2, 3, 4), (2, 4, 130)], [(1, 3, 4), (2, 4, 5), (1, 5, 384)]],
)
def test_single_channel_inference_without_feature_map_matches_full_three_channel_pass(
    shapes, activation
):
    *stem, last_conv, head = make_conv_layers(shapes, 5)
    model = LayerBackbone(
        [*stem, replace(last_conv, activation=activation), head], OTHER_SPEC
    )
    grey_images = [random_image(n, 8, 12, 1) for n in range(3)]
    for actual, expected in zip(
        model.run(iter(grey_images), OUTPUTS[1:]),
        model.run(np.repeat(grey_images, 3, axis=3), OUTPUTS)[1:],
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-6)


def make_labelled_photos(spark, labelled_images, *extra_rows):
    rows = [
        *(make_image_row(label, samples) for label, samples in labelled_images),
        *extra_rows,
    ]
    return (
        create_local_dataframe(spark, rows, IMAGE_FIELDS)
        .withColumnRenamed("origin", "label")
        .coalesce(1)
    )


@pytest.mark.parametrize("as_onnx", [False, True])
def test_colour_dependence_matches_full_colour_and_grey_passes(
    spark, tmp_path, as_onnx
):
    model = make_tiny_backbone(OTHER_SPEC)
    metrics_by_label = {}
    labelled_images = [
        (("a", None, "b", "a")[n % 4], random_image(n % 50, channels=(1, 3, 4)[n % 3]))
        for n in range(200)
    ]
    for label, samples in labelled_images:
        colour = OTHER_SPEC.fit(samples)
        batch = np.uint8([colour, np.dstack([colour.sum(axis=2) // 3] * 3)])
        _, embeddings, probabilities = model.run(batch, OUTPUTS)
        metrics = np.equal(*probabilities.argmax(axis=1)), np.linalg.norm(
            np.subtract(*embeddings)
        )
        metrics_by_label.setdefault(label, []).append(metrics)
    columns = {label: zip(*rows) for label, rows in metrics_by_label.items()}
    expected = [
        (label, len(matches), sum(matches), np.mean(distances), max(distances))
        for label, (matches, distances) in columns.items()
    ]

    if as_onnx:
        write_onnx(model, f"{tmp_path}/model.onnx")
        model = read_backbone(
            f"{tmp_path}/model.onnx", replace(OTHER_SPEC, channels_first=True)
        )
    df = make_labelled_photos(
        spark,
        labelled_images,
        ("a", 1, 1, 3, 16, b""),
        ("c", None, None, None, None, None),
    )
    assert_same_rows(inference.measure_colour_dependence(df, model), expected, 1e-5)
    assert inference.measure_colour_dependence(df.limit(0), model).count() == 0


def test_colour_dependence_uses_single_channel_grey_and_skips_grey_photos(spark):
    channel_count = spark.sparkContext.accumulator(0)

    class ChannelCountingBackbone(LayerBackbone):
        def run(self, images, outputs):
            images = list(images)
            channel_count.add(sum(samples.shape[2] for samples in images))
            return super().run(images, outputs)

    model = ChannelCountingBackbone(make_tiny_backbone().layers, OTHER_SPEC)
    grey = random_image(1, channels=1)
    grey_images = [
        ("grey", samples)
        for samples in (
            grey,
            np.dstack([grey] * 3),
            np.dstack([grey] * 3 + [255 - grey]),
        )
    ]
    assert collect_rows(
        inference.measure_colour_dependence(
            make_labelled_photos(spark, grey_images), model
        )
    ) == [("grey", 3, 3, 0.0, 0.0)]
    assert channel_count.value == 0
    collect_rows(
        inference.measure_colour_dependence(
            make_labelled_photos(spark, [*grey_images, ("colour", random_image(2))]),
            model,
        )
    )
    assert channel_count.value == 3 + 1


def test_top_classes_breaks_ties_by_lowest_class_index(spark):
    df = create_local_dataframe(
        spark, [([0.25, 0.125, 0.25, 0.125, 0.25],), ([1.0],)], "p array<float>"
    )
    assert collect_rows(df.select(inference.top_classes("p", 4)["class_no"])) == [
        ([0, 2, 4, 1],),
        ([0],),
    ]


def test_apply_model_builds_model_once_per_task(spark):
    build_count = spark.sparkContext.accumulator(0)

    def build_model(weights):
        build_count.add(1)
        return lambda batch: batch @ weights

    df = create_local_dataframe(
        spark, [([1.0, 2.0],), (None,)] * 3000, "x array<float>"
    ).coalesce(1)
    result_df = df.select(
        inference.apply_model("x", np.array([[3.0], [4.0]]), build_model)
    )
    assert collect_rows(result_df) == [([11.0],), (None,)] * 3000
    assert build_count.value == 1


def test_model_too_large_to_broadcast_raises(spark, tmp_path, monkeypatch):
    write_layers(make_tiny_backbone().layers, f"{tmp_path}/layers.parquet")
    monkeypatch.setattr(runtime, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="every task must hold it"):
        read_backbone(f"{tmp_path}/layers.parquet")
    with pytest.raises(ValueError, match="every task must hold it"):
        inference.embed(image_column(), make_tiny_backbone())


def test_pretrained_resnet_runs_on_every_valid_photo(spark, sample_tables, tmp_path):
    (model_file,) = ReferenceTables(sample_tables).rows("model_files")
    rows = [
        (*make_image_row(f"a/{n}", random_image(n, 224, 224)), None) for n in range(3)
    ]
    rows.append(("a/bad", -1, -1, -1, -1, b"", None))
    folder = write_tables(
        tmp_path,
        {
            "photos": rows,
            "model_files": [(model_file["file_name"], model_file["content"])],
        },
    )
    batch = np.float32(
        [
            random_image(n, 224, 224) - np.array([103.939, 116.779, 123.68])
            for n in range(3)
        ]
    )
    outputs = onnxruntime.InferenceSession(model_file["content"]).run(
        ["embedding", "probabilities"], {"image": batch}
    )
    expected = [
        (f"a/{n}", "a", embedding, p.argmax(), p.max())
        for n, (embedding, p) in enumerate(zip(*outputs))
    ]

    assert_same_rows(pretrained_network_features(spark, folder), expected, 1e-4)
    (tmp_path / "own.onnx").write_bytes(model_file["content"])
    assert_same_rows(
        pretrained_network_features(spark, folder, f"{tmp_path}/own.onnx"),
        expected,
        1e-4,
    )


def test_missing_model_file_raises(spark, empty_tables):
    with pytest.raises(FileNotFoundError, match="residual50.onnx"):
        pretrained_network_features(spark, empty_tables)
