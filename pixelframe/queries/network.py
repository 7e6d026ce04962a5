"""Queries that run neural network inference on the photos."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.images import image_column, tensor_udf
from pixelframe.kernels.backbones import EMBEDDING, infer_output_size
from pixelframe.operators import inference
from pixelframe.plans import feature_store
from pixelframe.queries.inputs import load_backbone, photos
from pixelframe.runtime import scratch_folder
from pixelframe.sources.model_files import read_backbone, read_backbone_from_table
from pixelframe.sources.tables import read_table

RESNET_MODEL_FILE = "residual50.onnx"


def pooled_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each valid photo's embedding using the network without its final layer."""
    return feature_store.embed_photos(photos(spark, sf_dir), load_backbone(sf_dir))


def pretrained_network_features(
    spark: SparkSession, sf_dir: str, model_file: str | None = None
) -> DataFrame:
    """Embed and classify each valid photo with a user-supplied ResNet-50 model on ONNX Runtime.

    The model is loaded from ``model_file`` if given, otherwise from the ``model_files`` table.
    """
    if model_file is None:
        model = read_backbone_from_table(
            read_table(spark, sf_dir, "model_files"), RESNET_MODEL_FILE
        )
    else:
        model = read_backbone(model_file)
    return feature_store.embed_and_classify(photos(spark, sf_dir), model)


def spatial_feature_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sum, position-weighted sum and maximum per cell of each valid photo's unpooled feature map."""
    model = load_backbone(sf_dir)
    n_channels = infer_output_size(model, EMBEDDING)

    def compute_cell_stats(flat_feature_map: np.ndarray) -> list[tuple]:
        cells = flat_feature_map.reshape(-1, n_channels)
        sums = cells.astype(np.float64) @ np.column_stack(
            [np.ones(n_channels), np.arange(1.0, n_channels + 1)]
        )
        return list(
            zip(range(len(cells)), *sums.T.tolist(), cells.max(axis=1).tolist())
        )

    schema = "array<struct<cell_no: int, value_sum: double, weighted_sum: double, max_value: double>>"
    cell_stats = tensor_udf(compute_cell_stats, schema)(
        inference.feature_map(image_column(), model)
    )
    return photos(spark, sf_dir).select("origin", F.inline_outer(cell_stats))


def top_five_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most probable classes for each valid photo."""
    top_classes = inference.top_classes(
        inference.classify(image_column(), load_backbone(sf_dir)), 5
    )
    ranked_df = photos(spark, sf_dir).select(
        "origin", F.posexplode_outer(top_classes).alias("position", "best")
    )
    return ranked_df.select(
        "origin", (F.col("position") + 1).alias("rank_no"), "best.*"
    )


def network_class_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate folder labels and top predicted classes to show which labels the network already separates."""
    return inference.crosstab_predictions(photos(spark, sf_dir), load_backbone(sf_dir))


def grey_colour_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure, per class, how much the network's output changes when the photos are converted to greyscale."""
    return inference.measure_colour_dependence(
        photos(spark, sf_dir), load_backbone(sf_dir)
    )


def feature_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all photo embeddings into a feature table, merge in the change feed, and return the result."""
    model = load_backbone(sf_dir)
    table = feature_store.feature_table(spark, scratch_folder(spark, "features"))
    feature_store.load_photos(table, photos(spark, sf_dir), model)
    feature_store.merge_changes(
        table, read_table(spark, sf_dir, "photo_arrivals"), model
    )
    return table.read().select("origin", "label", "arrival_id", "feature_norm")
