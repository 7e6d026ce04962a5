"""Batch inference over a column. The model is broadcast once and initialised at most once per task.

For images, resizing, normalisation and inference run in a single UDF, so input tensors never enter the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.batches import batch_udf, from_matrix, matrix_udf, slices
from pixelframe.functions.images import image_column, tensor_udf, unpack_images
from pixelframe.kernels import pixels
from pixelframe.kernels.backbones import (
    EMBEDDING,
    FEATURE_MAP,
    PROBABILITIES,
    Backbone,
    LayerBackbone,
)
from pixelframe.kernels.layers import Network, forward
from pixelframe.operators.images import filter_valid_images
from pixelframe.runtime import broadcast_model

BATCH_SIZE = 32

# Streamed images are not all held in memory at once, so a larger batch can amortise reading the head's weights.
_UNSTACKED_BATCH_SIZE = 128

Predict = Callable[[np.ndarray], np.ndarray]


def embed(images: Column | str, model: Backbone) -> Column:
    """Compute each image's embedding by global average pooling of its feature map."""
    return _infer_single_output(images, model.without_head(), EMBEDDING)


def feature_map(images: Column | str, model: Backbone) -> Column:
    """Compute each image's unpooled feature map, flattened in (row, column, channel) order."""
    return _infer_single_output(images, model.without_head(), FEATURE_MAP)


def classify(images: Column | str, model: Backbone) -> Column:
    """Predict class probabilities for each image."""
    return _infer_single_output(images, model, PROBABILITIES)


def model_outputs(
    images: Column | str, model: Backbone, outputs: Sequence[str]
) -> Column:
    """Return a struct of the requested outputs ('feature_map', 'embedding', 'probabilities') from one forward pass."""
    model_broadcast = broadcast_model(model)

    def infer(batch: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _infer_batch(model_broadcast.value, batch, outputs), outputs
        )

    return batch_udf(
        infer, ", ".join(f"{name} array<float>" for name in outputs), BATCH_SIZE
    )(images)


def apply_model(
    vectors: Column | str, weights: object, make_predict_fn: Callable[[object], Predict]
) -> Column:
    """Apply any model to a vector column. ``make_predict_fn(weights)`` must return a batch prediction function."""
    weights_broadcast = broadcast_model(weights)
    predictor = _LazyPredictor(lambda: make_predict_fn(weights_broadcast.value))

    def predict(batch: np.ndarray) -> np.ndarray:
        return predictor.value(batch)

    return matrix_udf(predict, "float")(vectors)


def apply_network(vectors: Column | str, network: Network) -> Column:
    """Apply a dense network in double precision, so that identical inputs round to identical float outputs."""

    def make_predict_fn(layers: Network) -> Predict:
        return partial(forward, [layer.astype(np.float64) for layer in layers])

    return apply_model(vectors, network, make_predict_fn)


def top_classes(probabilities: Column | str, n: int) -> Column:
    """Return the top ``n`` ``(class_no, probability)`` pairs by descending probability, then ascending class number."""

    def select_top_n(row: np.ndarray) -> list[tuple[int, float]]:
        threshold = np.partition(row, -n)[-n] if n < len(row) else -np.inf
        candidates = np.flatnonzero(row >= threshold)
        top_indices = candidates[np.argsort(-row[candidates], kind="stable")[:n]]
        return list(zip(top_indices.tolist(), row[top_indices].tolist()))

    return tensor_udf(
        select_top_n, "array<struct<class_no: int, probability: double>>"
    )(probabilities)


def with_top_class(df: DataFrame, probabilities: Column) -> DataFrame:
    """Add the most probable ``class_no`` and its ``probability``."""
    return df.withColumn("_best", F.get(top_classes(probabilities, 1), 0)).select(
        *df.columns, "_best.*"
    )


def crosstab_predictions(images_df: DataFrame, model: Backbone) -> DataFrame:
    """Cross-tabulate the ``label`` of valid images against the model's top-1 prediction."""
    counts_df = (
        with_top_class(filter_valid_images(images_df), classify(image_column(), model))
        .groupBy("label", "class_no")
        .agg(
            F.count("*").alias("n_photos"),
            F.avg("probability").alias("mean_probability"),
        )
    )
    label_share = F.col("n_photos") / F.sum("n_photos").over(
        Window.partitionBy("label")
    )
    return counts_df.select(
        "label",
        "class_no",
        "n_photos",
        label_share.alias("label_share"),
        "mean_probability",
    )


def measure_colour_dependence(images_df: DataFrame, model: Backbone) -> DataFrame:
    """Measure top-1 agreement and embedding distance between images and their greyscale versions, per ``label``."""
    model_broadcast = broadcast_model(model)

    def compare(batch: pa.Array) -> pa.Array:
        colour_mask = np.array(
            [pixels.has_colour(image) for image in _iter_images(batch)]
        )
        same_class = np.ones(len(batch), bool)
        distances = np.zeros(len(batch))
        if colour_mask.any():
            colour_images = compress(_iter_images(batch), colour_mask)
            same_class[colour_mask], distances[colour_mask] = _compare_with_greyscale(
                model_broadcast.value, colour_images
            )
        return pa.StructArray.from_arrays(
            [same_class, distances], ["same_class", "distance"]
        )

    batch_size = (
        _UNSTACKED_BATCH_SIZE if isinstance(model, LayerBackbone) else BATCH_SIZE
    )
    comparison = batch_udf(
        compare, "same_class boolean, distance double", batch_size // 2
    )(image_column())
    return (
        filter_valid_images(images_df)
        .select("label", comparison.alias("change"))
        .groupBy("label")
        .agg(
            F.count("*").alias("n_photos"),
            F.count_if("change.same_class").alias("n_same_class"),
            F.avg("change.distance").alias("mean_distance"),
            F.max("change.distance").alias("max_distance"),
        )
    )


@dataclass
class _LazyPredictor:
    make: Callable[[], Predict]

    @cached_property
    def value(self) -> Predict:
        return self.make()


def _iter_images(batch: pa.Array) -> Iterator[np.ndarray]:
    """Yield a batch's images, unpacking them in small chunks because unpacking copies the pixel data."""
    for chunk in slices([batch], BATCH_SIZE // 2):
        yield from unpack_images(chunk)


def _compare_with_greyscale(
    model: Backbone, images: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each image has the same top class in greyscale, and the L2 distance between the two embeddings."""
    inputs = (
        variant
        for resized in map(model.spec.fit, images)
        for variant in (resized, pixels.to_grey(resized))
    )
    if not isinstance(model, LayerBackbone):
        inputs = np.stack([pixels.to_bgr(image) for image in inputs])
    embeddings, probabilities = model.run(inputs, (EMBEDDING, PROBABILITIES))
    classes = probabilities.argmax(axis=1)
    deltas = np.subtract(embeddings[::2], embeddings[1::2], dtype=np.float64)
    return classes[::2] == classes[1::2], np.linalg.norm(deltas, axis=1)


def _infer_single_output(images: Column | str, model: Backbone, output: str) -> Column:
    model_broadcast = broadcast_model(model)

    def infer(batch: pa.Array) -> pa.Array:
        return _infer_batch(model_broadcast.value, batch, [output])[0]

    return batch_udf(infer, "array<float>", BATCH_SIZE)(images)


def _infer_batch(
    model: Backbone, batch: pa.Array, outputs: Sequence[str]
) -> list[pa.Array]:
    images = unpack_images(batch)
    inputs = [model.spec.fit(image) for image in images if image is not None]
    results = (
        model.run(np.stack(inputs), outputs)
        if inputs
        else [np.empty((0, 0), np.float32)] * len(outputs)
    )
    valid_mask = np.array([image is not None for image in images])
    return [from_matrix(result, valid_mask) for result in results]
