"""Statistics for image datasets. Pixels are aggregated per image first, so raw pixel data is never shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.batches import Batches, slices, value_udf
from pixelframe.functions.images import (
    IMAGE_TYPE,
    image_column,
    is_valid,
    to_record,
    unpack_images,
)
from pixelframe.functions.paths import folder_label, is_training
from pixelframe.kernels import pixels
from pixelframe.kernels.pixels import RESNET50_INPUT
from pixelframe.operators.images import map_images, filter_valid_images
from pixelframe.operators.sums import sum_by_key

CHANNELS = ("blue", "green", "red")

# 2^14 buckets give the HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14


def describe_table(images_df: DataFrame) -> DataFrame:
    """Return a single-row summary of the table's size and schema."""
    return images_df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(images_df.columns)).alias("n_columns"),
        F.lit(",".join(images_df.columns)).alias("column_names"),
        F.count_if(is_valid()).alias("n_valid"),
        F.count_distinct(folder_label("origin")).alias("n_labels"),
        F.coalesce(F.sum(F.length("data")), F.lit(0)).alias("data_bytes"),
    )


def summarise_images(images_df: DataFrame, by: str = "label") -> DataFrame:
    """Count training, held-out and invalid images per group, and summarise the formats and sizes of valid images."""
    valid = is_valid()
    n_pixels = F.when(is_valid(), F.col("height").cast("long") * F.col("width"))
    return images_df.groupBy(by).agg(
        F.count("*").alias("n_photos"),
        (F.count("*") - F.count_if(valid)).alias("n_invalid"),
        F.count_if(valid & is_training()).alias("n_training"),
        F.count_if(valid & ~is_training()).alias("n_held_out"),
        F.count_if(valid & (F.col("nchannels") == 1)).alias("n_grey"),
        F.count_if(valid & (F.col("nchannels") == 4)).alias("n_alpha"),
        F.min(n_pixels).alias("min_pixels"),
        F.max(n_pixels).alias("max_pixels"),
    )


def compute_channel_moments(images_df: DataFrame, by: str) -> DataFrame:
    """Compute the count, mean and population standard deviation of pixel values per group and colour channel."""

    def compute_channel_sums(image: np.ndarray) -> list[tuple]:
        planes = np.ascontiguousarray(
            pixels.to_bgr(image).transpose(2, 0, 1), np.float64
        ).reshape(3, -1)
        return [
            (name, len(plane), int(plane.sum()), int(plane @ plane))
            for name, plane in zip(CHANNELS, planes)
        ]

    sums_type = "array<struct<channel: string, n_pixels: bigint, total: bigint, squares: bigint>>"
    sums_df = map_images(
        filter_valid_images(images_df), compute_channel_sums, "sums", sums_type
    ).select(by, F.inline_outer("sums"))
    mean, mean_square = (
        F.sum(F.col(name).cast("double")) / F.sum("n_pixels")
        for name in ("total", "squares")
    )
    return sums_df.groupBy(by, "channel").agg(
        F.sum("n_pixels").alias("n_pixels"),
        mean.alias("mean_value"),
        F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0.0))).alias("std_value"),
    )


def count_distinct_colours(images_df: DataFrame, by: str = "label") -> DataFrame:
    """Count pixels, distinct grey levels (exact) and distinct colours (approximate) per group."""

    def extract_palette(image: np.ndarray) -> np.ndarray:
        bgr = pixels.to_bgr(image).astype(np.int32)
        packed_colours = np.sort(
            bgr[:, :, 0] << 16 | bgr[:, :, 1] << 8 | bgr[:, :, 2], axis=None
        )
        return packed_colours[np.diff(packed_colours, prepend=-1) != 0]

    colours_df = map_images(
        filter_valid_images(images_df), extract_palette, "palette", "array<int>"
    ).select(
        by,
        (F.col("height").cast("long") * F.col("width")).alias("n_pixels"),
        F.posexplode_outer("palette").alias("place", "colour"),
    )
    grey_level = (
        sum(F.shiftright("colour", bits).bitwiseAND(255) for bits in (0, 8, 16)) / 3
    ).cast("long")
    return colours_df.groupBy(by).agg(
        F.sum(F.when(F.col("place") == 0, F.col("n_pixels"))).alias("n_pixels"),
        F.bitmap_count(F.bitmap_construct_agg(grey_level))
        .cast("int")
        .alias("n_grey_levels"),
        F.hll_sketch_estimate(F.hll_sketch_agg("colour", _SKETCH_BITS)).alias(
            "n_colours"
        ),
    )


def compute_mean_images(
    images_df: DataFrame,
    by: str = "label",
    height: int = RESNET50_INPUT.height,
    width: int = RESNET50_INPUT.width,
) -> DataFrame:
    """Group by a string column and return ``n_photos`` and ``image``, the floored mean of the resized BGR images."""

    def iter_pixels_with_count(
        batches: Batches,
    ) -> Iterator[tuple[str | None, np.ndarray]]:
        for batch in slices(batches, 64):
            for group, image in zip(
                batch[by].to_pylist(), unpack_images(batch["image"])
            ):
                yield group, np.append(
                    pixels.to_bgr(pixels.resize(image, height, width)), np.uint8(1)
                )

    def compute_mean_image(total: bytes) -> tuple:
        sums = np.frombuffer(total, np.int64)
        return int(sums[-1]), to_record(
            (sums[:-1] // sums[-1]).reshape(height, width, 3)
        )

    partial_sums = sum_by_key(
        filter_valid_images(images_df).select(by, image_column().alias("image")),
        iter_pixels_with_count,
        dtype=np.int64,
    )
    mean_udf = value_udf(
        compute_mean_image,
        f"struct<n_photos: bigint, image: {IMAGE_TYPE}>",
        pa.Array.to_pylist,
        rows=8,
    )
    return (
        partial_sums.totals()
        .select(F.col("key").alias(by), mean_udf("total").alias("mean"))
        .select(by, "mean.*")
    )
