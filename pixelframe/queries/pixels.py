"""Pixel conversions and pixel statistics. Large results are returned as hashes and sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.batches import to_vectors, value_udf
from pixelframe.functions import images
from pixelframe.functions.images import image_column, samples_md5
from pixelframe.functions.paths import is_training
from pixelframe.kernels.pixels import RESNET50_INPUT, resize, to_grey, without_alpha
from pixelframe.operators import image_stats
from pixelframe.operators import images as image_tables
from pixelframe.operators.labels import with_label
from pixelframe.queries.inputs import digits, photos
from pixelframe.queries.sql_parts import (
    IS_VALID_IMAGE,
    LABEL_EXPR,
    PIXELS_SQL,
    SAMPLES_SQL,
    md5_of_samples,
)
from pixelframe.runtime import spread
from pixelframe.sources.tables import read_table

BACKGROUND_LEVEL = 200


def resize_bicubic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resize each valid photo to 224x224."""
    resized_df = photos(spark, sf_dir).withColumn(
        "out", images.fingerprint(images.resize(image_column()))
    )
    return resized_df.select(
        "origin", "out.nchannels", "out.data_md5", "out.sample_sum"
    )


def rgb_pixel_arrays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each valid photo to an integer array in RGB order."""
    return photos(spark, sf_dir).select(
        "origin",
        "height",
        "width",
        images.to_rgb_samples(image_column()).alias("pixels"),
    )


RGB_ARRAYS_SQL = f"""
SELECT origin, height, width, flatten(list([red, green, blue] ORDER BY y, x)) AS pixels FROM ({PIXELS_SQL}) GROUP BY ALL"""


def pixels_to_image(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack each digit's pixel array into a greyscale image. The image fields are null if the array is malformed."""
    packed_df = digits(spark, sf_dir).withColumn(
        "image", images.from_pixel_grid("pixels")
    )
    return packed_df.select(
        "digit_id",
        F.col("image").isNotNull().alias("is_image"),
        *(
            F.col("image")[name].alias(name)
            for name in ("height", "width", "nchannels", "mode")
        ),
        F.md5("image.data").alias("data_md5"),
    )


PACKED_DIGITS_SQL = """
WITH grids AS (
    SELECT digit_id, len(pixels)::INT AS height, len(pixels[1])::INT AS width, 1 AS nchannels, 0 AS mode,
           list_filter(flatten(pixels), lambda v: v BETWEEN 0 AND 255) AS samples
    FROM digits
    WHERE width > 0 AND len(list_filter(pixels, lambda r: len(r) = len(pixels[1]))) = height)
SELECT digit_id, height IS NOT NULL AS is_image, height, width, nchannels, mode,
       md5(unhex(array_to_string(list_transform(samples, lambda v: printf('%02x', v)), ''))) AS data_md5
FROM digits LEFT JOIN (SELECT * FROM grids WHERE len(samples) = height * width) USING (digit_id)"""


def drop_alpha(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove the alpha channel from each valid photo."""
    valid_df = image_tables.filter_valid_images(read_table(spark, sf_dir, "photos"))
    opaque_df = image_tables.without_alpha(
        valid_df.withColumn("had_alpha", F.col("nchannels") == 4)
    )
    return opaque_df.select(
        "origin",
        "had_alpha",
        "height",
        "width",
        "nchannels",
        "mode",
        F.md5("data").alias("data_md5"),
    )


WITHOUT_ALPHA_SQL = f"""
SELECT origin, s.nchannels = 4 AS had_alpha, height, width, least(s.nchannels, 3) AS nchannels,
       CASE WHEN s.nchannels = 1 THEN 0 ELSE 16 END AS mode, {md5_of_samples("v", "y, x, c")} AS data_md5
FROM ({SAMPLES_SQL}) s WHERE c < 3 GROUP BY ALL"""


def greyscale_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each valid photo to greyscale at its original size."""
    grey_df = photos(spark, sf_dir).withColumn(
        "out", images.fingerprint(images.to_grey(image_column()))
    )
    return grey_df.select(
        "origin", "out.height", "out.width", "out.data_md5", "out.sample_sum"
    )


GREYSCALE_SQL = f"""
SELECT origin, height, width, {md5_of_samples("grey", "y, x")} AS data_md5, sum(grey)::BIGINT AS sample_sum
FROM (SELECT *, (red + green + blue) // 3 AS grey FROM ({PIXELS_SQL})) GROUP BY ALL"""


def grey_order_difference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the rounding and clipping differences between converting to greyscale before and after resizing."""
    size = RESNET50_INPUT.height, RESNET50_INPUT.width

    def compare_orders(samples: np.ndarray) -> tuple:
        grey_first = resize(to_grey(samples), *size)
        resize_first = to_grey(resize(samples, *size))
        abs_diff = np.abs(grey_first.astype(np.int16) - resize_first)
        return (
            samples_md5(grey_first),
            samples_md5(resize_first),
            np.count_nonzero(abs_diff),
            int(abs_diff.max()),
        )

    schema = "grey_first_md5 string, resize_first_md5 string, n_different int, max_difference int"
    return image_tables.map_images(
        photos(spark, sf_dir), compare_orders, "out", schema
    ).select("origin", "out.*")


def dual_rgb_tensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each valid photo to two RGB tensors, one at its original size and one at the model input size."""

    def unpack_pairs(pairs: pa.StructArray) -> zip:
        return zip(*map(to_vectors, pairs.flatten()))

    def digest_pair(pair: tuple[np.ndarray, np.ndarray]) -> tuple:
        original, resized = pair
        return len(original), samples_md5(original), len(resized), samples_md5(resized)

    schema = "original_length int, original_md5 string, resized_length int, resized_md5 string"
    digests = value_udf(digest_pair, schema, unpack_pairs, rows=16)(
        images.to_rgb_tensor_pair(image_column())
    )
    return (
        photos(spark, sf_dir)
        .withColumn("out", digests)
        .select("origin", "label", "out.*")
    )


def model_input_tensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the channel means and an order-sensitive checksum of each valid photo's normalised input tensor."""

    def summarise_tensor(tensor: np.ndarray) -> tuple:
        rows = tensor.reshape(RESNET50_INPUT.height, -1).astype(np.float64)
        means = rows.mean(axis=0).reshape(-1, 3).mean(axis=0)
        squares, (n_rows, row_length) = np.square(rows, out=rows), rows.shape
        # Weight each element by its 1-based flat index: the row offset plus its position within the row.
        weighted_sum = row_length * (np.arange(float(n_rows)) @ squares).sum()
        weighted_sum += (squares @ np.arange(1.0, row_length + 1)).sum()
        return len(tensor), *means, weighted_sum / (len(tensor) * (len(tensor) + 1) / 2)

    schema = "n_values int, mean_blue double, mean_green double, mean_red double, weighted_square double"
    summary = images.tensor_udf(summarise_tensor, schema)(
        images.to_model_input(image_column())
    )
    return photos(spark, sf_dir).withColumn("out", summary).select("origin", "out.*")


def reshape_channels_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each valid photo to channels-first (CHW) layout."""
    return photos(spark, sf_dir).select(
        "origin",
        F.concat_ws("x", "nchannels", "height", "width").alias("shape"),
        F.md5(images.to_planar(image_column())["data"]).alias("planar_md5"),
    )


CHANNELS_FIRST_SQL = f"""
SELECT origin, concat_ws('x', nchannels, height, width) AS shape, {md5_of_samples("v", "c, y, x")} AS planar_md5
FROM ({SAMPLES_SQL}) GROUP BY ALL"""


def map_image_function(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a custom function to every photo to find the bounding box of pixels darker than the background."""

    def find_foreground_bbox(samples: np.ndarray) -> dict:
        rows, columns = np.nonzero(
            np.minimum.reduce([*np.moveaxis(without_alpha(samples), 2, 0)])
            < BACKGROUND_LEVEL
        )
        if not len(rows):
            return {"n_foreground": 0}
        bbox = {
            "min_x": columns.min(),
            "max_x": columns.max(),
            "min_y": rows[0],
            "max_y": rows[-1],
        }
        return {"n_foreground": len(rows), **bbox}

    photos_df = with_label(spread(read_table(spark, sf_dir, "photos"), "origin"))
    schema = "n_foreground bigint, min_x int, max_x int, min_y int, max_y int"
    return image_tables.map_images(
        photos_df, find_foreground_bbox, "box", schema
    ).select("origin", "label", "box.*")


FOREGROUND_BOXES_SQL = f"""
WITH boxes AS (
    SELECT origin, count(*) AS n, min(x)::INT AS min_x, max(x)::INT AS max_x, min(y)::INT AS min_y, max(y)::INT AS max_y
    FROM ({PIXELS_SQL}) WHERE least(red, green, blue) < {BACKGROUND_LEVEL} GROUP BY origin)
SELECT origin, {LABEL_EXPR} AS label, CASE WHEN {IS_VALID_IMAGE} THEN coalesce(n, 0) END AS n_foreground,
       min_x, max_x, min_y, max_y
FROM photos LEFT JOIN boxes USING (origin)"""


def channel_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each channel's mean, standard deviation and offset from the model's normalisation mean, per split."""
    moments_df = image_stats.compute_channel_moments(
        photos(spark, sf_dir).withColumn("is_training", is_training()), "is_training"
    )
    model_means = F.map_from_arrays(
        F.lit(list(image_stats.CHANNELS)), F.lit(list(RESNET50_INPUT.means))
    )
    return moments_df.withColumn(
        "mean_offset", F.col("mean_value") - model_means[F.col("channel")]
    )


CHANNEL_STATISTICS_SQL = f"""
SELECT contains(origin, '/Training/') AS is_training, channel, count(*) AS n_pixels,
       avg(v) AS mean_value, stddev_pop(v) AS std_value,
       avg(v) - CASE channel WHEN 'blue' THEN 103.939 WHEN 'green' THEN 116.779 ELSE 123.68 END AS mean_offset
FROM (SELECT origin, unnest(['blue', 'green', 'red']) AS channel, unnest([blue, green, red]) AS v FROM ({PIXELS_SQL}))
GROUP BY is_training, channel"""


def class_mean_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean image of each class from its resized photos."""
    means_df = image_stats.compute_mean_images(photos(spark, sf_dir)).withColumn(
        "out", images.fingerprint("image")
    )
    return means_df.select("label", "n_photos", "out.data_md5", "out.sample_sum")


def approx_distinct_colours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct colours per class, alongside the distinct levels after greyscale conversion."""
    return image_stats.count_distinct_colours(photos(spark, sf_dir))
