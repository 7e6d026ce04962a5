"""Operators on image tables. Columns that an operator does not reference pass through unchanged."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pixelframe.functions.images import (
    FIELDS,
    MODES,
    image_column,
    image_udf,
    is_valid,
    verdict,
)


def flatten_images(
    df: DataFrame, *keep_cols: Column | str, column: str = "image"
) -> DataFrame:
    """Select ``keep_cols``, followed by the fields of the image struct as top-level columns."""
    return df.select(
        *keep_cols, *(F.col(column)[name].alias(name) for name in ("origin", *FIELDS))
    )


def with_image(df: DataFrame, images: Column) -> DataFrame:
    """Set the image columns from an image struct, e.g. ``with_image(df, resize(to_grey(image_column())))``."""
    fields = {name: F.col("_image")[name] for name in FIELDS}
    return df.withColumn("_image", images).withColumns(fields).drop("_image")


def filter_valid_images(df: DataFrame) -> DataFrame:
    """Drop rows with an invalid image."""
    return df.filter(is_valid())


def require_valid_images(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing the job with the file name if an invalid image is encountered."""
    message = F.concat_ws(
        " ",
        F.lit("Invalid image"),
        F.col("origin"),
        F.concat(F.lit("("), verdict(), F.lit(")")),
    )
    return df.filter(F.assert_true(is_valid(), message).isNull())


def without_alpha(df: DataFrame) -> DataFrame:
    """Drop the alpha channel from four-channel images without blending. All input images must be valid.

    Latin-1 maps each byte to one character, so a regex can strip every fourth byte in the JVM. Other images are unchanged.
    """
    has_alpha = F.col("nchannels") == 4
    bgr_data = F.encode(
        F.regexp_replace(F.decode("data", "ISO-8859-1"), "(?s)(...).", "$1"),
        "ISO-8859-1",
    )
    return df.withColumns(
        {
            "data": F.when(has_alpha, bgr_data).otherwise(F.col("data")),
            "nchannels": F.when(has_alpha, 3).otherwise(F.col("nchannels")),
            "mode": F.when(F.col("nchannels") == 1, MODES[1]).otherwise(MODES[3]),
        }
    )


def map_images(
    df: DataFrame,
    func: Callable[[np.ndarray], object],
    output_col: str,
    result_type: DataType | str,
) -> DataFrame:
    """Add a column by applying ``func`` to each (height, width, channels) image array. Invalid images yield null.

    Only the image is passed to Python, so filters on other columns can still be pushed down to the scan.
    """
    return df.withColumn(output_col, image_udf(func, result_type)(image_column()))
