"""Prepare labelled pixel grids for training: validate, flatten, scale and split them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pixelframe.functions.images import is_pixel_grid
from pixelframe.functions.vectors import arg_max, unit_scale

DIGIT_SIDE = 28
DIGIT_CLASSES = 10


def is_well_formed(image_size: int = DIGIT_SIDE) -> Column:
    """Return whether ``pixels`` is an ``image_size`` x ``image_size`` grid of values in 0..255. Never null."""
    return (
        (F.size("pixels") == image_size)
        & (F.size(F.get("pixels", 0)) == image_size)
        & is_pixel_grid("pixels")
    )


def pixel_features(grid: Column | str = "pixels") -> Column:
    """Flatten a pixel grid in row-major order and scale its values to 0..1."""
    return unit_scale(F.flatten(grid))


def to_labelled_vectors(
    df: DataFrame, image_size: int = DIGIT_SIDE, n_classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Drop invalid rows and replace ``pixels`` with ``features``. A one-hot ``label`` is converted to a class index."""
    if isinstance(df.schema["label"].dataType, ArrayType):
        is_one_hot = (F.size("label") == n_classes) & (F.array_max("label") > 0)
        df = df.withColumn("label", F.when(is_one_hot, arg_max("label")))
    valid_df = df.filter(
        F.col("label").between(0, n_classes - 1) & is_well_formed(image_size)
    )
    return valid_df.withColumn("features", pixel_features()).drop("pixels")


def key_hash(key_col: str) -> Column:
    """Return the first eight hex digits of the key's MD5 as an integer below 2**32."""
    return F.conv(F.substring(F.md5(F.col(key_col).cast("string")), 1, 8), 16, 10).cast(
        "long"
    )


def is_held_out(key_col: str, fraction: float = 0.1) -> Column:
    """Flag about ``fraction`` of the rows as held out by key hash, regardless of row order, file layout or appends."""
    return key_hash(key_col) < fraction * 2**32
