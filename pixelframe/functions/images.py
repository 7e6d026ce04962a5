"""Column functions on images.

An *image table* has the columns ``height, width, nchannels, mode, data``; :func:`image_column` combines them into the
struct that the pixel functions take. ``data`` holds one byte per sample, row-major, with channels interleaved in BGR
order. Pixel functions return null for an invalid image, and nested calls run as a single Python evaluation step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pixelframe.batches import ColumnFunction, to_vectors, value_udf
from pixelframe.functions.vectors import all_between
from pixelframe.kernels import pixels
from pixelframe.kernels.pixels import RESNET50_INPUT, InputSpec

FIELDS = ("height", "width", "nchannels", "mode", "data")
IMAGE_TYPE = "struct<height: int, width: int, nchannels: int, mode: int, data: binary>"

# OpenCV type codes used by Spark's image source for greyscale, BGR and BGRA images, keyed by channel count.
MODES = {1: 0, 3: 16, 4: 24}

_IMAGES_PER_BATCH = 16


def image_column() -> Column:
    """Build the image struct from the columns of an image table."""
    return F.struct(*(F.col(name).alias(name) for name in FIELDS))


def verdict() -> Column:
    """Return 'valid', or the first validation error for the row's image."""
    height = F.col("height")
    width = F.col("width")
    channels = F.col("nchannels")
    data = F.col("data")
    n_samples = F.try_multiply(height.cast("long") * width, channels)
    return (
        F.when(
            height.isNull() | width.isNull() | channels.isNull() | data.isNull(),
            "missing_field",
        )
        .when((height == -1) & (width == -1) & (channels == -1), "undecodable")
        .when((height < 1) | (width < 1), "bad_size")
        .when(~channels.isin(*MODES), "bad_channels")
        .when(~n_samples.eqNullSafe(F.length(data)), "bad_length")
        .otherwise("valid")
    )


def is_valid() -> Column:
    """Return true where :func:`verdict` is 'valid', otherwise false or null. Supports predicate pushdown."""
    height = F.col("height")
    width = F.col("width")
    channels = F.col("nchannels")
    n_samples = F.try_multiply(height.cast("long") * width, channels)
    return (
        (height > 0)
        & (width > 0)
        & channels.isin(*MODES)
        & (F.length("data") == n_samples)
    )


def is_pixel_grid(grid: Column | str) -> Column:
    """Check whether a 2D array is non-empty and rectangular, with values in 0..255. Never returns null."""
    width = F.size(F.get(grid, 0))
    in_byte_range = all_between(
        F.flatten(grid), F.lit(-1).cast("smallint"), F.lit(256).cast("smallint")
    )
    return F.forall(grid, lambda row: F.size(row) == width) & in_byte_range


def from_pixel_grid(grid: Column | str) -> Column:
    """Convert a 2D array to a greyscale image. Invalid pixel grids return null; values are not clipped."""
    valid_grid = F.when(
        is_pixel_grid(grid), F.col(grid) if isinstance(grid, str) else grid
    )

    def unpack(grids: pa.Array) -> list[np.ndarray | None]:
        return [
            (
                rows.values.flatten().to_numpy().reshape(len(rows), -1, 1)
                if rows.is_valid
                else None
            )
            for rows in grids
        ]

    return value_udf(to_record, IMAGE_TYPE, unpack, rows=1024)(valid_grid)


def unpack_images(images: pa.StructArray) -> list[np.ndarray | None]:
    """Return a pixel array for each image in a batch, or None for invalid images."""
    fields = (
        pc.struct_field(images, name).to_pylist()
        for name in ("height", "width", "nchannels", "data")
    )
    return [_unpack_image(*values) for values in zip(*fields)]


def _unpack_image(
    height: int | None, width: int | None, channels: int | None, data: bytes | None
) -> np.ndarray | None:
    if None in (height, width, data) or min(height, width) < 1 or channels not in MODES:
        return None
    if len(data) != height * width * channels:
        return None
    return np.frombuffer(data, np.uint8).reshape(height, width, channels)


def to_record(samples: np.ndarray) -> tuple:
    """Convert an array of shape (height, width, channels) to an image struct tuple."""
    return (
        *samples.shape,
        MODES[samples.shape[2]],
        samples.astype(np.uint8, copy=False).tobytes(),
    )


def samples_md5(samples: np.ndarray) -> str:
    """Return the MD5 hex digest of the samples cast to uint8."""
    return hashlib.md5(
        np.ascontiguousarray(samples, np.uint8), usedforsecurity=False
    ).hexdigest()


def image_udf(
    function: Callable[[np.ndarray], object], result_type: DataType | str
) -> ColumnFunction:
    """Create a UDF that applies ``function`` to each image as a (height, width, channels) uint8 array.

    The function must return structs as tuples or dicts, and arrays as lists or flat NumPy arrays.
    """
    return value_udf(function, result_type, unpack_images, _IMAGES_PER_BATCH)


def tensor_udf(
    function: Callable[[np.ndarray], object], result_type: DataType | str
) -> ColumnFunction:
    """Like :func:`image_udf`, for a column of flat numeric arrays."""
    return value_udf(function, result_type, to_vectors, _IMAGES_PER_BATCH)


def resize(
    images: Column | str,
    height: int = RESNET50_INPUT.height,
    width: int = RESNET50_INPUT.width,
) -> Column:
    """Resize with bicubic interpolation, ignoring the aspect ratio. Alpha is dropped and greyscale is preserved."""

    def resize_image(samples: np.ndarray) -> tuple:
        return to_record(pixels.resize(samples, height, width))

    return image_udf(resize_image, IMAGE_TYPE)(images)


def to_grey(images: Column | str) -> Column:
    """Convert to single-channel greyscale using ``floor((red + green + blue) / 3)``."""

    def convert_to_grey(samples: np.ndarray) -> tuple:
        return to_record(pixels.to_grey(samples))

    return image_udf(convert_to_grey, IMAGE_TYPE)(images)


def _flatten_rgb(samples: np.ndarray) -> np.ndarray:
    return pixels.to_rgb(samples).ravel().astype(np.int32)


def to_rgb_samples(images: Column | str) -> Column:
    """Flatten each image to an integer array of interleaved RGB values in row-major order."""
    return image_udf(_flatten_rgb, "array<int>")(images)


def to_rgb_tensor_pair(
    images: Column | str, spec: InputSpec = RESNET50_INPUT
) -> Column:
    """Compute :func:`to_rgb_samples` at the ``original`` size and ``resized`` to the model input, in one pass."""

    def build_tensor_pair(samples: np.ndarray) -> tuple:
        return _flatten_rgb(samples), _flatten_rgb(
            pixels.resize(samples, spec.height, spec.width)
        )

    return image_udf(
        build_tensor_pair, "struct<original: array<int>, resized: array<int>>"
    )(images)


def to_model_input(images: Column | str, spec: InputSpec = RESNET50_INPUT) -> Column:
    """Resize, normalise and flatten each image into a float input tensor."""

    def preprocess(samples: np.ndarray) -> np.ndarray:
        return spec.normalize(spec.fit(samples)).ravel()

    return image_udf(preprocess, "array<float>")(images)


def to_planar(images: Column | str) -> Column:
    """Reorder ``data`` to planar (channels-first) layout, for models that expect it."""

    def deinterleave(samples: np.ndarray) -> tuple:
        return to_record(samples.transpose(2, 0, 1).reshape(samples.shape))

    return image_udf(deinterleave, IMAGE_TYPE)(images)


def from_planar(images: Column | str) -> Column:
    """Reorder planar ``data`` to interleaved layout; the inverse of :func:`to_planar`."""

    def interleave(samples: np.ndarray) -> tuple:
        height, width, channels = samples.shape
        return to_record(samples.reshape(channels, height, width).transpose(1, 2, 0))

    return image_udf(interleave, IMAGE_TYPE)(images)


def fingerprint(images: Column | str) -> Column:
    """Return each image's shape, MD5 and sample sum, for comparing results without transferring pixel data."""

    def compute_fingerprint(samples: np.ndarray) -> tuple:
        return (*samples.shape, samples_md5(samples), int(samples.sum(dtype=np.int64)))

    result_type = "struct<height: int, width: int, nchannels: int, data_md5: string, sample_sum: bigint>"
    return image_udf(compute_fingerprint, result_type)(images)
