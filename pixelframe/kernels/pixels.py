"""Operations on a single image, stored as a uint8 array of shape (height, width, channels) in BGR order."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_WEIGHT_SCALE = 2.0**22
_BAND_ROWS = 32


def without_alpha(image: np.ndarray) -> np.ndarray:
    return image[:, :, :3]


def to_bgr(image: np.ndarray) -> np.ndarray:
    """Convert to three-channel BGR, replicating a greyscale channel or dropping alpha."""
    return np.dstack([image] * 3) if image.shape[2] == 1 else without_alpha(image)


def to_rgb(image: np.ndarray) -> np.ndarray:
    bgr = to_bgr(image)
    return np.dstack([bgr[:, :, 2], bgr[:, :, 1], bgr[:, :, 0]])


def has_colour(image: np.ndarray) -> bool:
    """Return whether the colour channels differ in any pixel."""
    return image.shape[2] > 1 and any(
        (image[:, :, channel] != image[:, :, 0]).any() for channel in (1, 2)
    )


def to_grey(image: np.ndarray) -> np.ndarray:
    """Convert to single-channel greyscale using the unweighted mean of the colour channels, rounded down."""
    if image.shape[2] == 1:
        return image
    channel_sum = image[:, :, 0].astype(np.uint16) + image[:, :, 1] + image[:, :, 2]
    return (channel_sum // 3).astype(np.uint8)[:, :, None]


def resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Drop alpha and apply a bicubic resize horizontally, then vertically, rounding to uint8 after each pass."""
    image = without_alpha(image)
    if image.shape[1] != width:
        image = _transpose(_resample_rows(_transpose(image), width))
    return image if image.shape[0] == height else _resample_rows(image, height)


def _transpose(image: np.ndarray) -> np.ndarray:
    result = np.empty((image.shape[1], image.shape[0], image.shape[2]), np.uint8)
    for channel in range(image.shape[2]):
        result[:, :, channel] = image[:, :, channel].T
    return result


def _resample_rows(image: np.ndarray, n_rows: int) -> np.ndarray:
    rows = image.reshape(len(image), -1)
    result = np.empty((n_rows, rows.shape[1]), np.int16)
    is_small = len(rows) <= 64 and rows.shape[1] <= 256
    for out_slice, in_slice, weights in _compute_weight_bands(
        len(rows), n_rows, n_rows if is_small else _BAND_ROWS
    ):
        band = weights @ rows[in_slice].astype(np.float64)
        band += 0.5
        result[out_slice] = band
    result.clip(np.int16(0), np.int16(255), out=result)
    return result.astype(np.uint8).reshape(n_rows, *image.shape[1:])


@lru_cache(maxsize=128)
def _compute_weight_bands(
    n_in: int, n_out: int, band_rows: int
) -> list[tuple[slice, slice, np.ndarray]]:
    """Compute the non-zero blocks of the matrix that resamples one axis by cubic convolution (Keys, 1981; a = -0.5).

    Weights are multiples of 2^-22, so their products with uint8 values sum exactly in float64, in any order.
    """
    scale = n_in / n_out
    filter_scale = max(scale, 1.0)
    bands = []
    for start in range(0, n_out, band_rows):
        centres = (np.arange(start, min(start + band_rows, n_out)) + 0.5) * scale
        low = max(int(centres[0] - 2 * filter_scale), 0)
        high = min(int(centres[-1] + 2 * filter_scale) + 1, n_in)
        t = np.abs(np.arange(low, high) + 0.5 - centres[:, None]) / filter_scale
        kernel = np.select(
            [t < 1, t < 2],
            [(1.5 * t - 2.5) * t * t + 1, ((-0.5 * t + 2.5) * t - 4) * t + 2],
        )
        scaled_weights = _WEIGHT_SCALE * kernel / kernel.sum(axis=1, keepdims=True)
        weights = (
            np.trunc(scaled_weights + np.copysign(0.5, scaled_weights)) / _WEIGHT_SCALE
        )
        bands.append((slice(start, start + band_rows), slice(low, high), weights))
    return bands


@dataclass(frozen=True)
class InputSpec:
    """Input preprocessing for an image model: ``(pixel - mean) * scale``, with means and scales in ``channel_order``.

    The defaults match the original ResNet-50: 224x224, BGR, with the ImageNet channel means subtracted.
    """

    height: int = 224
    width: int = 224
    channel_order: str = "bgr"
    means: tuple[float, float, float] = (103.939, 116.779, 123.68)
    scales: tuple[float, float, float] = (1.0, 1.0, 1.0)
    channels_first: bool = False

    def __post_init__(self) -> None:
        if self.channel_order not in ("bgr", "rgb"):
            raise ValueError(
                f"channel_order must be 'bgr' or 'rgb', not {self.channel_order!r}"
            )

    def fit(self, image: np.ndarray) -> np.ndarray:
        """Convert an image to the model's input size and channel order, keeping it as uint8."""
        resized = resize(image, self.height, self.width)
        return to_bgr(resized) if self.channel_order == "bgr" else to_rgb(resized)

    def normalize(self, resized: np.ndarray) -> np.ndarray:
        """Normalise an image returned by :meth:`fit`, or a batch of them, into a float32 tensor."""
        rows = resized.reshape(-1, self.width * 3).astype(np.float32)
        rows -= np.tile(np.float32(self.means), self.width)
        rows *= np.tile(np.float32(self.scales), self.width)
        tensor = rows.reshape(resized.shape)
        return np.moveaxis(tensor, -1, -3) if self.channels_first else tensor


RESNET50_INPUT = InputSpec()
