"""Expressions on numeric arrays: feature vectors, pixel grids, class probabilities and one-hot labels."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelframe.batches import to_vectors, value_udf

EMBEDDING_SIZE = 2048
MIN_PROBABILITY = 1e-7


def all_between(values: Column | str, low: Column, high: Column) -> Column:
    """Check whether an array is non-empty and every element is strictly between the bounds. Never returns null.

    Unlike ``forall``, these expressions support codegen. NaN sorts above all other values, so ``array_max`` detects
    it, and ``array_contains`` on an absent value returns null exactly when the array has a null element. Bounds of a
    wider type than the elements force a copy of the array.
    """
    in_range = (
        (F.array_min(values) > low)
        & (F.array_max(values) < high)
        & ~F.array_contains(values, low)
    )
    return F.coalesce(in_range, F.lit(False))


def is_valid_vector(vector: Column | str, size: int = EMBEDDING_SIZE) -> Column:
    """Check whether a vector has exactly ``size`` elements, all non-null and finite. Never returns null."""
    infinity = F.lit(math.inf).cast("float")
    return (F.size(vector) == size) & all_between(vector, -infinity, infinity)


def _l2_norm(vector: np.ndarray) -> float:
    return float(np.linalg.norm(vector.astype(np.float64)))


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision. On long vectors NumPy outperforms Spark's interpreted ``aggregate``."""
    return value_udf(_l2_norm, "double", to_vectors, rows=1024)(vector)


def with_norm(vector: Column | str) -> Column:
    """Return a struct of a float vector's ``values`` and ``norm``. Intended for chaining after another UDF."""

    def attach_norm(values: np.ndarray) -> tuple:
        return values, _l2_norm(values)

    return value_udf(
        attach_norm, "values array<float>, norm double", to_vectors, rows=1024
    )(vector)


def position_weighted_sum(vector: Column | str) -> Column:
    """Compute an order-sensitive checksum: the sum of each value times its 1-based position."""
    weighted = F.transform(
        vector, lambda value, position: value.cast("double") * (position + 1)
    )
    return F.aggregate(weighted, F.lit(0.0), lambda acc, value: acc + value)


def arg_max(vector: Column | str) -> Column:
    """Return the 0-based index of the largest element, breaking ties by the lowest index."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def one_hot(class_index: Column, n_classes: int) -> Column:
    """One-hot encode ``class_index`` as a float vector, or return null if it is outside 0..n_classes-1."""
    zeros_before = F.array_repeat(F.lit(0.0), class_index)
    zeros_after = F.array_repeat(F.lit(0.0), n_classes - 1 - class_index)
    vector = F.concat(zeros_before, F.array(F.lit(1.0)), zeros_after).cast(
        "array<float>"
    )
    return F.when(class_index.between(0, n_classes - 1), vector)


def cross_entropy(probabilities: Column | str, class_index: Column | str) -> Column:
    """Return the negative log of the class probability, clipped to stay finite; null if it is missing or not finite."""
    probability = F.get(probabilities, class_index).cast("double")
    return F.when(
        F.abs(probability) < math.inf,
        0.0 - F.ln(F.greatest(probability, F.lit(MIN_PROBABILITY))),
    )


def unit_scale(samples: Column | str) -> Column:
    """Scale samples from 0..255 to single-precision values in 0..1."""
    return F.transform(samples, lambda sample: (sample / 255.0).cast("float"))


def reshape(values: Column | str, width: Column | int) -> Column:
    """Split a flat array into rows of ``width`` elements; the inverse of ``flatten``."""
    rows = F.array_repeat(F.lit(0), F.ceil(F.size(values) / width).cast("int"))
    return F.transform(
        rows, lambda _, row_index: F.slice(values, row_index * width + 1, width)
    )


def to_text(vector: Column) -> Column:
    """Format a vector as ``[a,b,...]`` for CSV, which has no array type. Uses no spaces; doubles round-trip exactly."""
    return F.concat(
        F.lit("["),
        F.array_join(vector.cast("array<double>").cast("array<string>"), ","),
        F.lit("]"),
    )


def from_text(text: Column | str) -> Column:
    """Parse the output of :func:`to_text` as an array of doubles."""
    return F.array_remove(F.split(F.btrim(text, F.lit("[]")), ","), "").cast(
        "array<double>"
    )


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
