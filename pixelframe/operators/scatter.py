"""Prepare data for scatter plots coloured by class, and summarise datasets with too many points to plot.

A *points* DataFrame has the columns ``label, feature1, feature2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.operators.centres import CentroidIndex
from pixelframe.operators.usage import QUANTILE_ACCURACY
from pixelframe.runtime import materialize

AXES = ("feature1", "feature2")


def to_points(projected_df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Select ``keep_cols``, followed by the first two elements of ``pca_features`` as ``feature1`` and ``feature2``."""
    return projected_df.select(
        *keep_cols,
        *(F.col("pca_features")[index].alias(name) for index, name in enumerate(AXES)),
    )


def compute_class_separation(points_df: DataFrame) -> DataFrame:
    """Compute each non-null label's centroid and RMS spread, and find the nearest centroid of another label."""
    class_stats_df = materialize(
        points_df.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(
            F.count("*").alias("n_vectors"),
            F.avg("feature1").alias("centre1"),
            F.avg("feature2").alias("centre2"),
            F.sqrt(F.var_pop("feature1") + F.var_pop("feature2")).alias("spread"),
        )
    )
    centroid = F.array("centre1", "centre2")
    centroid_index = CentroidIndex.share(
        class_stats_df.select(F.col("label").alias("name"), centroid.alias("centre")),
        size=2,
    )
    return class_stats_df.withColumn(
        "nearest", centroid_index.nearest(centroid, other_than="label")
    ).select(
        *class_stats_df.columns,
        F.col("nearest.name").alias("nearest_label"),
        F.sqrt("nearest.square_distance").alias("nearest_distance"),
    )


def density_grid(points_df: DataFrame, n_bins: int = 64) -> DataFrame:
    """Compute a 2D histogram per label on a square grid spanning all points. Empty cells are omitted."""
    points_df = materialize(points_df.select("label", *AXES))
    bounds = points_df.agg(
        *(F.array(F.min(axis), F.max(axis)).alias(axis) for axis in AXES)
    ).first()

    def assign_bin(axis: str) -> Column:
        low, high = bounds[axis]
        if low == high:
            return F.lit(0)
        return F.least(
            F.floor(n_bins * (F.col(axis) - low) / (high - low)), F.lit(n_bins - 1)
        ).cast("int")

    binned_df = points_df.select(
        "label",
        assign_bin("feature1").alias("cell1"),
        assign_bin("feature2").alias("cell2"),
    )
    return binned_df.groupBy(*binned_df.columns).agg(F.count("*").alias("n_points"))


def coordinate_quantiles(projected_df: DataFrame) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentiles per label and ``pca_features`` component."""
    quantiles = F.percentile_approx("coordinate", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        explode_components(projected_df, "label")
        .groupBy("label", "component")
        .agg(
            F.count("*").alias("n_vectors"),
            quantiles[0].alias("p05"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p95"),
        )
    )


def explode_components(projected_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``pca_features`` into one row per element, with ``keep_cols``, 1-based ``component`` and ``coordinate``."""
    exploded_df = projected_df.select(
        *keep_cols, F.posexplode_outer("pca_features").alias("position", "coordinate")
    )
    return exploded_df.select(
        *keep_cols, (F.col("position") + 1).alias("component"), "coordinate"
    )
