"""Operators on stored feature vectors ``(origin, computed_at, features)``. Retried writes can leave duplicate rows."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.vectors import EMBEDDING_SIZE, is_valid_vector
from pixelframe.operators.joins import deduplicate_by_key
from pixelframe.operators.labels import with_label
from pixelframe.runtime import is_small_scan, spread

COVERAGE_STATES = ("orphan", "missing", "broken", "stale", "current")


def as_array(df: DataFrame, vectors: Column | str) -> Column:
    """Convert a Spark ML vector column to the array type this package expects. Array columns are returned as is."""
    column = F.col(vectors) if isinstance(vectors, str) else vectors
    is_vector = isinstance(df.select(column).schema[0].dataType, VectorUDT)
    return F.when(column.isNotNull(), vector_to_array(column)) if is_vector else column


def get_valid_features(features_df: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Return ``(origin, features, label)`` for complete, finite vectors, deduplicated by origin.

    Only vectors with duplicate origins are shuffled, except for small scans, which are repartitioned across the cores.
    """
    valid_df = features_df.filter(is_valid_vector("features", size)).select(
        "origin", "features"
    )
    if is_small_scan(features_df):
        return with_label(spread(valid_df, "origin").dropDuplicates(["origin"]))
    return with_label(deduplicate_by_key(valid_df, "origin", among=features_df))


def join_features(metadata_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Join deduplicated features to image metadata on ``origin``, so identical vectors never cause join fan-out."""
    return metadata_df.join(features_df.dropDuplicates(["origin"]), "origin")


def compute_feature_coverage(
    images_df: DataFrame, features_df: DataFrame, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Count origins per label by state: orphan (no image), missing (no vector), broken, stale or current.

    A single aggregation over the union of both narrow tables replaces a deduplication and an outer join.
    """
    combined_df = images_df.select(
        "origin", F.lit(True).alias("has_photo"), "modified_at"
    ).unionByName(
        features_df.select(
            "origin", is_valid_vector("features", size).alias("is_sound"), "computed_at"
        ),
        allowMissingColumns=True,
    )
    origins_df = combined_df.groupBy("origin").agg(
        *(F.max(name).alias(name) for name in combined_df.columns[1:])
    )
    state = (
        F.when(F.col("has_photo").isNull(), "orphan")
        .when(F.col("is_sound").isNull(), "missing")
        .when(~F.col("is_sound"), "broken")
        .when(F.col("computed_at") < F.col("modified_at"), "stale")
        .otherwise("current")
    )
    return (
        with_label(origins_df)
        .groupBy("label")
        .agg(
            *(F.count_if(state == name).alias(f"n_{name}") for name in COVERAGE_STATES)
        )
    )


def compute_dimension_statistics(
    df: DataFrame, by: str = "label", vectors: str = "features"
) -> DataFrame:
    """Compute the count, mean and sample standard deviation (null for a single vector) per group and dimension."""
    summary = Summarizer.metrics("count", "mean", "std").summary(
        array_to_vector(F.col(vectors))
    )
    summary_df = df.groupBy(by).agg(summary.alias("summary"))
    mean_std_pairs = F.arrays_zip(
        *(
            vector_to_array(F.col("summary")[name]).alias(name)
            for name in ("mean", "std")
        )
    )
    n_vectors = F.col("summary.count").alias("n_vectors")
    exploded_df = summary_df.select(
        by, n_vectors, F.posexplode(mean_std_pairs).alias("feature_no", "at")
    )
    std = F.when(F.col("n_vectors") > 1, F.col("at.std"))
    return exploded_df.select(
        by,
        "feature_no",
        "n_vectors",
        F.col("at.mean").alias("mean_value"),
        std.alias("std_value"),
    )
