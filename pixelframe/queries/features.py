"""Coverage, export and clustering queries for the stored feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.paths import is_training
from pixelframe.functions.vectors import (
    EMBEDDING_SIZE,
    is_valid_vector,
    norm,
    position_weighted_sum,
)
from pixelframe.operators import centres, features
from pixelframe.operators.labels import with_label
from pixelframe.plans.feature_export import export_features
from pixelframe.queries.inputs import vectors
from pixelframe.queries.sql_parts import IS_VALID_VECTOR, LABEL_EXPR, VALID_VECTORS_SQL
from pixelframe.runtime import scratch_folder
from pixelframe.sources.tables import read_table


def attach_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join photos to the length and norm of their stored vectors. Both are computed before the join."""
    metadata_df = with_label(read_table(spark, sf_dir, "photos")).select(
        "origin", "label", "height", "width"
    )
    vector_stats_df = read_table(spark, sf_dir, "stored_features").select(
        "origin",
        F.array_size("features").alias("n_values"),
        F.when(is_valid_vector("features"), norm("features")).alias("feature_norm"),
    )
    return features.join_features(metadata_df, vector_stats_df)


ATTACHED_FEATURES_SQL = f"""
SELECT DISTINCT origin, {LABEL_EXPR} AS label, height, width, len(features)::INT AS n_values,
       CASE WHEN {IS_VALID_VECTOR} THEN sqrt(list_sum(list_transform(features, lambda v: v::DOUBLE * v))) END AS feature_norm
FROM photos JOIN stored_features USING (origin)"""


def feature_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing, invalid, stale, current and orphaned (no matching photo) vectors per class."""
    return features.compute_feature_coverage(
        read_table(spark, sf_dir, "photos"),
        read_table(spark, sf_dir, "stored_features"),
    )


FEATURE_COVERAGE_SQL = f"""
WITH states AS (
    SELECT {LABEL_EXPR} AS label,
           CASE WHEN p.origin IS NULL THEN 'orphan' WHEN f.origin IS NULL THEN 'missing' WHEN NOT is_sound THEN 'broken'
                WHEN computed_at < modified_at THEN 'stale' ELSE 'current' END AS state
    FROM photos p
    FULL JOIN (SELECT DISTINCT origin, computed_at, {IS_VALID_VECTOR} AS is_sound FROM stored_features) f USING (origin))
SELECT label, count(*) FILTER (state = 'orphan') AS n_orphan, count(*) FILTER (state = 'missing') AS n_missing,
       count(*) FILTER (state = 'broken') AS n_broken, count(*) FILTER (state = 'stale') AS n_stale,
       count(*) FILTER (state = 'current') AS n_current
FROM states GROUP BY label"""


def features_to_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the vectors to CSV as bracketed strings, read them back, and return a checksum for each."""
    return export_features(
        vectors(spark, sf_dir), scratch_folder(spark, "features-csv")
    ).select(
        "origin",
        "label",
        F.size("features").alias("n_values"),
        position_weighted_sum("features").alias("weighted_sum"),
    )


EXPORTED_FEATURES_SQL = f"""
SELECT origin, nullif(label, '') AS label, len(features)::INT AS n_values,
       list_sum(list_transform(features, lambda v, i: v * i)) AS weighted_sum
FROM ({VALID_VECTORS_SQL})"""


def class_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each feature dimension per class."""
    return features.compute_dimension_statistics(vectors(spark, sf_dir))


CLASS_CENTROIDS_SQL = f"""
SELECT label, feature_no::INT AS feature_no, count(*) AS n_vectors, avg(v) AS mean_value, stddev_samp(v) AS std_value
FROM (SELECT label, unnest(range(2048)) AS feature_no, unnest(features) AS v FROM ({VALID_VECTORS_SQL})) GROUP BY ALL"""


def nearest_centroid_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each held-out vector by its nearest training class centroid, as a baseline for trained classifiers."""
    vectors_df = vectors(spark, sf_dir)
    centroids = centres.CentroidIndex.share(
        centres.compute_group_means(vectors_df.filter(is_training())), EMBEDDING_SIZE
    )
    held_out_df = vectors_df.filter(~is_training()).withColumn(
        "nearest", centroids.nearest("features")
    )
    return held_out_df.select(
        "origin",
        "label",
        F.col("nearest.name").alias("predicted_label"),
        "nearest.square_distance",
    )


def kmeans_from_class_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run 10 k-means iterations from the class centroids to check whether the classes form natural clusters."""
    return centres.kmeans_from_groups(
        vectors(spark, sf_dir).filter(F.col("label").isNotNull())
    )
