"""PCA queries and the scatter plot data derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelframe.batches import pack_vectors
from pixelframe.functions.paths import is_training
from pixelframe.operators import scatter
from pixelframe.operators.examples import DIGIT_SIDE, is_well_formed, pixel_features
from pixelframe.operators.pca import PrincipalAxes, fit_pca
from pixelframe.plans.component_choice import (
    select_best_component_count,
    cross_validate,
)
from pixelframe.plans.projection import build_projection_table
from pixelframe.queries.inputs import load_backbone, digits, photos, vectors
from pixelframe.runtime import materialize, scratch_folder
from pixelframe.sources.csv_files import write_csv


def label_projection_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training photo's 2D PCA coordinates and label index for the scatter plot."""
    return build_projection_table(
        photos(spark, sf_dir).filter(is_training()), load_backbone(sf_dir)
    )


def pca_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the loadings of the first two principal components of the stored vectors."""
    return fit_pca(vectors(spark, sf_dir), 2).loadings(spark)


def pca_explained_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the variance explained by each of the first 50 principal components of the stored vectors."""
    summary_df = fit_pca(vectors(spark, sf_dir), 50).summary(spark)
    return summary_df.select(
        "component", "eigenvalue", "variance_share", "cumulative_share"
    )


def pca_project_held_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit two principal axes on the training vectors, save them, and project all vectors onto the reloaded axes."""
    vectors_df = vectors(spark, sf_dir).withColumn("is_training", is_training())
    axes_path = f"{scratch_folder(spark, 'pca')}/axes.npz"
    fit_pca(vectors_df.filter("is_training"), 2).save(axes_path)
    return scatter.to_points(
        PrincipalAxes.load(axes_path).transform(vectors_df),
        "origin",
        "label",
        "is_training",
    )


def pca_reconstruction_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stored vector's reconstruction error with 50 principal components."""
    vectors_df = materialize(vectors(spark, sf_dir))
    return fit_pca(vectors_df, 50).with_losses(vectors_df).drop("features")


def pca_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return accuracy and retained variance per fold and component count, and write the best count to a CSV report."""
    scores_df = materialize(cross_validate(vectors(spark, sf_dir)))
    write_csv(
        select_best_component_count(scores_df),
        scratch_folder(spark, "best-component-count"),
    )
    return scores_df


def class_separation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each class's centroid, spread and nearest neighbouring class in the 2D projection."""
    return scatter.compute_class_separation(
        scatter.to_points(_project_stored_vectors(spark, sf_dir), "label")
    )


def projection_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin the 2D projection into a 64x64 grid and count the points per cell and class."""
    return scatter.density_grid(
        scatter.to_points(_project_stored_vectors(spark, sf_dir), "label")
    )


def approx_projection_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles per class along each of the two principal axes."""
    return scatter.coordinate_quantiles(_project_stored_vectors(spark, sf_dir))


def digits_pixel_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each well-formed digit onto the first two principal components of the raw pixels."""
    features = pack_vectors(pixel_features()).alias("features")
    scaled_df = materialize(
        digits(spark, sf_dir)
        .filter(is_well_formed())
        .select("digit_id", "label", features)
    )
    axes = fit_pca(scaled_df, 2, size=DIGIT_SIDE * DIGIT_SIDE)
    return scatter.to_points(axes.transform(scaled_df), "digit_id", "label")


def _project_stored_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    vectors_df = materialize(vectors(spark, sf_dir).select("label", "features"))
    return fit_pca(vectors_df, 2).transform(vectors_df)
