"""Pipelines that project images onto their principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.batches import pack_vectors
from pixelframe.functions.images import image_column
from pixelframe.functions.vectors import from_text, to_text
from pixelframe.kernels.backbones import (
    EMBEDDING,
    FEATURE_MAP,
    Backbone,
    infer_output_size,
)
from pixelframe.operators.images import filter_valid_images
from pixelframe.operators.inference import embed, feature_map
from pixelframe.operators.labels import with_label, with_label_index
from pixelframe.operators.pca import PrincipalAxes, check_shape, fit_pca
from pixelframe.operators.scatter import to_points
from pixelframe.operators.wide_pca import fit_transform_wide_pca
from pixelframe.plans.tree_scan import scan_decodable
from pixelframe.runtime import materialize, choose_task_count
from pixelframe.sources.csv_files import read_csv, write_csv_file, write_csv_run
from pixelframe.sources.folders import Folder
from pixelframe.sources.tables import literal_reader


def project_tree(
    spark: SparkSession,
    root: str,
    model: Backbone,
    output: str,
    k: int = 2,
    base: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Project each image in a directory tree onto ``k`` principal components, using its folder as the label.

    Writes ``result.csv`` (origin, label, pca_features) and ``axes.npz`` to ``output``, overwriting existing files,
    appends a run to ``undecodable/``, and returns the CSV rows. If ``single_file`` is false, the rows are written in
    parallel to ``result/run=N/`` instead. Each file is decoded and embedded exactly once.
    """
    embedding_size = infer_output_size(model, EMBEDDING)
    embedding = pack_vectors(embed(image_column(), model))
    check_shape(embedding_size, k)
    features_df = scan_decodable(
        spark, root, lambda df: df.withColumn("features", embedding), output, base=base
    )
    axes = fit_pca(
        features_df, k, size=embedding_size, n_tasks=choose_task_count(features_df)
    )
    result_df = axes.transform(with_label(features_df)).withColumn(
        "pca_features", to_text(F.col("pca_features"))
    )
    result_df = result_df.select("origin", "label", "pca_features")
    result_path = f"{output}/result.csv"
    multi_line = True
    if single_file:
        multi_line = write_csv_file(result_df, result_path)
    else:
        result_path = write_csv_run(result_df, f"{output}/result")
    axes.save(f"{output}/axes.npz")
    written_df = read_csv(
        spark,
        result_path,
        "origin string, label string, pca_features string",
        multi_line,
    )
    return written_df.withColumn("pca_features", from_text("pca_features"))


def reduce_tree_feature_maps(
    spark: SparkSession,
    root: str,
    model: Backbone,
    output: str,
    k: int = 50,
    base: str | None = None,
) -> DataFrame:
    """Reduce the full, unpooled feature map of each image in a directory tree to ``k`` principal components.

    Writes ``undecodable/``, ``axes.npz`` and finally the ``coordinates/`` table (origin, label, pca_features) to
    ``output``, and returns the table. If the table already exists, raises ``FileExistsError`` before writing anything,
    so the saved axes always match the table.
    """
    coordinates_path = f"{output}/coordinates"
    if Folder.at(coordinates_path).has_visible_entries():
        raise FileExistsError(f"{coordinates_path} holds the table of an earlier run")
    stem, widen = model.split()
    compact_map = pack_vectors(feature_map(image_column(), stem))
    features_df = scan_decodable(
        spark,
        root,
        lambda df: df.withColumn("features", compact_map),
        output,
        base=base,
    )
    axes, projected_df = fit_transform_wide_pca(
        features_df, k, infer_output_size(model, FEATURE_MAP), widen=widen
    )
    axes.save(f"{output}/axes.npz")
    coordinates_df = with_label(projected_df).select("origin", "label", "pca_features")
    coordinates_df.write.parquet(coordinates_path, mode="append")
    return literal_reader(spark).schema(coordinates_df.schema).parquet(coordinates_path)


def fit_image_axes(images_df: DataFrame, model: Backbone, k: int = 2) -> PrincipalAxes:
    """Fit PCA on the embeddings of the valid images without materializing the embeddings."""
    return fit_pca(
        filter_valid_images(images_df),
        k,
        pack_vectors(embed(image_column(), model)),
        infer_output_size(model, EMBEDDING),
    )


def build_projection_table(images_df: DataFrame, model: Backbone) -> DataFrame:
    """Return ``(origin, label, label_index, feature1, feature2)`` per valid image, for a scatter plot by class."""
    features_df = materialize(
        filter_valid_images(images_df).select(
            "origin", pack_vectors(embed(image_column(), model)).alias("features")
        )
    )
    axes = fit_pca(
        features_df,
        2,
        size=infer_output_size(model, EMBEDDING),
        n_tasks=choose_task_count(features_df),
    )
    points_df = materialize(
        to_points(axes.transform(with_label(features_df)), "origin", "label")
    )
    return with_label_index(points_df).select(
        "origin", "label", "label_index", "feature1", "feature2"
    )
