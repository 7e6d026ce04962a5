"""Jobs that read image files from a folder tree."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions import paths
from pixelframe.functions.images import is_valid
from pixelframe.functions.vectors import arg_max
from pixelframe.kernels.pixels import to_rgb
from pixelframe.operators.images import map_images
from pixelframe.operators.labels import with_label
from pixelframe.operators.scatter import explode_components, to_points
from pixelframe.operators.transfer import mark_conflicts, write_objects
from pixelframe.plans import grey, projection
from pixelframe.plans.audit import audit_store
from pixelframe.plans.mirror import upload_tree
from pixelframe.plans.tree_scan import scan_tree
from pixelframe.queries.inputs import (
    CAMERA_PREFIX,
    DATASET_PREFIX,
    load_backbone,
    download_bucket_folder,
    restore_disk_folder,
)
from pixelframe.runtime import run, scratch_folder
from pixelframe.sources.folders import Folder
from pixelframe.sources.images import read_images
from pixelframe.sources.tables import read_table

TRAINING_SET = f"{DATASET_PREFIX}Training/"


def scan_image_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every file in the dataset. Undecodable files have -1 for height, width, nchannels and mode."""

    def extract_metadata(images_df: DataFrame) -> DataFrame:
        data_md5 = F.when(is_valid(), F.md5("data")).alias("data_md5")
        return with_label(images_df).select(
            "origin", "label", "height", "width", "nchannels", "mode", data_md5
        )

    bucket = download_bucket_folder(spark, sf_dir, DATASET_PREFIX)
    return scan_tree(
        spark,
        f"{bucket}/{DATASET_PREFIX}",
        extract_metadata,
        base=bucket,
        on_invalid="keep",
    )


def scan_jpeg_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dimensions and mean RGB values of each decodable upload with '.jpg' in its name."""

    def compute_channel_means(pixels: np.ndarray) -> tuple:
        return tuple(
            float(channel.mean()) for channel in np.moveaxis(to_rgb(pixels), 2, 0)
        )

    def summarize_images(images_df: DataFrame) -> DataFrame:
        means_df = map_images(
            images_df,
            compute_channel_means,
            "means",
            "mean_red double, mean_green double, mean_blue double",
        )
        return with_label(means_df).select(
            "origin", "label", "height", "width", "means.*"
        )

    bucket = download_bucket_folder(spark, sf_dir, CAMERA_PREFIX)
    uploads_path = f"{bucket}/{CAMERA_PREFIX}"
    return scan_tree(
        spark,
        uploads_path,
        summarize_images,
        base=bucket,
        name_contains=paths.JPG_EXTENSION,
        on_invalid="drop",
    )


def single_image_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check storage access: download only the first training file, read it by its full path and report its schema."""
    key_col = F.col("object_key")
    objects_df = read_table(spark, sf_dir, "bucket_objects").filter(
        key_col.startswith(TRAINING_SET)
    )
    is_file = (
        paths.is_safe_key(key_col)
        & ~paths.is_folder_key(key_col)
        & ~F.col("is_conflict")
    )
    readable_df = mark_conflicts(objects_df).filter(
        is_file & ~paths.is_hidden(key_col) & (F.length("content") > 0)
    )
    first_key = readable_df.agg(F.min(key_col)).first()[0]

    store = Folder.at(scratch_folder(spark, "bucket"))
    store.make_folder()
    run(
        write_objects(
            objects_df.filter(key_col == first_key), store.uri(), verify=False
        )
    )
    images_df = read_images(
        spark, store.uri(first_key or ""), base=store.uri(), on_invalid="keep"
    )
    return images_df.withColumns(
        {
            "n_bytes": F.length("data").cast("long"),
            "field_names": F.lit(",".join(images_df.columns)),
        }
    ).drop("data")


def store_scan_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, for each folder in the bucket, how many files load as images and why the others do not."""
    return audit_store(
        spark, download_bucket_folder(spark, sf_dir), scratch_folder(spark, "audit")
    )


def image_tree_to_pca_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the 2D PCA projection of the training images to a single CSV file and return its rows."""
    return _project_bucket_images(
        spark, sf_dir, download_bucket_folder(spark, sf_dir, TRAINING_SET), TRAINING_SET
    )


def upload_and_project_jpegs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upload the camera's .jpg files, then project the uploaded training files as in ``image_tree_to_pca_csv``."""
    bucket = scratch_folder(spark, "bucket")
    training_prefix = f"{CAMERA_PREFIX}Training/"
    Folder.at(bucket).make_folder(training_prefix)
    upload_tree(
        spark,
        f"{restore_disk_folder(spark, sf_dir)}/{CAMERA_PREFIX}",
        bucket,
        verify=False,
    )
    return _project_bucket_images(spark, sf_dir, bucket, training_prefix)


def spatial_features_pca50(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save 50 principal components of each training image's full feature map; return a row per image and component."""
    bucket = download_bucket_folder(spark, sf_dir, TRAINING_SET)
    output_path = scratch_folder(spark, "spatial-features")
    reduced_df = projection.reduce_tree_feature_maps(
        spark,
        f"{bucket}/{TRAINING_SET}",
        load_backbone(sf_dir),
        output_path,
        base=bucket,
    )
    return explode_components(reduced_df, "origin", "label")


def grey_resize_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the images directly under each class folder to greyscale, then resize them to 224x224."""
    bucket = download_bucket_folder(spark, sf_dir, DATASET_PREFIX)
    output_path = scratch_folder(spark, "grey")
    return grey.grey_then_resize(
        spark, f"{bucket}/{DATASET_PREFIX}", output_path, depth=2, base=bucket
    ).select(
        "origin",
        "label",
        F.col("source.height").alias("source_height"),
        F.col("source.width").alias("source_width"),
        F.md5("source.data").alias("grey_md5"),
        "height",
        "width",
        F.md5("data").alias("resized_md5"),
    )


def grey_classify_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resize the images directly under each class folder, convert them to greyscale and predict the top-1 class."""
    bucket = download_bucket_folder(spark, sf_dir, DATASET_PREFIX)
    output_path = scratch_folder(spark, "grey")
    predictions_df = grey.classify_in_grey(
        spark,
        f"{bucket}/{DATASET_PREFIX}",
        load_backbone(sf_dir),
        output_path,
        depth=2,
        base=bucket,
    )
    return predictions_df.select(
        "origin",
        "label",
        "grey_md5",
        arg_max("probabilities").alias("class_no"),
        F.array_max("probabilities").cast("double").alias("probability"),
    )


def _project_bucket_images(
    spark: SparkSession, sf_dir: str, bucket: str, prefix: str
) -> DataFrame:
    output_path = scratch_folder(spark, "projection")
    projected_df = projection.project_tree(
        spark, f"{bucket}/{prefix}", load_backbone(sf_dir), output_path, base=bucket
    )
    return to_points(projected_df, "origin", "label")
