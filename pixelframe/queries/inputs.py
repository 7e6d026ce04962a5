"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.kernels.backbones import LayerBackbone
from pixelframe.kernels.layers import Network
from pixelframe.operators.features import get_valid_features
from pixelframe.operators.images import filter_valid_images
from pixelframe.operators.labels import with_label
from pixelframe.operators.transfer import write_objects
from pixelframe.plans.mirror import download_objects
from pixelframe.runtime import run, scratch_folder, spread
from pixelframe.sources.folders import Folder
from pixelframe.sources.model_files import read_layers
from pixelframe.sources.tables import read_table, table_path

# Top-level key prefixes for the labelled images and the camera uploads.
DATASET_PREFIX = "dataset/"
CAMERA_PREFIX = "data_sample/"


def photos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid photos with their labels, partitioned across all cores."""
    return with_label(
        spread(filter_valid_images(read_table(spark, sf_dir, "photos")), "origin")
    )


def digits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "digits"), "digit_id")


def vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid stored feature vectors with their labels, deduplicated by origin."""
    return get_valid_features(read_table(spark, sf_dir, "stored_features"))


def load_backbone(sf_dir: str) -> LayerBackbone:
    return LayerBackbone(read_layers(table_path(sf_dir, "backbone_layers")))


def load_digit_network(sf_dir: str) -> Network:
    return read_layers(table_path(sf_dir, "digit_model_layers"))


def download_bucket_folder(spark: SparkSession, sf_dir: str, prefix: str = "") -> str:
    """Download the bucket objects under ``prefix`` to a new scratch folder and return its path."""
    root = scratch_folder(spark, "bucket")
    Folder.at(root).make_folder(prefix)
    download_objects(
        read_table(spark, sf_dir, "bucket_objects"), root, prefix, verify=False
    )
    return root


def restore_disk_folder(spark: SparkSession, sf_dir: str) -> str:
    """Restore the readable files from the bucket's source disk to a new scratch folder and return its path."""
    root = scratch_folder(spark, "disk")
    Folder.at(root).make_folder(CAMERA_PREFIX)
    files_df = read_table(spark, sf_dir, "local_files").select(
        F.col("file_path").alias("object_key"), "content"
    )
    run(write_objects(spread(files_df, "object_key"), root, verify=False))
    return root
