"""Profiling queries for an image table: shape, labels and invalid rows. None of them require Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions import paths
from pixelframe.operators.image_stats import describe_table, summarise_images
from pixelframe.operators.images import flatten_images
from pixelframe.operators.labels import index_labels, with_label
from pixelframe.plans.validation import validate_and_quarantine
from pixelframe.queries.sql_parts import IS_VALID_IMAGE, LABEL_EXPR
from pixelframe.runtime import scratch_folder
from pixelframe.sources.tables import read_table, table_path


def flatten_image_struct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the change feed's image struct, replacing the pixel data with its length and MD5 hash."""
    flat_df = flatten_images(
        read_table(spark, sf_dir, "photo_arrivals"), "arrival_id", "change_kind"
    )
    return flat_df.withColumns(
        {"n_bytes": F.length("data").cast("long"), "data_md5": F.md5("data")}
    ).drop("data")


FLAT_IMAGES_SQL = """
SELECT arrival_id, change_kind, image.origin, image.height, image.width, image.nchannels, image.mode,
       octet_length(image.data) AS n_bytes, md5(image.data) AS data_md5
FROM photo_arrivals"""


def label_from_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each photo's file name and class label from its URI, returning the label both raw and URL-decoded."""
    return with_label(read_table(spark, sf_dir, "photos")).select(
        "origin",
        paths.file_name("origin").alias("file_name"),
        "label",
        paths.percent_decode("label").alias("decoded_label"),
    )


PATH_LABELS_SQL = f"""
SELECT origin, string_split(origin, '/')[-1] AS file_name, label,
       CASE WHEN regexp_full_match(label, '([^%]|%[0-9A-Fa-f][0-9A-Fa-f])*') THEN try(url_decode(label)) END
           AS decoded_label
FROM (SELECT origin, {LABEL_EXPR} AS label FROM photos)"""


def dataset_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a single-row summary of the photo table's size and schema."""
    return describe_table(spark.read.parquet(table_path(sf_dir, "photos")))


DATASET_SHAPE_SQL = f"""
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM (DESCRIBE photos))::INT AS n_columns,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE photos)) AS column_names,
       count(*) FILTER ({IS_VALID_IMAGE}) AS n_valid,
       count(DISTINCT {LABEL_EXPR}) AS n_labels,
       coalesce(sum(octet_length(data)), 0)::BIGINT AS data_bytes
FROM photos"""


def validate_photos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the valid photos, quarantine the invalid ones, and return the stored verdict for each."""
    written_df = validate_and_quarantine(
        read_table(spark, sf_dir, "photos"), scratch_folder(spark, "validated")
    )
    return written_df.select(
        "origin", "verdict", F.length("data").cast("long").alias("n_bytes")
    )


PHOTO_VERDICTS_SQL = """
SELECT origin,
       CASE WHEN height IS NULL OR width IS NULL OR nchannels IS NULL OR data IS NULL THEN 'missing_field'
            WHEN height = -1 AND width = -1 AND nchannels = -1 THEN 'undecodable'
            WHEN least(height, width) < 1 THEN 'bad_size'
            WHEN nchannels NOT IN (1, 3, 4) THEN 'bad_channels'
            WHEN octet_length(data) <> height::HUGEINT * width * nchannels THEN 'bad_length'
            ELSE 'valid' END AS verdict,
       octet_length(data) AS n_bytes
FROM photos"""


def class_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count training, held-out and invalid photos per class, and summarise their formats and sizes."""
    return summarise_images(with_label(read_table(spark, sf_dir, "photos")))


CLASS_INVENTORY_SQL = f"""
SELECT label, count(*) AS n_photos,
       count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (is_valid AND contains(origin, '/Training/')) AS n_training,
       count(*) FILTER (is_valid AND NOT contains(origin, '/Training/')) AS n_held_out,
       count(*) FILTER (is_valid AND nchannels = 1) AS n_grey,
       count(*) FILTER (is_valid AND nchannels = 4) AS n_alpha,
       min(height::BIGINT * width) FILTER (is_valid) AS min_pixels,
       max(height::BIGINT * width) FILTER (is_valid) AS max_pixels
FROM (SELECT *, {LABEL_EXPR} AS label, {IS_VALID_IMAGE} AS is_valid FROM photos) GROUP BY label"""


def label_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the class labels in code-point order and count the photos per label."""
    return index_labels(
        with_label(read_table(spark, sf_dir, "photos"))
    ).withColumnRenamed("n_rows", "n_photos")


LABEL_INDEX_SQL = f"""
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_index, count(*) AS n_photos
FROM (SELECT {LABEL_EXPR} AS label FROM photos) WHERE label IS NOT NULL GROUP BY label"""
