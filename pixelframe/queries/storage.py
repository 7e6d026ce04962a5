"""Listing, storage usage and file transfer queries for the bucket and the local source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.operators import usage
from pixelframe.operators.transfer import compute_file_checksums
from pixelframe.plans.mirror import (
    repartition_manifest,
    download_objects,
    download_tree,
    report_failures,
    upload_tree,
)
from pixelframe.queries.inputs import (
    CAMERA_PREFIX,
    download_bucket_folder,
    restore_disk_folder,
)
from pixelframe.queries.sql_parts import DOWNLOAD_PLAN_SQL, JPG_FILES_SQL
from pixelframe.runtime import scratch_folder
from pixelframe.sources.listing import list_tree
from pixelframe.sources.tables import read_table


def bucket_download(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Download the whole bucket to a new folder and return the status of each object."""
    results_df = download_objects(
        read_table(spark, sf_dir, "bucket_objects"), scratch_folder(spark, "bucket")
    )
    return results_df.withColumnRenamed("outcome", "status")


BUCKET_DOWNLOAD_SQL = f"""
SELECT object_key, status,
       CASE WHEN status = 'copied' THEN octet_length(content) END AS n_bytes,
       CASE WHEN status = 'copied' THEN md5(content) END AS content_md5
FROM ({DOWNLOAD_PLAN_SQL})"""


def list_object_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a manifest of all files and folders in the downloaded bucket, including file sizes."""
    return list_tree(spark, download_bucket_folder(spark, sf_dir))


OBJECT_TREE_SQL = f"""
WITH written AS (SELECT *, string_split(object_key, '/') AS parts FROM ({DOWNLOAD_PLAN_SQL})
                 WHERE status IN ('copied', 'folder'))
SELECT object_key, false AS is_folder, octet_length(content) AS n_bytes FROM written WHERE status = 'copied'
UNION
SELECT unnest(list_transform(range(1, len(parts)), lambda n: array_to_string(parts[:n], '/') || '/')), true, NULL
FROM written"""


def mirror_folder_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mirror the downloaded bucket to a second store using its listing, and return one result per file or folder."""
    return download_tree(
        spark, download_bucket_folder(spark, sf_dir), scratch_folder(spark, "mirror")
    )


MIRRORED_TREE_SQL = f"""
SELECT object_key, CASE WHEN is_folder THEN 'folder' ELSE 'copied' END AS outcome, n_bytes,
       CASE WHEN NOT is_folder THEN md5(content) END AS content_md5
FROM ({OBJECT_TREE_SQL}) LEFT JOIN bucket_objects USING (object_key)"""


def folder_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursively count the files, folder markers and bytes under each folder in the bucket."""
    return usage.usage_by_folder(read_table(spark, sf_dir, "bucket_objects"))


FOLDER_USAGE_SQL = """
WITH placed AS (
    SELECT object_key, size_bytes, ends_with(object_key, '/') AS is_marker,
           unnest(list_filter(range(length(object_key) + 1), lambda n: n = 0 OR object_key[n] = '/')) AS n
    FROM bucket_objects)
SELECT left(object_key, n) AS folder,
       count(*) FILTER (NOT is_marker) AS n_files,
       count(*) FILTER (NOT is_marker AND NOT contains(substr(object_key, n + 1), '/')) AS n_direct_files,
       count(*) FILTER (is_marker) AS n_markers,
       coalesce(sum(size_bytes) FILTER (NOT is_marker), 0)::BIGINT AS total_bytes
FROM placed GROUP BY folder"""


def approx_file_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate file size quantiles for each folder in the bucket."""
    return usage.size_quantiles_by_folder(read_table(spark, sf_dir, "bucket_objects"))


def upload_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per camera folder, the files the upload would select and the likely photos its filter would miss."""
    files_df = read_table(spark, sf_dir, "local_files")
    return usage.name_filter_report(
        files_df.filter(F.col("file_path").startswith(CAMERA_PREFIX))
    )


UPLOAD_DRY_RUN_SQL = r"""
WITH named AS (SELECT *, string_split(file_path, '/')[-1] AS name, contains(name, '.jpg') AS selected
               FROM local_files WHERE starts_with(file_path, 'data_sample/'))
SELECT left(file_path, length(file_path) - length(name)) AS folder,
       count(*) AS n_files,
       count(*) FILTER (selected) AS n_selected,
       coalesce(sum(octet_length(content)) FILTER (selected), 0)::BIGINT AS selected_bytes,
       count(*) FILTER (selected AND content IS NULL) AS n_unreadable,
       count(*) FILTER (NOT selected AND regexp_matches(name, '\.[jJ][pP][eE]?[gG]$')) AS n_missed
FROM named GROUP BY folder"""


def jpg_tree_upload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursively upload the camera folder's .jpg files to a new bucket and return one row per uploaded object."""
    results_df = upload_tree(
        spark,
        f"{restore_disk_folder(spark, sf_dir)}/{CAMERA_PREFIX}",
        scratch_folder(spark, "bucket"),
    )
    return results_df.filter(F.col("outcome") == "copied").drop("outcome")


JPG_UPLOAD_SQL = f"""
SELECT object_key, octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM ({JPG_FILES_SQL}) WHERE content IS NOT NULL"""


def upload_changed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync new and changed .jpg files to an existing bucket and return one row per object in the updated bucket.

    Failed uploads, such as files whose key conflicts with a folder in the bucket, are written to a separate report.
    """
    bucket = download_bucket_folder(spark, sf_dir, CAMERA_PREFIX)
    existing_files_df = list_tree(spark, bucket).filter(~F.col("is_folder"))
    results_df = upload_tree(
        spark,
        f"{restore_disk_folder(spark, sf_dir)}/{CAMERA_PREFIX}",
        bucket,
        only_changed=True,
    )
    results_df = report_failures(results_df, scratch_folder(spark, "not-uploaded"))
    bucket_only_df = repartition_manifest(
        existing_files_df.join(results_df, "object_key", "left_anti")
    )
    outcome_mapping = {"copied": "inserted", "replaced": "updated", "kept": "unchanged"}
    return results_df.replace(outcome_mapping, subset="outcome").unionByName(
        compute_file_checksums(bucket_only_df, bucket).withColumn(
            "outcome", F.lit("bucket_only")
        )
    )


CHANGED_UPLOAD_SQL = f"""
WITH old AS (SELECT object_key, content FROM ({DOWNLOAD_PLAN_SQL})
             WHERE status = 'copied' AND starts_with(object_key, 'data_sample/')),
new AS (SELECT * FROM ({JPG_FILES_SQL}) WHERE content IS NOT NULL)
SELECT object_key,
       CASE WHEN old.content IS NULL THEN 'inserted' WHEN new.content IS NULL THEN 'bucket_only'
            WHEN old.content = new.content THEN 'unchanged' ELSE 'updated' END AS outcome,
       octet_length(coalesce(new.content, old.content)) AS n_bytes,
       md5(coalesce(new.content, old.content)) AS content_md5
FROM new FULL JOIN old USING (object_key)"""
