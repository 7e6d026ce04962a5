"""Storage usage reports on a file listing, for planning a transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.functions import paths

# The relative rank error of percentile_approx is at most 1/accuracy.
QUANTILE_ACCURACY = 1000


def usage_by_folder(objects: DataFrame) -> DataFrame:
    """Return recursive file, folder marker and byte totals per folder of a listing ``(object_key, size_bytes)``.

    Keys are pre-aggregated by parent folder, so only one row per folder is exploded to its ancestors.
    """
    is_marker = paths.is_folder_key("object_key")
    parent_totals = objects.groupBy(
        paths.parent_folder("object_key").alias("parent")
    ).agg(
        F.count_if(~is_marker).alias("n_files"),
        F.count_if(is_marker).alias("n_markers"),
        F.sum(F.when(is_marker, 0).otherwise(F.col("size_bytes"))).alias("total_bytes"),
    )
    return (
        parent_totals.withColumn("folder", F.explode(paths.enclosing_folders("parent")))
        .groupBy("folder")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.sum(
                F.when(F.col("folder") == F.col("parent"), F.col("n_files")).otherwise(
                    0
                )
            ).alias("n_direct_files"),
            F.sum("n_markers").alias("n_markers"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )


def size_quantiles_by_folder(objects: DataFrame) -> DataFrame:
    """Return the file count, maximum size and approximate size quantiles per folder, excluding subfolders."""
    quantiles = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        objects.filter(~paths.is_folder_key("object_key"))
        .groupBy(paths.parent_folder("object_key").alias("folder"))
        .agg(
            F.count("*").alias("n_files"),
            F.max("size_bytes").alias("max_bytes"),
            quantiles[0].alias("p50_bytes"),
            quantiles[1].alias("p90_bytes"),
            quantiles[2].alias("p99_bytes"),
        )
    )


def name_filter_report(
    files: DataFrame, name_contains: str = paths.JPG_EXTENSION
) -> DataFrame:
    """Summarize upload name filter matches and likely JPEGs missed, per folder of ``(file_path, content)`` rows."""
    is_selected = paths.name_contains("file_path", name_contains)
    has_jpeg_extension = F.col("file_path").rlike(r"(?i)\.jpe?g\z")
    return files.groupBy(paths.parent_folder("file_path").alias("folder")).agg(
        F.count("*").alias("n_files"),
        F.count_if(is_selected).alias("n_selected"),
        F.coalesce(F.sum(F.when(is_selected, F.length("content"))), F.lit(0)).alias(
            "selected_bytes"
        ),
        F.count_if(is_selected & F.col("content").isNull()).alias("n_unreadable"),
        F.count_if(~is_selected & has_jpeg_extension).alias("n_missed"),
    )
