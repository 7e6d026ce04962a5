"""Reconcile a store's listing with its image scan, so that every file is accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.paths import parent_folder
from pixelframe.plans.tree_scan import scan_tree
from pixelframe.runtime import materialize
from pixelframe.sources.csv_files import write_csv_run
from pixelframe.sources.images import EMPTY, HIDDEN, ImageTree


def audit_store(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Return statistics for each folder containing files: file count, total bytes, counts of hidden, empty,
    undecodable and decoded files, and total decoded pixels.

    Files that were not decoded are listed in ``output/not_decoded/run=N/`` by key relative to ``root``, with a
    ``reason``: 'hidden', 'empty', 'cut', 'unsupported' or 'not_an_image'.
    """

    def count_pixels(images: DataFrame) -> DataFrame:
        return images.select(
            "origin", (F.col("height").cast("long") * F.col("width")).alias("n_pixels")
        )

    tree = ImageTree.at(spark, root, base=root)
    files = tree.files.join(
        scan_tree(spark, tree, count_pixels, on_invalid="drop"), "origin", "left"
    )
    reason = F.when(
        F.col("n_pixels").isNull(), F.coalesce("flaw", F.lit("not_an_image"))
    )
    files = materialize(files.withColumn("reason", reason))
    reason = F.col("reason")
    write_csv_run(
        files.filter(reason.isNotNull()).select("origin", "reason"),
        f"{output}/not_decoded",
    )
    return files.groupBy(parent_folder("origin").alias("folder")).agg(
        F.count("*").alias("n_files"),
        F.zeroifnull(F.sum("n_bytes")).alias("total_bytes"),
        F.count_if(reason == HIDDEN).alias("n_hidden"),
        F.count_if(reason == EMPTY).alias("n_empty"),
        F.count_if(~reason.isin(HIDDEN, EMPTY)).alias("n_undecodable"),
        F.count("n_pixels").alias("n_decoded"),
        F.zeroifnull(F.sum("n_pixels")).alias("n_pixels"),
    )
