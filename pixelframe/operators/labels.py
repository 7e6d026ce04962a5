"""Derive class labels from folder names and index them for plotting and training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.paths import folder_label
from pixelframe.operators.ranking import with_row_index
from pixelframe.runtime import broadcast_if_small


def with_label(df: DataFrame) -> DataFrame:
    """Add ``label``, the name of the parent folder of ``origin``."""
    return df.withColumn("label", folder_label("origin"))


def index_labels(df: DataFrame) -> DataFrame:
    """Return ``(label, label_index, n_rows)`` for each non-null label, indexed from 0 in code-point order.

    Label cardinality is unbounded, so indexing stays distributed; ``StringIndexer`` would collect them to the driver.
    """
    counts_df = (
        df.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count("*").alias("n_rows"))
    )
    return with_row_index(counts_df, "label_index", "label").select(
        "label", F.col("label_index").cast("int"), "n_rows"
    )


def with_label_index(df: DataFrame) -> DataFrame:
    """Add ``label_index`` to every row; it is null for a null label."""
    index_df = broadcast_if_small(index_labels(df).drop("n_rows"))
    return df.join(index_df, "label", "left").select(*df.columns, "label_index")
