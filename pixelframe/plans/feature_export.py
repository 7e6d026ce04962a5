"""Export and import feature vectors as CSV: ``origin,label,features``, with each vector as bracketed text."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.vectors import from_text, to_text
from pixelframe.operators.features import as_array
from pixelframe.sources.csv_files import current_export, read_csv, replace_csv


def export_features(df: DataFrame, path: str) -> DataFrame:
    """Write arrays or ML vectors as doubles, overwriting any previous export, and return the records as read back."""
    records = df.select(
        "origin", "label", to_text(as_array(df, "features")).alias("features")
    )
    return import_features(df.sparkSession, path, multi_line=replace_csv(records, path))


def import_features(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read an export, parsing each vector into the array ``features`` and the ML vector ``dense_features``."""
    schema = "origin string, label string, features string"
    records = read_csv(spark, current_export(path), schema, multi_line).fillna(
        {"origin": ""}
    )
    parsed = records.withColumn("features", from_text("features"))
    features = F.col("features")
    return parsed.withColumn(
        "dense_features", F.when(features.isNotNull(), array_to_vector(features))
    )
