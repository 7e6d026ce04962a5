"""Validate images and quarantine invalid rows before pixel processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.images import verdict
from pixelframe.operators.images import require_valid_images
from pixelframe.sources.tables import IMAGE_WRITE_OPTIONS, literal_reader


def validate_and_quarantine(
    images_df: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write each row with its ``verdict`` to the ``table=valid`` or ``table=quarantine`` partition of ``output_dir``.

    Scans the input once and returns the written rows. With ``strict``, the job fails instead, naming an invalid file.
    """
    validated_df = (
        require_valid_images(images_df) if strict else images_df
    ).withColumn("verdict", verdict())
    routed_df = validated_df.withColumn(
        "table", F.when(F.col("verdict") == "valid", "valid").otherwise("quarantine")
    )
    routed_df.write.options(**IMAGE_WRITE_OPTIONS).partitionBy("table").parquet(
        output_dir
    )
    return (
        literal_reader(images_df.sparkSession)
        .schema(routed_df.schema)
        .parquet(output_dir)
    )
