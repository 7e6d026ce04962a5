"""Jobs that process files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions import paths
from pixelframe.functions.images import image_column
from pixelframe.kernels.backbones import Backbone
from pixelframe.operators.inference import classify, with_top_class
from pixelframe.operators.labels import with_label
from pixelframe.operators.transfer import write_objects
from pixelframe.runtime import default_conf
from pixelframe.sources.images import DECODING_CONF, stream_images
from pixelframe.streaming.output import Output, StreamJob


def classify_new_files(
    spark: SparkSession,
    root: str,
    model: Backbone,
    output: Output,
    base: str | None = None,
) -> StreamJob:
    """Watch a folder tree and append each image file's most probable class. Undecodable files get null predictions."""
    files = stream_images(
        spark,
        root,
        lambda images: with_top_class(images, classify(image_column(), model)),
        base=base,
    )
    prediction_cols = (
        F.when(F.col("is_decoded"), F.col(name)).alias(name)
        for name in ("class_no", "probability")
    )
    with default_conf(spark, DECODING_CONF):
        return output.append(
            with_label(files).select("origin", "label", *prediction_cols)
        )


def upload_new_files(
    files: DataFrame,
    destination: str,
    output: Output,
    prefix: str = "",
    name_contains: str = paths.JPG_EXTENSION,
) -> StreamJob:
    """Write each selected row ``(file_path, content)`` to a bucket, and append its ``status`` to an upload log.

    A replayed batch rewrites the same objects, but the log records each batch exactly once.
    """
    selected = files.filter(
        F.col("file_path").startswith(prefix)
        & paths.name_contains("file_path", name_contains)
    )
    results = write_objects(
        selected.withColumnRenamed("file_path", "object_key"), destination
    )
    return output.append(
        results.replace("copied", "uploaded", "outcome").withColumnRenamed(
            "outcome", "status"
        )
    )
