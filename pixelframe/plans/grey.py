"""Greyscale jobs over folders of image files.

Both jobs read files ``depth`` levels below the input folders (by default, directly inside them) and list undecodable
files in ``output/undecodable/``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.images import image_column, resize, to_grey
from pixelframe.kernels.backbones import Backbone
from pixelframe.operators.images import with_image
from pixelframe.operators.inference import classify
from pixelframe.operators.labels import with_label
from pixelframe.plans.tree_scan import scan_decodable


def grey_then_resize(
    spark: SparkSession,
    folders: str | Sequence[str],
    output: str,
    depth: int = 0,
    base: str | None = None,
) -> DataFrame:
    """Return a labelled table of 224x224 greyscale images, with the original-size greyscale image in ``source``."""

    def add_greyscale(images: DataFrame) -> DataFrame:
        return images.withColumn("source", to_grey(image_column()))

    greyscale_df = scan_decodable(
        spark, folders, add_greyscale, output, base=base, depth=depth
    )
    return with_image(with_label(greyscale_df), resize("source"))


def classify_in_grey(
    spark: SparkSession,
    folders: str | Sequence[str],
    model: Backbone,
    output: str,
    depth: int = 0,
    base: str | None = None,
) -> DataFrame:
    """Resize each image for ``model``, convert it to greyscale and classify it.

    Adds ``probabilities`` and ``grey_md5``, the checksum of the greyscale pixels passed to the model.
    """

    def add_probabilities(images: DataFrame) -> DataFrame:
        greyscale_df = images.withColumn(
            "grey", to_grey(resize(image_column(), model.spec.height, model.spec.width))
        )
        return greyscale_df.withColumns(
            {"grey_md5": F.md5("grey.data"), "probabilities": classify("grey", model)}
        ).drop("grey")

    return with_label(
        scan_decodable(
            spark, folders, add_probabilities, output, base=base, depth=depth
        )
    )
