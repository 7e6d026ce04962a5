"""Build and incrementally update an embedding table without running inference twice on the same photo."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.images import image_column
from pixelframe.functions.vectors import arg_max, with_norm
from pixelframe.kernels.backbones import EMBEDDING, PROBABILITIES, Backbone
from pixelframe.operators.images import filter_valid_images
from pixelframe.operators.inference import embed, model_outputs
from pixelframe.operators.joins import semi_join_keys
from pixelframe.operators.labels import with_label
from pixelframe.runtime import full_parallelism, spread
from pixelframe.sources.folders import Folder
from pixelframe.sources.keyed_table import KeyedTable
from pixelframe.sources.tables import literal_reader

_FEATURE_SCHEMA = (
    "origin string, label string, features array<float>, feature_norm double"
)


def with_embedding(
    df: DataFrame, image_col: Column | str, model: Backbone
) -> DataFrame:
    """Add ``label``, the embedding ``features`` and its norm ``feature_norm`` (both null for an invalid image)."""
    embedded = with_label(df).withColumn("_out", with_norm(embed(image_col, model)))
    return embedded.withColumns(
        {"features": F.col("_out.values"), "feature_norm": F.col("_out.norm")}
    ).drop("_out")


def embed_photos(photos: DataFrame, model: Backbone) -> DataFrame:
    """Return ``(origin, label, features, feature_norm)`` for each valid photo."""
    return with_embedding(filter_valid_images(photos), image_column(), model).select(
        "origin", "label", "features", "feature_norm"
    )


def embed_and_classify(photos: DataFrame, model: Backbone) -> DataFrame:
    """Return each valid photo's embedding, predicted class and its probability from a single inference pass."""
    outputs = model_outputs(image_column(), model, (EMBEDDING, PROBABILITIES))
    results = with_label(filter_valid_images(photos)).withColumn("out", outputs)
    features = F.col("out")[EMBEDDING]
    probabilities = F.col("out")[PROBABILITIES]
    return results.select(
        "origin",
        "label",
        features.alias("features"),
        arg_max(probabilities).alias("class_no"),
        F.array_max(probabilities).cast("double").alias("probability"),
    )


def backfill(
    photos: DataFrame, model: Backbone, path: str, run_no: int | None = None
) -> DataFrame:
    """Append missing embeddings to the Parquet table at ``path`` and return the table.

    New rows are tagged with ``run_no``, which defaults to the table's maximum plus one. Missing origins are found by
    an anti join on the keys alone, which mostly avoids shuffling the pixel data of already embedded photos.
    """
    spark = photos.sparkSession
    reader = literal_reader(spark).schema(f"{_FEATURE_SCHEMA}, run_no int")
    pending_photos = spread(photos, "origin")
    if Folder.at(path).is_folder():
        existing_df = reader.parquet(path)
        run_no = run_no or existing_df.agg(F.max("run_no") + 1).first()[0]
        missing_keys = photos.select("origin").join(existing_df, "origin", "left_anti")
        pending_photos = semi_join_keys(pending_photos, missing_keys, "origin")
    with full_parallelism(spark):
        embed_photos(pending_photos, model).withColumn(
            "run_no", F.lit(run_no or 1)
        ).write.mode("append").parquet(path)
    return reader.parquet(path)


def feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the embedding table keyed by origin. ``arrival_id`` identifies the change that wrote a row, if any."""
    return KeyedTable(spark, path, f"{_FEATURE_SCHEMA}, arrival_id bigint", ["origin"])


def load_photos(table: KeyedTable, photos: DataFrame, model: Backbone) -> None:
    """Upsert the embeddings of all valid photos into a feature table."""
    table.merge(embed_photos(photos, model).withColumn("arrival_id", F.lit(None)))


def merge_changes(table: KeyedTable, changes: DataFrame, model: Backbone) -> None:
    """Apply the latest change per origin: a put of a valid image upserts the row, and anything else deletes it.

    Superseded changes are dropped before and after the shuffle and never embedded, however often an origin changes.
    """
    change = F.struct(
        "arrival_id",
        F.when(F.col("change_kind") == "put", F.col("image")).alias("image"),
    )
    latest_changes = (
        changes.filter(F.col("image.origin").isNotNull())
        .groupBy(F.col("image.origin").alias("origin"))
        .agg(F.max_by(change, F.struct("event_time", "arrival_id")).alias("change"))
        .select("origin", "change.*")
    )
    with full_parallelism(changes.sparkSession):
        table.merge(
            with_embedding(latest_changes, "image", model),
            deleted=F.col("features").isNull(),
        )
