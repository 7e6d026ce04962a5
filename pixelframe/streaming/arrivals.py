"""Jobs that consume a photo tree's change feed: ``(arrival_id, change_kind, event_time, received_at, image)``."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.batches import create_local_dataframe
from pixelframe.functions.images import image_column, is_valid, verdict
from pixelframe.functions.paths import folder_label
from pixelframe.kernels.backbones import Backbone
from pixelframe.operators.images import flatten_images
from pixelframe.operators.inference import embed
from pixelframe.operators.labels import with_label
from pixelframe.operators.pca import PrincipalAxes
from pixelframe.operators.scatter import to_points
from pixelframe.plans.feature_store import with_embedding
from pixelframe.sources.model_files import model_exists
from pixelframe.streaming.output import Output, StreamJob
from pixelframe.streaming.redelivery import deduplicate_stream

log = logging.getLogger(__name__)


def embed_arrivals(feed: DataFrame, model: Backbone, output: Output) -> StreamJob:
    """Append each put event once, with its embedding if accepted, or else its ``verdict`` and ``rejected_image``.

    The table is partitioned by ``is_accepted``, so that features and quarantined rows are committed together.
    """
    validation_result = F.when(F.col("origin").isNull(), "missing_origin").otherwise(
        verdict()
    )
    puts = deduplicate_stream(_puts(feed), "arrival_id").withColumn(
        "verdict", validation_result
    )
    is_accepted = F.col("verdict") == "valid"
    results = with_embedding(puts, F.when(is_accepted, image_column()), model).select(
        "arrival_id",
        "origin",
        "label",
        "features",
        "feature_norm",
        "verdict",
        F.when(~is_accepted, image_column()).alias("rejected_image"),
        is_accepted.alias("is_accepted"),
    )
    return output.append(results, "is_accepted")


def project_arrivals(
    feed: DataFrame, model: Backbone, fit: Callable[[], PrincipalAxes], output: Output
) -> StreamJob:
    """Append the 2D PCA coordinates of each valid put event. ``fit`` is called on each start until axes are saved.

    If there is too little data to fit the axes, nothing is saved or consumed, so a later run still sees every event.
    """
    axes_path = f"{output.folder}/axes.npz"
    is_saved = model_exists(axes_path)
    axes = PrincipalAxes.load(axes_path) if is_saved else fit()
    puts = deduplicate_stream(
        _puts(feed).filter(F.col("origin").isNotNull() & is_valid()), "arrival_id"
    )
    points = to_points(
        axes.transform(with_label(puts), embed(image_column(), model)),
        "arrival_id",
        "origin",
        "label",
    )
    if not axes.is_defined:
        log.warning("There are no axes yet, so the feed is left unread")
        return StreamJob(
            None, lambda: create_local_dataframe(feed.sparkSession, [], points.schema)
        )
    if not is_saved:
        axes.save(axes_path)
    return output.append(points)


def keep_catalogue(feed: DataFrame, output: Output) -> StreamJob:
    """Maintain one row for each origin whose latest change, by event time and then arrival id, is a put.

    A deleted origin stays in the state as a tombstone, so that a late put cannot restore it. Pixel data is hashed
    before any shuffle.
    """
    changes = feed.filter(F.col("image.origin").isNotNull()).select(
        "image.origin",
        "event_time",
        "arrival_id",
        "change_kind",
        "image.height",
        "image.width",
        F.md5("image.data").alias("data_md5"),
    )
    latest_changes = (
        deduplicate_stream(changes, "arrival_id")
        .groupBy("origin")
        .agg(
            F.max(F.struct(*changes.columns[1:])).alias("latest"),
            F.count("*").alias("n_changes"),
        )
        .select("origin", "latest.*", "n_changes")
    )
    return output.upsert(latest_changes, ["origin"], deleted=~_is_put())


def count_daily_changes(
    feed: DataFrame, output: Output, late_after_minutes: int = 60
) -> StreamJob:
    """Maintain daily counts of puts, deletes, bytes and late events per label; late events count by event date."""
    deadline = F.timestamp_add("MINUTE", F.lit(late_after_minutes), "event_time")
    changes = feed.select(
        "arrival_id",
        "change_kind",
        F.to_date("event_time").alias("event_date"),
        folder_label("image.origin").alias("label"),
        F.coalesce(F.when(_is_put(), F.length("image.data")), F.lit(0)).alias(
            "put_bytes"
        ),
        (F.col("received_at") > deadline).alias("is_late"),
    )
    counts = (
        deduplicate_stream(changes, "arrival_id")
        .groupBy("event_date", "label")
        .agg(
            F.count_if(_is_put()).alias("n_puts"),
            F.count_if(F.col("change_kind") == "delete").alias("n_deletes"),
            F.sum("put_bytes").alias("put_bytes"),
            F.count_if("is_late").alias("n_late"),
        )
    )
    return output.upsert(counts, ["event_date", "label"])


def _is_put() -> Column:
    return F.col("change_kind") == "put"


def _puts(feed: DataFrame) -> DataFrame:
    return flatten_images(feed.filter(_is_put()), "arrival_id")
