"""Streaming queries, each run until it has processed all available data in its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelframe.functions.paths import is_training
from pixelframe.operators.pca import PrincipalAxes
from pixelframe.plans.projection import fit_image_axes
from pixelframe.queries.inputs import CAMERA_PREFIX, load_backbone, photos
from pixelframe.queries.sql_parts import JPG_FILES_SQL, LABEL_EXPR
from pixelframe.runtime import scratch_folder
from pixelframe.sources.tables import stream_table
from pixelframe.streaming import arrivals, files, monitors
from pixelframe.streaming.output import Output

_CHANGES_SQL = "SELECT DISTINCT arrival_id, change_kind, event_time, received_at, image.* FROM photo_arrivals"


def stream_embed_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed the image of each valid put event in the change feed exactly once."""
    job = arrivals.embed_arrivals(
        _read_change_feed(spark, sf_dir),
        load_backbone(sf_dir),
        _create_scratch_output(spark),
    )
    return (
        job.finish()
        .filter("is_accepted")
        .select("arrival_id", "origin", "label", "feature_norm")
    )


def stream_project_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each valid put event in the change feed onto the principal axes fitted on the training photos."""
    model = load_backbone(sf_dir)

    def fit_axes() -> PrincipalAxes:
        return fit_image_axes(photos(spark, sf_dir).filter(is_training()), model)

    return arrivals.project_arrivals(
        _read_change_feed(spark, sf_dir), model, fit_axes, _create_scratch_output(spark)
    ).finish()


def stream_latest_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the change feed's puts and deletes and return the latest version of each remaining photo."""
    catalogue_df = arrivals.keep_catalogue(
        _read_change_feed(spark, sf_dir), _create_scratch_output(spark)
    ).finish()
    return catalogue_df.select(
        "origin", "arrival_id", "height", "width", "data_md5", "n_changes"
    )


CATALOGUE_SQL = f"""
SELECT origin, arrival_id, height, width, md5(data) AS data_md5, count(*) OVER (PARTITION BY origin) AS n_changes
FROM ({_CHANGES_SQL}) WHERE origin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY event_time DESC, arrival_id DESC) = 1 AND change_kind = 'put'"""


def stream_daily_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count puts, deletes and late-arriving events per day and label."""
    return arrivals.count_daily_changes(
        _read_change_feed(spark, sf_dir), _create_scratch_output(spark)
    ).finish()


DAILY_CHANGES_SQL = f"""
SELECT event_time::DATE AS event_date, {LABEL_EXPR} AS label,
       count(*) FILTER (change_kind = 'put') AS n_puts,
       count(*) FILTER (change_kind = 'delete') AS n_deletes,
       coalesce(sum(octet_length(data)) FILTER (change_kind = 'put'), 0)::BIGINT AS put_bytes,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS n_late
FROM ({_CHANGES_SQL}) GROUP BY ALL"""


def stream_auto_upload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upload the camera's .jpg files to a new bucket as they appear, and return the upload log."""
    local_files_df = stream_table(spark, sf_dir, "local_files")
    return files.upload_new_files(
        local_files_df,
        scratch_folder(spark, "bucket"),
        _create_scratch_output(spark),
        CAMERA_PREFIX,
    ).finish()


UPLOAD_LOG_SQL = f"""
SELECT object_key, CASE WHEN content IS NULL THEN 'unreadable' ELSE 'uploaded' END AS status,
       octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM ({JPG_FILES_SQL})"""


def stream_pca_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top two principal axes of the stored feature vectors, updating them with each micro-batch."""
    summary_df = monitors.refresh_axes(
        stream_table(spark, sf_dir, "stored_features"), _create_scratch_output(spark)
    ).finish()
    return summary_df.drop("cumulative_share")


def stream_running_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track accuracy per run, phase and day as scores are logged."""
    return monitors.track_accuracy(
        stream_table(spark, sf_dir, "run_scores"), _create_scratch_output(spark)
    ).finish()


DAILY_ACCURACY_SQL = """
SELECT run_id, phase, scored_at::DATE AS score_date,
       count(hit) AS n_examples, count(*) - count(hit) AS n_skipped, avg(hit) AS accuracy
FROM (SELECT DISTINCT score_id, run_id, phase, scored_at,
             CASE WHEN label >= 0 AND prediction >= 0 THEN (label = prediction)::INT END AS hit
      FROM run_scores)
GROUP BY ALL"""


def _read_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_table(spark, sf_dir, "photo_arrivals")


def _create_scratch_output(spark: SparkSession) -> Output:
    return Output(scratch_folder(spark, "stream"))
