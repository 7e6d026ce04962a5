"""Check that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pixelframe.batches import batch_udf
from pixelframe.functions.paths import is_training
from pixelframe.operators.pca import fit_pca
from pixelframe.plans.projection import fit_image_axes
from pixelframe.queries import inputs, streams
from pixelframe.sources.tables import stream_table
from pixelframe.streaming import arrivals, files, monitors
from pixelframe.streaming.output import Output
from tests.support import builders
from tests.support.brute_force import BruteForceQueries
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.jobs import get_stage_metrics, started_jobs


@pytest.fixture
def replay(spark, tmp_path):
    """Replay a table in random order across two runs of a job, simulating a crash just before the first run commits."""

    def run_with_restart(table, start_job):
        rows = builders.make_edge_case_tables()[table]
        output = Output(str(tmp_path / "out"))
        random.Random(0).shuffle(rows)
        builders.write_rows(tmp_path / f"{table}.parquet/first", table, rows[::2])
        start_job(stream_table(spark, str(tmp_path), table), output).finish()
        for commit in (tmp_path / "out/checkpoint/commits").iterdir():
            commit.unlink()
        builders.write_rows(tmp_path / f"{table}.parquet/second", table, rows[1::2])
        return start_job(stream_table(spark, str(tmp_path), table), output).finish()

    return run_with_restart


@pytest.mark.parametrize(
    "table, job, statement",
    [
        ("photo_arrivals", arrivals.keep_catalogue, streams.CATALOGUE_SQL),
        ("photo_arrivals", arrivals.count_daily_changes, streams.DAILY_CHANGES_SQL),
        ("run_scores", monitors.track_accuracy, streams.DAILY_ACCURACY_SQL),
    ],
    ids=["catalogue", "daily-changes", "accuracy"],
)
def test_incrementally_updated_tables_match_reference_sql(
    replay, awkward_tables, table, job, statement
):
    columns, expected = run_sql(statement, awkward_tables)
    assert_same_rows(replay(table, job).select(*columns), expected)


def test_each_put_is_embedded_or_quarantined_exactly_once(replay, awkward_tables):
    model = inputs.load_backbone(awkward_tables)
    result_df = replay(
        "photo_arrivals", lambda df, output: arrivals.embed_arrivals(df, model, output)
    )
    accepted_df = result_df.filter("is_accepted AND size(features) = 2048")
    norms_df = accepted_df.select("arrival_id", "origin", "label", "feature_norm")
    assert_same_rows(
        norms_df, BruteForceQueries(awkward_tables).stream_embed_arrivals(), 1e-5
    )
    put_ids = {
        row[0]
        for row in builders.make_edge_case_tables()["photo_arrivals"]
        if row[1] == "put"
    }
    assert sorted(row.arrival_id for row in result_df.collect()) == sorted(put_ids)
    rejection_reasons = {
        row.verdict for row in result_df.filter("NOT is_accepted").collect()
    }
    assert rejection_reasons == {"missing_origin", "missing_field", "undecodable"}


def test_pca_is_fitted_once_and_reused(spark, replay, awkward_tables):
    model = inputs.load_backbone(awkward_tables)
    pca_fits = [
        fit_image_axes(
            inputs.photos(spark, awkward_tables).filter(is_training()), model
        )
    ]
    points_df = replay(
        "photo_arrivals",
        lambda df, output: arrivals.project_arrivals(df, model, pca_fits.pop, output),
    )
    assert_same_rows(
        points_df, BruteForceQueries(awkward_tables).stream_project_arrivals(), 2e-5
    )


def test_projection_consumes_no_input_without_principal_components(
    spark, awkward_tables, tmp_path
):
    model = inputs.load_backbone(awkward_tables)
    train_df = inputs.photos(spark, awkward_tables).filter(is_training())

    def start_job(photos_df):
        stream_df = stream_table(spark, awkward_tables, "photo_arrivals")
        return arrivals.project_arrivals(
            stream_df,
            model,
            lambda: fit_image_axes(photos_df, model),
            Output(str(tmp_path)),
        )

    assert start_job(train_df.limit(1)).finish().count() == 0 and not list(
        tmp_path.iterdir()
    )
    assert_same_rows(
        start_job(train_df).finish(),
        BruteForceQueries(awkward_tables).stream_project_arrivals(),
        2e-5,
    )


def test_state_partition_count_is_configurable(spark, awkward_tables, tmp_path):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    scores_df = stream_table(spark, awkward_tables, "run_scores")
    monitors.track_accuracy(
        scores_df, Output(str(tmp_path), state_partitions=3)
    ).finish()
    assert sorted(
        path.name for path in (tmp_path / "checkpoint/state/0").glob("[0-9]*")
    ) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_running_moments_count_each_vector_once(replay, awkward_tables):
    summary_df = replay("stored_features", monitors.refresh_axes).drop(
        "cumulative_share"
    )
    assert_same_rows(summary_df, BruteForceQueries(awkward_tables).stream_pca_refresh())


@pytest.mark.parametrize(
    "n_vectors, state_partitions, n_tasks", [(30, 12, 2), (30, 24, 3), (1000, 12, 4)]
)
def test_moment_aggregation_task_count_scales_with_batch_size_and_state_partitions(
    spark, tmp_path, n_vectors, state_partitions, n_tasks
):
    vectors = np.random.default_rng(0).random((n_vectors, 128), np.float32)
    rows = [(f"a/{n}", builders.day(0), vector) for n, vector in enumerate(vectors)]
    builders.write_rows(tmp_path / "stored_features.parquet", "stored_features", rows)
    output = Output(str(tmp_path / "out"), state_partitions=state_partitions)
    with started_jobs(spark) as jobs:
        monitors.refresh_axes(
            stream_table(spark, str(tmp_path), "stored_features"), output, size=128
        ).finish()
    assert [
        stage.numCompleteTasks()
        for stage in get_stage_metrics(spark, jobs)
        if stage.shuffleReadRecords()
    ] == [n_tasks]
    assert monitors.read_current_axes(output, size=128).n_vectors == n_vectors


def test_coalesced_state_partitions_deduplicate_origins_across_restarts(
    spark, tmp_path
):
    vectors = np.random.default_rng(0).random((60, 64), np.float32)
    rows = [
        (f"a/{n}" if n else None, builders.day(0), vector.tolist())
        for n, vector in enumerate(vectors)
    ]
    bad_rows = [
        ("a/59", None, vector) for vector in (None, [], [np.nan] * 64, [None] * 64)
    ]
    output = Output(str(tmp_path / "out"), state_partitions=12)
    for i, (batch, n_expected) in enumerate(
        [(bad_rows, 0), (rows[:40] * 2, 40), ([], 40), (rows + bad_rows, 60)]
    ):
        builders.write_rows(
            tmp_path / f"stored_features.parquet/{i}", "stored_features", batch
        )
        monitors.refresh_axes(
            stream_table(spark, str(tmp_path), "stored_features"), output, size=64
        ).finish()
        pca = monitors.read_current_axes(output, size=64)
        assert pca.n_vectors == n_expected
    np.testing.assert_allclose(
        pca.eigenvalues, np.linalg.eigvalsh(np.cov(vectors.T))[:-3:-1], rtol=1e-9
    )


def test_each_file_is_uploaded_and_logged_once(replay, awkward_tables, tmp_path):
    bucket = tmp_path / "bucket"
    log_df = replay(
        "local_files",
        lambda df, output: files.upload_new_files(
            df, str(bucket), output, inputs.CAMERA_PREFIX
        ),
    )
    assert_same_rows(log_df, run_sql(streams.UPLOAD_LOG_SQL, awkward_tables)[1])
    stored_sizes = [
        (key, len(content))
        for key, content in builders.read_files(bucket).items()
        if content is not None
    ]
    assert_same_rows(
        log_df.filter("status = 'uploaded'").select("object_key", "n_bytes"),
        stored_sizes,
    )


def test_running_file_stream_picks_up_backdated_and_undecodable_files(spark, tmp_path):
    input_dir = tmp_path / "tree"
    content = builders.encode_png(builders.random_image(1))
    root = builders.write_files(input_dir, {"a/1.png": content})
    output = Output(str(tmp_path / "out"), interval="100 milliseconds")
    job = files.classify_new_files(
        spark, root, builders.make_tiny_backbone(), output, base=root
    )
    try:
        job.query.processAllAvailable()
        builders.write_files(
            tmp_path / "late", {"2 [%].png": content, "bad.png": b"not an image"}
        )
        os.utime(tmp_path / "late/2 [%].png", (1, 1))
        (tmp_path / "late").rename(input_dir / "b")
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    first_row, backdated_row, bad_row = sorted(collect_rows(job.result()))
    assert backdated_row == ("b/2 [%].png", "b", *first_row[2:]) and bad_row == (
        "b/bad.png",
        "b",
        None,
        None,
    )


def test_restarted_file_stream_classifies_only_new_files(spark, tmp_path):
    output = Output(str(tmp_path / "out"))
    for key in ("a/1.png", "b/2.png"):
        root = builders.write_files(
            tmp_path / "tree", {key: builders.encode_png(builders.random_image(1))}
        )
        result_df = files.classify_new_files(
            spark, root, builders.make_tiny_backbone(), output, base=root
        ).finish()
    assert sorted(collect_rows(result_df.select("origin"))) == [
        ("a/1.png",),
        ("b/2.png",),
    ]


def test_mounted_directory_does_not_trigger_distributed_file_listing(spark, tmp_path):
    images = dict.fromkeys(
        (f"{n}/1.png" for n in range(40)), builders.encode_png(builders.random_image(1))
    )
    root = builders.write_files(tmp_path / "tree", images)
    output = Output(str(tmp_path / "out"))
    with started_jobs(spark) as jobs:
        result_df = files.classify_new_files(
            spark, root, builders.make_tiny_backbone(), output, base=root
        ).finish()
    descriptions = [
        stage.description().toString() for stage in get_stage_metrics(spark, jobs)
    ]
    assert descriptions and not any(
        "Listing leaf files" in description for description in descriptions
    )
    assert sorted(row.origin for row in result_df.collect()) == sorted(images)


def test_wide_rows_use_small_arrow_batches_when_fitting_and_streaming(spark, tmp_path):
    def get_batch_size_mb(values):
        return pa.array([[values.nbytes / 2**20]] * len(values))

    size_mb = batch_udf(get_batch_size_mb, "array<double>", rows=10_000)(
        F.rpad(F.col("id").cast("string"), 1 << 20, "x")
    )
    ids_df = spark.range(40, numPartitions=1)
    assert fit_pca(ids_df, 1, size_mb, size=1).mean[0] < 10
    ids_df.write.parquet(f"{tmp_path}/ids")
    stream_df = spark.readStream.schema(ids_df.schema).parquet(f"{tmp_path}/ids")
    sizes_df = (
        Output(f"{tmp_path}/out")
        .append(stream_df.select(size_mb[0].alias("size")))
        .finish()
    )
    assert sizes_df.filter("size < 10").count() == 40
