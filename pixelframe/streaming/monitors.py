"""Jobs that keep a model or a metric up to date."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.vectors import EMBEDDING_SIZE, is_valid_vector
from pixelframe.operators.metrics import is_correct, is_scored
from pixelframe.operators.pca import Moments, PrincipalAxes, compute_moments
from pixelframe.runtime import SPLITS_PER_TASK, cores, estimate_size_bytes
from pixelframe.sources.model_files import model_exists, read_arrays, write_arrays
from pixelframe.streaming.output import Output, StreamJob
from pixelframe.streaming.redelivery import deduplicate_stream


def refresh_axes(
    stored: DataFrame, output: Output, k: int = 2, size: int = EMBEDDING_SIZE
) -> StreamJob:
    """Add each ``(origin, features)`` batch to running moments, from which :func:`read_current_axes` gets exact axes.

    The moments and the last batch id are saved in the same file, so a replayed batch is not counted twice.
    """

    def update_moments(batch: DataFrame, batch_id: int) -> None:
        # Compute replayed batches too, because the deduplication state is committed only when the batch is evaluated.
        batch_moments = compute_moments(
            batch, size=size, n_tasks=_choose_moments_task_count(batch, size)
        )
        last_batch_id, moments = _read_moments(output, size)
        if batch_id > last_batch_id:
            write_arrays(
                {"batch_id": batch_id, "sums": (moments + batch_moments).sums},
                _moments_path(output),
            )

    vectors = deduplicate_stream(
        stored.filter(is_valid_vector("features", size)).select("origin", "features"),
        "origin",
    )
    query = output.each_batch(vectors, update_moments)
    return StreamJob(
        query, lambda: read_current_axes(output, k, size).summary(stored.sparkSession)
    )


def read_current_axes(
    output: Output, k: int = 2, size: int = EMBEDDING_SIZE
) -> PrincipalAxes:
    """Return the principal axes of all vectors that :func:`refresh_axes` has processed so far."""
    return _read_moments(output, size)[1].principal_axes(k)


def track_accuracy(scores: DataFrame, output: Output) -> StreamJob:
    """Maintain accuracy per run, phase and day as scores are logged; late scores count toward their score date."""
    keys = ["run_id", "phase", "score_date"]
    outcomes = scores.withColumns(
        {"score_date": F.to_date("scored_at"), "hit": F.when(is_scored(), is_correct())}
    )
    daily_accuracy = (
        deduplicate_stream(outcomes.select("score_id", *keys, "hit"), "score_id")
        .groupBy(*keys)
        .agg(
            F.count("hit").alias("n_examples"),
            F.count_if(F.col("hit").isNull()).alias("n_skipped"),
            F.avg(F.col("hit").cast("int")).alias("accuracy"),
        )
    )
    return output.upsert(daily_accuracy, keys)


def _choose_moments_task_count(batch: DataFrame, size: int) -> int:
    """Choose the number of tasks for computing a batch's moments, based on its estimated size.

    Each task shuffles a full set of moments regardless of its row count, so it only pays off for at least that many
    bytes of input. The size is estimated because counting the batch would deduplicate it twice. No task handles more
    than ``SPLITS_PER_TASK`` state partitions.
    """
    n_partitions = batch.rdd.getNumPartitions()
    n_tasks_by_size = estimate_size_bytes(batch) // Moments.empty(size).sums.nbytes
    return max(
        min(n_tasks_by_size, cores(batch.sparkSession), n_partitions),
        math.ceil(n_partitions / SPLITS_PER_TASK),
    )


def _moments_path(output: Output) -> str:
    return f"{output.folder}/moments.npz"


def _read_moments(output: Output, size: int) -> tuple[int, Moments]:
    if not model_exists(_moments_path(output)):
        return -1, Moments.empty(size)
    state = read_arrays(_moments_path(output))
    return state["batch_id"], Moments(size, state["sums"])
