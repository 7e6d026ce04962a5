"""Spark runtime utilities: shared scratch space, parallelism, size-checked broadcasts and code distribution."""

from __future__ import annotations

import math
import pickle
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import (
    Broadcast,
    SparkContext,
    SparkFiles,
    cloudpickle,
    inheritable_thread_target,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20
MAX_MODEL_BYTES = 512 << 20
SPLITS_PER_TASK = 8

_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.batchSize": 256}
_MAX_EXPECTED_CORES = 16_384
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="pixelframe-")).as_uri()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that executor loss does not trigger recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run(df: DataFrame) -> None:
    """Evaluate ``df`` for its side effects and discard the output."""
    df.write.format("noop").mode("append").save()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache ``df`` for an iterative algorithm, using a batch size small enough for wide rows."""
    with default_conf(df.sparkSession, _CACHE_CONF):
        df.persist()
        try:
            yield df
        finally:
            df.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, n_at_once: int
) -> list:
    """Run ``job`` on each item in a thread pool, submitting jobs and returning results in input order.

    Intended for jobs that leave cores idle. Shared session state is initialized first to avoid race conditions.
    """
    ship_package(spark)
    get_shared_folder(spark)
    with default_conf(spark, _CACHE_CONF), ThreadPoolExecutor(n_at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def check_model_size(n_bytes: int, description: str) -> None:
    """Raise ValueError if a model is too large for every task to hold a copy."""
    if n_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"{description} takes {n_bytes:,} bytes, but every task must hold it in {MAX_MODEL_BYTES:,}"
        )


class _PickledValue:
    """A cloudpickle wrapper that deserializes to the original value.

    Spark's own broadcast serialization does not support classes defined in a script.
    """

    def __init__(self, value: object):
        self.content = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a model to the executors after checking its serialized size."""
    pickled = _PickledValue(model)
    check_model_size(len(pickled.content), "The model")
    return SparkSession.active().sparkContext.broadcast(pickled)


@contextmanager
def broadcast_for_pass(model: object) -> Iterator[Broadcast]:
    """Broadcast a model for one iteration and destroy the broadcast variable on exit."""
    model_broadcast = broadcast_model(model)
    try:
        yield model_broadcast
    finally:
        model_broadcast.destroy()


@contextmanager
def forced_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override the session config with ``settings`` and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Temporarily apply ``settings`` as defaults, skipping keys that are already set in the session."""
    return forced_settings(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def cores(spark: SparkSession) -> int:
    """Return the number of task slots, including those of executors that dynamic allocation has yet to start."""
    max_dynamic_cores = 0
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        max_executors = int(spark.conf.get("spark.dynamicAllocation.maxExecutors", "0"))
        max_dynamic_cores = max_executors * int(
            spark.conf.get("spark.executor.cores", "1")
        )
    return max(
        spark.sparkContext.defaultParallelism,
        min(max_dynamic_cores, _MAX_EXPECTED_CORES),
    )


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum useful task count for a stage with high per-task overhead."""
    return max(cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def choose_task_count(materialized_df: DataFrame, min_rows: int = 1024) -> int:
    """Choose the task count for a table scan, assuming task startup costs as much as processing ``min_rows`` rows.

    Each task gets at most ``SPLITS_PER_TASK`` splits, so task size stays bounded as the table grows.
    """
    spark = materialized_df.sparkSession
    n_partitions = materialized_df.rdd.getNumPartitions()
    target_tasks = (
        get_max_tasks(spark)
        if n_partitions > cores(spark)
        else materialized_df.count() // min_rows
    )
    return max(
        min(n_partitions, target_tasks), math.ceil(n_partitions / SPLITS_PER_TASK), 1
    )


def with_task_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` with its physical plan fixed, along with its partition count.

    This executes any upstream shuffles, whose output is then reused.
    """
    spark, jvm_rdd = df.sparkSession, df._jdf.rdd()
    return (
        DataFrame(
            spark._jsparkSession.createDataFrame(jvm_rdd, df._jdf.schema()), spark
        ),
        jvm_rdd.getNumPartitions(),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Sources of unknown size get a very large estimate."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small_scan(scan_df: DataFrame) -> bool:
    """Return whether a scan has at most one split per core. If so, all its rows may be in a single row group."""
    return scan_df.rdd.getNumPartitions() <= cores(scan_df.sparkSession)


def spread(scan_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Larger scans are not shuffled."""
    return (
        scan_df.repartition(cores(scan_df.sparkSession), *partition_cols)
        if is_small_scan(scan_df)
        else scan_df
    )


def full_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit AQE coalescing of small shuffle partitions, for rows that are small but costly to process."""
    return default_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    )


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to 8 MB. A task may run several Python workers, each holding several batches."""
    return default_conf(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20})


def collect_if_small(keys_df: DataFrame) -> DataFrame | None:
    """Collect ``keys_df`` into a local DataFrame, or return None if it exceeds the broadcast row or byte limit."""
    arrow_table = keys_df.limit(BROADCAST_ROWS + 1).toArrow()
    is_small = (
        len(arrow_table) <= BROADCAST_ROWS and arrow_table.nbytes <= BROADCAST_BYTES
    )
    return (
        keys_df.sparkSession.createDataFrame(arrow_table, keys_df.schema)
        if is_small
        else None
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Measure a DataFrame of join keys and hint a broadcast join if it fits, or a sort-merge join otherwise.

    AQE would make the same choice, but only after shuffling the other side of the join, which holds the pixel data.
    """
    local_df = collect_if_small(keys_df)
    return keys_df.hint("merge") if local_df is None else F.broadcast(local_df)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per Spark application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        # Store the archive under the SparkFiles root so that Spark can still serve it to executors that join later.
        archive_path = Path(
            SparkFiles.getRootDirectory(),
            "archives",
            f"{package_dir.name}-{uuid.uuid4().hex}.zip",
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        sc.addPyFile(archive_path.as_uri())
    _contexts_with_package.add(sc)
