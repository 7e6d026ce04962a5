"""Intermediate tables in shared storage, and pre-filtered joins that shuffle only the rows likely to match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.operators.joins import FILTER_BITS, candidates
from pixelframe.runtime import cores, default_conf, scratch_folder, get_max_tasks
from pixelframe.sources.tables import PLAIN_FILE_OPTIONS, literal_reader

_BITS_PER_KEY = 32
_FILE_BYTES = 8 << 20
_AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

# Spark's static size estimates ignore exploded arrays, so leave all but the smallest broadcasts to AQE's runtime sizes.
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_WRITE_CONFS = {
    _BROADCAST_THRESHOLD_CONF: "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(df: DataFrame, purpose: str, numbered: str | None = None) -> DataFrame:
    """Checkpoint ``df`` to shared storage as Parquet and read it back, to avoid recomputation after executor loss.

    Upstream shuffle files are released immediately. Joins between stored tables have a plain shuffle on both sides,
    which AQE's skew join handling needs in order to split a hot key across tasks. If set, ``numbered`` is the name
    of a unique row id column to add.
    """
    spark = df.sparkSession
    df = _compact_small_output(df)
    if numbered:
        df = df.withColumn(numbered, F.monotonically_increasing_id())
    folder = scratch_folder(spark, purpose)
    with default_conf(
        spark,
        {
            **_WRITE_CONFS,
            _AQE_BROADCAST_THRESHOLD_CONF: spark.conf.get(_BROADCAST_THRESHOLD_CONF),
        },
    ):
        df.write.options(**PLAIN_FILE_OPTIONS).parquet(folder)
    return literal_reader(spark).schema(df.schema).parquet(folder)


def _compact_small_output(df: DataFrame) -> DataFrame:
    """Repartition a small result to avoid writing one tiny file per shuffle partition when AQE coalescing is off.

    Unlike ``coalesce``, this preserves upstream parallelism.
    """
    spark = df.sparkSession
    if all(
        spark.conf.get(conf_key).lower() == "true" for conf_key in _AQE_COALESCE_CONFS
    ):
        return df
    plan_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(str(plan_leaves.apply(index).stats().sizeInBytes()))
        for index in range(plan_leaves.size())
    )
    n_files = max(cores(spark), n_bytes // _FILE_BYTES)
    return df.repartition(n_files) if n_files < get_max_tasks(spark) else df


def split_by_keys(
    rows: DataFrame, stored_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose key may be in ``stored_df`` and those whose key is not.

    The broadcast filter is capped at ``FILTER_BITS``. Reaching the cap only adds false positives to the first result.
    """
    n_bits = min(_BITS_PER_KEY * (stored_df.count() + 1), FILTER_BITS)
    return candidates(rows, stored_df, key, n_bits), candidates(
        rows, stored_df, key, n_bits, "left_anti"
    )


def join_sparse(rows: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Pre-filter ``rows`` by join key, then inner join with ``stored_df``. Use when few rows have a match."""
    candidate_df, _ = split_by_keys(rows, stored_df, key)
    return candidate_df.join(stored_df, key)
