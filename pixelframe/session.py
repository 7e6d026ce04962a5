"""SparkSession setup tuned for image processing. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These must be set before the JVM starts.
_LAUNCH_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Keep batches and partitions small: a row can hold 1 MB of pixels, and 1 MB of Parquet can take seconds to process.
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def start_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    SQL settings from ``settings``, ``spark-submit`` or the cluster take precedence over the defaults.
    """
    builder = SparkSession.builder.appName("pixelframe").config(
        map={**_LAUNCH_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
