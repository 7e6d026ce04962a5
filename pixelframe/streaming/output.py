"""Streaming sinks that recover from a restart without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixelframe.runtime import cores, default_conf, forced_settings, small_batches
from pixelframe.sources.keyed_table import KeyedTable
from pixelframe.sources.tables import literal_reader

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State never expires, so it must be stored on disk rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query (None if it could not start yet) and a ``result()`` callable that reads its output."""

    query: StreamingQuery | None
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        if self.query is not None:
            self.query.awaitTermination()
        return self.result()


@dataclass(frozen=True)
class Output:
    """A folder that holds one job's output table and checkpoint. Restarting with the same folder resumes the job.

    With a trigger ``interval`` such as '1 minute' the job keeps running; without one it stops once it has caught up.
    ``state_partitions`` is fixed on the first run, so choose it for the expected state size. It defaults to the
    session's shuffle partition count if set, and otherwise to its core count.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    @property
    def table(self) -> str:
        return f"{self.folder}/table"

    def append(self, df: DataFrame, *partition_by: str) -> StreamJob:
        """Append to a Parquet table."""
        spark = df.sparkSession
        writer = df.writeStream.format("parquet").option("path", self.table)
        query = self._start(
            spark, writer.partitionBy(*partition_by) if partition_by else writer
        )
        return StreamJob(
            query, lambda: literal_reader(spark).schema(df.schema).parquet(self.table)
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], deleted: Column | None = None
    ) -> StreamJob:
        """Upsert each batch's updated groups into a keyed table. Replaying a batch is idempotent."""
        table = KeyedTable(df.sparkSession, self.table, df.schema, keys)
        writer = df.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: table.merge(batch, deleted)
        )
        return StreamJob(self._start(df.sparkSession, writer), table.read)

    def each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler(batch, batch_id)``, which must be idempotent because a restart may replay the last batch."""
        return self._start(df.sparkSession, df.writeStream.foreachBatch(handler))

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query keeps the settings it starts with. Adaptive query execution cannot coalesce excess state partitions.
        n_partitions = (
            self.state_partitions
            or spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or max(cores(spark), 8)
        )
        with (
            default_conf(spark, _STATE_STORE_CONF),
            forced_settings(spark, {_SHUFFLE_PARTITIONS_KEY: n_partitions}),
            small_batches(spark),
        ):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )
