"""Sum large NumPy arrays across tasks: gradients, model weights, scatter matrices, per-class totals.

Each task pre-aggregates its own partition, so a hot key costs one array per task. The partial sums are then merged by
tree aggregation, with at most ``FAN_IN`` sources per group in each shuffle.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.batches import Batches, map_batches
from pixelframe.runtime import with_task_count

FAN_IN = 128
TILE_BYTES = 1 << 20
BUFFER_BYTES = 128 << 20
COLLECT_BYTES = 32 << 20

_KEY_TYPES = {"int": pa.int32(), "string": pa.string()}


@dataclass(frozen=True)
class PartialSums:
    """Partial sums from ``n_sources`` tasks, stored as ``(source, key, total)`` rows with ``total`` as raw bytes."""

    rows: DataFrame
    n_sources: int
    dtype: type

    def totals(self) -> DataFrame:
        """Merge the partial sums into one ``(key, total)`` row per key. Scales to any number of keys."""
        sums = self._merge()
        while sums.n_sources > 1:
            sums = sums._merge()
        return sums.rows.select("key", "total")

    def collect(self, n_bytes: int) -> dict[Hashable, np.ndarray]:
        """Collect the totals by key to the driver. ``n_bytes`` must be an upper bound on their combined size."""
        sums = self
        while sums.n_sources > 1 and sums.n_sources * n_bytes > COLLECT_BYTES:
            sums = sums._merge()
        table = sums.rows.toArrow()
        totals = {}
        for key, partial_sum in zip(table["key"].to_pylist(), table["total"]):
            values = np.frombuffer(partial_sum.as_buffer(), self.dtype)
            totals[key] = totals[key] + values if key in totals else values
        return totals

    def _merge(self) -> "PartialSums":
        n_groups = max(math.ceil(self.n_sources / FAN_IN), 1)
        dtype = self.dtype

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total, batch = 0, None
            for batch in batches:
                total = sum(
                    (
                        np.frombuffer(partial_sum.as_buffer(), dtype)
                        for partial_sum in batch["total"]
                    ),
                    total,
                )
            yield _to_record_batch(batch["source"][0].as_py(), batch["key"][:1], total)

        grouped = self.rows.withColumn("source", F.col("source") % n_groups).groupBy(
            "source", "key"
        )
        return replace(
            self,
            rows=grouped.applyInArrow(merge_partial_sums, self.rows.schema),
            n_sources=n_groups,
        )


def sum_by_key(
    df: DataFrame,
    map_fn: Callable[[Batches], Iterable[tuple[Hashable, np.ndarray]]],
    key_type: str = "string",
    dtype: type = np.float64,
    n_tasks: int | None = None,
) -> PartialSums:
    """Sum by key the ``(key, array)`` pairs that ``map_fn`` produces from each task's batches.

    By default each partition of ``df`` is one task, so a retry recomputes only that partition. For passes over stored
    rows, set ``n_tasks`` to coalesce several partitions into each task; see ``runtime.choose_task_count``.
    """
    buffer_bytes = BUFFER_BYTES

    def flush(totals: dict[Hashable, np.ndarray]) -> Batches:
        while totals:
            key, total = totals.popitem()
            yield _to_record_batch(
                TaskContext.get().partitionId(),
                pa.array([key], _KEY_TYPES[key_type]),
                total,
            )

    def sum_partition(batches: Batches) -> Batches:
        totals = {}
        for key, values in map_fn(batches):
            if key in totals:
                totals[key] += values
                continue
            totals[key] = values.astype(dtype)
            if len(totals) * totals[key].nbytes > buffer_bytes:
                yield from flush(totals)
        yield from flush(totals)

    schema = f"source int, key {key_type}, total binary"
    if n_tasks:
        return PartialSums(
            map_batches(df.coalesce(n_tasks), sum_partition, schema), n_tasks, dtype
        )
    return PartialSums(*with_task_count(map_batches(df, sum_partition, schema)), dtype)


def sum_over_tasks(
    df: DataFrame,
    aggregate_fn: Callable[[Batches], np.ndarray | None],
    size: int,
    dtype: type = np.float64,
    n_tasks: int | None = None,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``aggregate_fn`` returns for each task, treating None as zeros.

    Vectors are split into tiles so that long ones can be merged in parallel.
    """
    item_bytes = np.dtype(dtype).itemsize
    tile_size = TILE_BYTES // item_bytes

    def iter_tiles(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        vector = aggregate_fn(batches)
        if vector is not None:
            yield from (
                (start, vector[start : start + tile_size])
                for start in range(0, size, tile_size)
            )

    result = np.zeros(size, dtype)
    for start, total in (
        sum_by_key(df, iter_tiles, "int", dtype, n_tasks)
        .collect(size * item_bytes)
        .items()
    ):
        result[start : start + tile_size] = total
    return result


def _to_record_batch(source: int, key: pa.Array, total: np.ndarray) -> pa.RecordBatch:
    offsets = pa.py_buffer(np.array([0, total.nbytes], np.int32))
    payload = pa.Array.from_buffers(
        pa.binary(), 1, [None, offsets, pa.py_buffer(total)]
    )
    return pa.record_batch(
        {"source": pa.array([source], pa.int32()), "key": key, "total": payload}
    )
