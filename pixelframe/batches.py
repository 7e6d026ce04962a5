"""The border between Spark and NumPy: Arrow UDFs with bounded batches, and copy-free views of their columns."""

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from pixelframe.runtime import ship_package

Batches = Iterator[pa.RecordBatch]
ColumnFunction = Callable[[Column | str], Column]

MAX_REQUESTS_PER_TASK = 8

_QUICK_CALL_SECONDS = 0.001
_PATIENCE_SECONDS = 0.1
_RECORD_BATCH_BYTES = 1 << 20


def slices(arrays: Iterable, rows: int) -> Iterator:
    """Cut Arrow arrays or record batches into pieces of at most ``rows`` rows."""
    for array in arrays:
        for start in range(0, len(array), rows):
            yield array.slice(start, rows)


def batch_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: DataType | str, rows: int
) -> ColumnFunction:
    """A column function that calls ``compute`` on at most ``rows`` values at a time.

    Spark bounds the batches that go into Python but not those that come out, and a thumbnail grows two-hundredfold
    when it becomes a model's input. Spark also runs nested one-argument UDFs as a single chain of generators, so in
    ``f(g(column))`` the intermediate values never travel to the JVM.
    """
    ship_package(SparkSession.active())

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(compute, slices(arrays, rows))

    apply.__name__ = getattr(compute, "__name__", "compute")
    return F.arrow_udf(apply, result_type)


def value_udf(
    function: Callable,
    result_type: DataType | str,
    unpack: Callable[[pa.Array], Iterable],
    rows: int,
) -> ColumnFunction:
    """A batched column function made from a function of one unpacked value. Null maps to null."""
    result_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(result_type)

    def compute(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else function(value) for value in unpack(values)],
            arrow_type,
        )

    compute.__name__ = getattr(function, "__name__", "compute")
    return batch_udf(compute, result_type, rows)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` for functions that use this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_records(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, on tuples; for file operations, which take one row at a time by nature."""
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Batches) -> Batches:
        records = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        chunk, n_bytes = [], 0
        for row in function(records):
            chunk.append(row)
            n_bytes += sum(
                len(value) if isinstance(value, (bytes, str)) else 8 for value in row
            )
            if n_bytes >= _RECORD_BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))
                chunk, n_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return map_batches(df, apply, result_type)


def overlapped(
    function: Callable, items: Iterable, n_threads: int = MAX_REQUESTS_PER_TASK
) -> Iterator:
    """``map`` for calls that wait on a store. Results keep their order, and few items are taken ahead of them.

    Threads start once the calls prove slow. On a local disk, handing the interpreter around costs more than the calls.
    """
    items, patience = iter(items), _PATIENCE_SECONDS
    for item in items:
        started = time.perf_counter()
        result = function(item)
        patience = min(
            patience + _QUICK_CALL_SECONDS - (time.perf_counter() - started),
            _PATIENCE_SECONDS,
        )
        yield result
        if patience < 0:
            break
    with ThreadPoolExecutor(n_threads) as pool:
        running = deque()
        for item in items:
            running.append(pool.submit(function, item))
            if len(running) >= 2 * n_threads:
                yield running.popleft().result()
        while running:
            yield running.popleft().result()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """A DataFrame of a few rows. Built from Arrow it is a local relation, which needs no Python tasks."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, to_arrow_type(schema))), schema
    )


def to_vectors(lists: pa.Array) -> list[np.ndarray | None]:
    """One NumPy view per row of a numeric array column."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lists.value_lengths().fill_null(0))
    spans = zip(pairwise([0, *ends.tolist()]), lists.is_valid().to_pylist())
    return [values[start:end] if is_valid else None for (start, end), is_valid in spans]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """The non-null rows of a column of equally long vectors, held as arrays or as packed float32 bytes."""
    vectors = vectors.drop_null()
    offset_type = np.int64 if pa.types.is_large_binary(vectors.type) else np.int32
    offsets = np.frombuffer(
        vectors.buffers()[1], offset_type, vectors.offset + len(vectors) + 1
    )[vectors.offset :]
    lengths = np.diff(offsets)
    if lengths.min() != lengths.max():
        raise ValueError("Vectors in one column must be equally long")
    if pa.types.is_list(vectors.type):
        values = vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        values = np.frombuffer(
            vectors.buffers()[2][offsets[0] : offsets[-1]], np.float32
        )
    return values.reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray, present: np.ndarray) -> pa.Array:
    """An array column with the rows of ``matrix`` where ``present`` is true, and null elsewhere."""
    offsets = np.concatenate([[0], np.cumsum(present) * matrix.shape[1]])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matrix.ravel(), mask=pa.array(~present)
    )


def matrix_udf(
    function: Callable[[np.ndarray], np.ndarray], element_type: str, rows: int = 1024
) -> ColumnFunction:
    """A vector-to-vector column function made from a matrix-to-matrix one. Null maps to null."""
    dtype = {"float": np.float32, "double": np.float64}[element_type]

    def compute(vectors: pa.Array) -> pa.Array:
        present = vectors.is_valid().to_numpy(zero_copy_only=False)
        result = function(to_matrix(vectors)) if present.any() else np.empty((0, 0))
        return from_matrix(result.astype(dtype, copy=False), present)

    compute.__name__ = getattr(function, "__name__", "compute")
    return batch_udf(compute, f"array<{element_type}>", rows)


def pack_vectors(vectors: Column | str) -> Column:
    """Vectors as float32 bytes. Arrays cross into Python element by element, bytes in one copy."""

    def pack(vector: np.ndarray) -> bytes:
        return vector.astype(np.float32, copy=False).tobytes()

    return value_udf(pack, "binary", to_vectors, rows=1024)(vectors)
