"""Process texts with NumPy in bounded-size chunks, and split a chunk into code points or words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.batches import Batches
from pixelframe.llm import ragged
from pixelframe.runtime import ship_package

CHUNK_BYTES = 1 << 20
# A text's index within its chunk and a value of this many bits pack into one 64-bit sort key.
VALUE_BITS = 54
CHUNK_ROWS = 1 << (64 - VALUE_BITS)

# Lookup tables of word bytes: everything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_N_CODE_POINTS = 0x110000
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def readable(text: Column | str) -> Column:
    """Sanitise text for the operators: replace null with an empty string and ensure valid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def digest(text: Column | str) -> Column:
    """Return a 16-byte content hash to use as a join key. Unlike ids, it is never null or shared by different texts."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def chunks(batches: Batches) -> Batches:
    """Split batches into chunks of at most ``CHUNK_ROWS`` rows and, excluding the last row, ``CHUNK_BYTES`` bytes."""
    for batch in batches:
        row_sizes = np.full(len(batch), CHUNK_BYTES // CHUNK_ROWS)
        for column in batch.columns:
            if not pa.types.is_primitive(column.type):
                lengths = (
                    column.value_lengths()
                    if pa.types.is_list(column.type)
                    else pc.binary_length(column)
                )
                row_sizes = np.maximum(row_sizes, lengths.fill_null(0).to_numpy())
        for start, end in pairwise(
            ragged.find_run_offsets(
                ragged.lengths_to_offsets(row_sizes)[:-1] // CHUNK_BYTES
            )
        ):
            yield batch.slice(start, end - start)


def map_chunks(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, passing one chunk of Arrow arrays at a time."""
    _prepare_session(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(*chunk.columns)
            for chunk in chunks(map(pa.RecordBatch.from_struct_array, batches))
        )

    apply.__name__ = getattr(func, "__name__", "compute")
    arguments = F.struct(
        *(column.alias(f"argument{index}") for index, column in enumerate(columns))
    )
    return F.arrow_udf(apply, result_type)(arguments)


def map_texts(
    func: Callable[..., pa.Array], result_type: str, *texts: Column | str
) -> Column:
    return map_chunks(func, result_type, *map(readable, texts))


def flat_map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` and return all resulting rows."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, chunks(batches)), schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and reduce the Arrow batch size, unless the user has configured it.

    The default batch size is 64 MB, and the JVM and each Python worker retain off-heap memory for several batches.
    """
    ship_package(spark)
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF,
        spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) or 4 * CHUNK_BYTES,
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as a flat array, along with each text's offsets."""
    data, _ = ragged.from_binary(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def character_starts(utf8: np.ndarray) -> np.ndarray:
    return np.flatnonzero((utf8 & 0xC0) != 0x80)


def build_character_table(func: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Build a lookup table by applying an Arrow string function to every Unicode code point."""
    all_characters = (
        np.arange(_N_CODE_POINTS, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_characters.encode(), np.uint8)
    characters = ragged.to_binary(
        data, np.append(character_starts(data), len(data))
    ).view(pa.string())
    return func(characters).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a chunk. The words of text ``i`` are ``strings[offsets[i] : offsets[i + 1]]``.

    ``starts`` and ``ends`` are each word's byte offsets within the whole chunk.
    """

    strings: pa.BinaryArray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC) -> "Words":
        data, text_offsets = ragged.from_binary(texts)
        in_word = word_bytes.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        lowercase_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
        strings = ragged.to_binary(
            lowercase_bytes, ragged.lengths_to_offsets(ends - starts)
        )
        return cls(strings, np.searchsorted(starts, text_offsets), starts, ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)
