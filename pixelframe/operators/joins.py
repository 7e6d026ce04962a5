"""Join and deduplicate wide tables by key while shuffling as few rows as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.runtime import collect_if_small, materialize

# Caps the Bloom filter at 64 MiB, regardless of the number of keys.
FILTER_BITS = 1 << 29

_BITS_PER_BITMAP = 1 << 15


def semi_join_keys(wide_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Perform an exact left semi-join against a table of unique keys."""
    return join_with_prefilter(wide_df, keys_df.select(key), key, "left_semi")


def join_with_prefilter(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or semi-join, broadcasting ``narrow_df`` if small and Bloom-filtering ``wide_df`` first otherwise."""
    if (small_df := collect_if_small(narrow_df)) is not None:
        return wide_df.join(F.broadcast(small_df), key, how)
    narrow_df = materialize(narrow_df)
    return candidates(wide_df, narrow_df, key, FILTER_BITS).join(
        narrow_df.hint("merge"), key, how
    )


def deduplicate_by_key(
    wide_df: DataFrame, key: str, among: DataFrame | None = None
) -> DataFrame:
    """Deduplicate by ``key`` when duplicates are rare: find the duplicate keys, then shuffle only candidate rows.

    ``among`` is an optional cheaper source of the same keys, or of a superset. Rows with null keys are dropped.
    """
    wide_df = wide_df.filter(F.col(key).isNotNull())
    duplicate_keys_df = (
        (wide_df if among is None else among)
        .groupBy(key)
        .count()
        .filter("count > 1")
        .select(key)
    )
    if (small_df := collect_if_small(duplicate_keys_df)) is not None:
        candidates_df, unique_df = (
            wide_df.join(F.broadcast(small_df), key, how)
            for how in ("left_semi", "left_anti")
        )
    else:
        duplicate_keys_df = materialize(duplicate_keys_df)
        candidates_df, unique_df = (
            candidates(wide_df, duplicate_keys_df, key, FILTER_BITS, how)
            for how in ("left_semi", "left_anti")
        )
    return unique_df.union(candidates_df.dropDuplicates([key]))


def candidates(
    wide_df: DataFrame,
    keys_df: DataFrame,
    key: str,
    n_bits: int,
    how: str = "left_semi",
) -> DataFrame:
    """Return the rows of ``wide_df`` that may match ``keys_df``, using a single-hash Bloom filter of ``n_bits`` bits.

    ``how="left_anti"`` returns the remaining rows, which are guaranteed to have no match.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(n_bits))
    block = F.floor(bit_index / _BITS_PER_BITMAP)
    position = (bit_index % _BITS_PER_BITMAP).cast("int")
    # Repartition before aggregating; otherwise partial aggregation would emit a full-size filter from every task.
    bits_df = keys_df.select(
        block.alias("_block"), position.alias("_position")
    ).repartition("_block")
    bitmaps_df = bits_df.groupBy("_block").agg(
        F.bitmap_construct_agg("_position").alias("_bitmap")
    )
    byte = F.conv(
        F.hex(F.substring("_bitmap", F.shiftright(position, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_bit_set = (block == F.col("_block")) & (F.getbit(byte, position % 8) == 1)
    return wide_df.join(F.broadcast(bitmaps_df), is_bit_set, how)
