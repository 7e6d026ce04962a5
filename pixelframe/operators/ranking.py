"""Global row numbers, ranks and top-n queries that never move an unbounded table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.functions.vectors import constant_array
from pixelframe.runtime import broadcast_if_small, materialize

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_POSITION_BITS = 33


def with_row_index(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a global 0-based row index in the given order, using a range-partitioned sort and per-partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    position = F.col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    return sorted_df.withColumn(
        output_col,
        F.get(constant_array(list(offsets), "bigint"), partition_id) + position,
    )


def with_descending_rank(df: DataFrame, output_col: str, score_col: str) -> DataFrame:
    """Rank rows with a non-null ``score_col`` in descending order, starting at 1. Ties share a rank, as in SQL RANK."""
    # Salt the sort key with a row hash so that a large group of ties can be split across tasks.
    indexed_df = with_row_index(
        df, output_col, F.desc(score_col), F.xxhash64(*df.columns)
    )
    ranks_df = materialize(
        indexed_df.groupBy(score_col).agg(
            (F.min(output_col) + 1).cast("int").alias(output_col)
        )
    )
    return (
        indexed_df.drop(output_col)
        .join(broadcast_if_small(ranks_df), score_col)
        .select(*df.columns, output_col)
    )


def first_n(df: DataFrame, n: int, key: str) -> DataFrame:
    """Return the ``n`` rows with the smallest keys, numbered from 1 in ``row_no``. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(key)
        .limit(n)
        .withColumn("row_no", F.row_number().over(Window.orderBy(key)))
    )


def first_n_distinct(df: DataFrame, n: int, key: str) -> DataFrame:
    """Apply :func:`first_n` to the distinct rows, without shuffling the whole table to deduplicate it.

    The minimum keys of ``n`` hash buckets are distinct, so the largest of them is an upper bound on the result's keys.
    """
    bucket_min_df = df.groupBy(F.pmod(F.xxhash64(key), F.lit(8 * n))).agg(
        F.min(key).alias(key)
    )
    min_key_rows = bucket_min_df.orderBy(key).limit(n).collect()
    if len(min_key_rows) == n:
        df = df.filter(F.col(key) <= min_key_rows[-1][key])
    return first_n(df.distinct(), n, key)


def top_n_per_group(
    df: DataFrame, n: int, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1 in ``rank_no``. Spark also applies the limit map-side."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)
