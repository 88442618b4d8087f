"""Skew-safe group aggregates and prefix sums that never require a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct


def with_group_aggregates(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's `aggregates` to its rows. `key_cols` must not contain nulls.

    Grouping on a struct forces a separate shuffle between the aggregation and the join. Adaptive
    query execution needs that shuffle to split a skewed key across tasks.
    """
    aggregated = df.groupBy(struct(*key_cols).alias("_key")).agg(*aggregates)
    return df.join(aggregated.select("_key.*", *aggregated.columns[1:]), list(key_cols))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    chunk: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the group's preceding rows in `order_cols` order.

    `chunk` must split each group into chunks of bounded size and be non-decreasing in that order.
    Each chunk is summed independently, then offset by the totals of the preceding chunks. Neither
    `group_cols` nor `chunk` may contain nulls.
    """
    df = df.withColumns({"_chunk": chunk, "_value": value.cast("long")})
    chunk_keys = [*group_cols, "_chunk"]

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_value").over(window) - col("_value")

    chunk_totals = df.groupBy(*chunk_keys).agg(F.sum("_value").alias("_value"))
    chunk_offsets = chunk_totals.select(
        *chunk_keys, sum_preceding(group_cols, ["_chunk"]).alias("_base")
    )
    return (
        df.join(chunk_offsets, chunk_keys)
        .withColumn(output_col, col("_base") + sum_preceding(chunk_keys, order_cols))
        .drop("_chunk", "_value", "_base")
    )


def hash_chunk(hash_col: str) -> Column:
    """Bucket a 64-bit hash into 4,096 equal-width chunks, preserving order."""
    return shiftright(hash_col, 52)


def index_chunk(index_col: str, n: int) -> Column:
    """Bucket an index below `n` into about sqrt(n) chunks of about sqrt(n) consecutive values."""
    return shiftright(index_col, n.bit_length() // 2)
