"""Compute exact quantiles from value histograms.

Uses the nearest-rank definition: the smallest value whose cumulative frequency reaches the
requested percentage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, struct, when

from usagemill.functions.columns import coalesce_zero

# Buckets per factor of e, giving each bucket a relative width of about 0.4%.
_BUCKET_RESOLUTION = 256


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative and total counts that `quantile` needs, ignoring null values.

    `histogram` must contain `group_cols`, `value_col` and `count`.
    """
    group_window = Window.partitionBy(*group_cols)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("count")))
    return histogram.withColumns(
        {
            "count_up_to": non_null_count.over(group_window.orderBy(value_col)),
            "count_in_all": non_null_count.over(group_window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate `with_cumulative_counts` output into a quantile, or null if there are no values."""
    return F.min(when(_reaches_percentile(col("count_up_to"), percent), col(value_col)))


def compute_exact_quantile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percent: int,
    output_col: str,
) -> DataFrame:
    """Compute the exact quantile of a non-negative, high-cardinality column.

    A coarse log-scale histogram locates the bucket containing the quantile, so only that bucket's
    distinct values need sorting. Returns one row per group with at least one non-null value, with
    the quantile in `output_col`.
    """
    # Keep the bucket non-nullable. Otherwise Spark adds a null filter to one use of `value_counts`
    # and computes it twice.
    bucket = coalesce_zero(floor(log1p(value_col) * _BUCKET_RESOLUTION))
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(count(value_col).alias("count"))
        .filter(col("count") > 0)
        .select(
            struct(*group_cols).alias("group"),
            bucket.alias("bucket"),
            value_col,
            "count",
        )
    )
    bucket_counts = value_counts.groupBy("group", "bucket").agg(
        F.sum("count").alias("count")
    )
    target_buckets = (
        with_cumulative_counts(bucket_counts, ["group"], "bucket")
        .withColumn("count_below", col("count_up_to") - col("count"))
        .filter(
            _reaches_percentile(col("count_up_to"), percent)
            & ~_reaches_percentile(col("count_below"), percent)
        )
        .select("group", "bucket", "count_below", "count_in_all")
    )
    cumulative_in_bucket = F.sum("count").over(
        Window.partitionBy("group", "bucket").orderBy(value_col)
    )
    return (
        value_counts.join(target_buckets, ["group", "bucket"])
        .withColumn("count_up_to", col("count_below") + cumulative_in_bucket)
        .groupBy("group", "bucket")
        .agg(quantile(value_col, percent).alias(output_col))
        .select("group.*", output_col)
    )


def _reaches_percentile(cumulative_count: Column, percent: int) -> Column:
    return cumulative_count * 100 >= col("count_in_all") * percent
