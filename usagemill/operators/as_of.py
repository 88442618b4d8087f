"""As-of join that finds the period covering a date without joining every date to every period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, last, struct, when


def with_value_as_of(
    df: DataFrame,
    periods: DataFrame,
    join_key: str,
    date_col: str,
    value_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `value_col` from the period covering each row's `date_col`, or null if there is none.

    `periods` has `join_key`, `valid_from`, `valid_to` (inclusive, null if open-ended) and
    `value_col`. Periods for the same key must not overlap. The inputs are unioned and sorted per
    key, and each row takes the latest preceding period, so `df` should already be reduced to
    distinct dates. The result is partitioned by `join_key` into `num_partitions` partitions, or as
    many as Spark chooses if omitted.
    """
    period_starts = periods.select(
        join_key,
        col("valid_from").alias(date_col),
        struct("valid_to", value_col).alias("_period"),
    )
    is_lookup = col("_period").isNull()
    running_window = (
        Window.partitionBy(join_key)
        .orderBy(asc_nulls_first(date_col), is_lookup)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    valid_to = col("_latest.valid_to")
    is_within_period = valid_to.isNull() | (col(date_col) <= valid_to)
    combined_df = df.unionByName(period_starts, allowMissingColumns=True)
    if num_partitions:
        combined_df = combined_df.repartition(num_partitions, join_key)
    return (
        combined_df.withColumn(
            "_latest", last("_period", ignorenulls=True).over(running_window)
        )
        .filter(is_lookup)
        .select(
            *df.columns,
            when(is_within_period, col("_latest")[value_col]).alias(value_col)
        )
    )
