"""Audit the raw tables for referential integrity and ingestion lag."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from usagemill.functions.columns import all_not_null, coalesce_zero
from usagemill.functions.dates import week_start
from usagemill.members import get_earliest_signups
from usagemill.operators.quantiles import quantile, with_cumulative_counts
from usagemill.quality.checks import union_with_labels
from usagemill.sources.schemas import RawTable


def audit_member_references(
    members: DataFrame, tables: Mapping[RawTable, DataFrame]
) -> DataFrame:
    """Count rows and distinct members per `source` and referential integrity `status`.

    Each row gets the first matching status: `no_member`, `unknown_member`, `undated` (null row
    date or signup date), `before_signup` or `ok`.
    """
    signups = get_earliest_signups(members).withColumn("is_listed", lit(True))
    status = (
        when(col("member_id").isNull(), "no_member")
        .when(col("is_listed").isNull(), "unknown_member")
        .when(~all_not_null("day", "signup_date"), "undated")
        .when(col("day") < col("signup_date"), "before_signup")
        .otherwise("ok")
    )

    def count_by_status(table: RawTable, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("member_id", col(table.own_date).cast("date").alias("day"))
            .count()
            .join(signups, "member_id", "left")
            .groupBy(status.alias("status"))
            .agg(
                F.sum("count").alias("n_rows"),
                count_distinct("member_id").alias("n_members"),
            )
        )

    return union_with_labels(
        "source",
        {table.name: count_by_status(table, df) for table, df in tables.items()},
    )


def audit_arrival_delay(tables: Mapping[RawTable, DataFrame]) -> DataFrame:
    """Summarise the lag in days from record date to load date, per `source` and load week."""
    dates_by_source = {
        table.name: df.select(
            "loaded_at", col(table.own_date).cast("date").alias("day")
        )
        for table, df in tables.items()
    }
    group_cols = ["source", "load_week"]
    lag = col("lag")
    histogram = (
        union_with_labels("source", dates_by_source)
        .withColumn("load_week", week_start("loaded_at"))
        .groupBy(
            *group_cols, datediff(col("loaded_at").cast("date"), "day").alias("lag")
        )
        .agg(
            count("*").alias("count"),
            count_if(col("day") < col("load_week")).alias("n_earlier_week"),
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("count"))))

    return (
        with_cumulative_counts(histogram, group_cols, "lag")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(lag.isNull()).alias("n_undated"),
            count_rows_where(lag < 0).alias("n_future"),
            F.sum("n_earlier_week").alias("n_earlier_week"),
            quantile("lag", 95).alias("p95_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
