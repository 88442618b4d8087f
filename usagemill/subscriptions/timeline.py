"""Resolve each member's effective plan on a given date.

A subscription covers its start date through its end date inclusive, or is open-ended. When periods
overlap, the latest start date takes precedence, with ties broken by plan name (ascending, nulls
last). An older period therefore resumes when a newer one nested inside it ends.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnull,
    lag,
    lead,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from usagemill.functions.columns import all_not_null
from usagemill.functions.dates import date_literal
from usagemill.operators.as_of import with_value_as_of


def build_plan_timeline(subscriptions: DataFrame) -> DataFrame:
    """Merge each member's consecutive days on one plan into intervals. `valid_to` is null if open."""
    member_window = Window.partitionBy("member_id").orderBy("day")
    effective_plan = col("winner")
    return (
        _resolve_plans_at_boundaries(subscriptions)
        .withColumn(
            "is_change",
            ~effective_plan.eqNullSafe(lag(effective_plan).over(member_window)),
        )
        .filter("is_change")
        .withColumn("valid_to", lead("day").over(member_window) - 1)
        .filter(effective_plan.isNotNull())
        .select(
            "member_id", col("day").alias("valid_from"), "valid_to", "winner.plan_type"
        )
    )


def with_effective_plan(
    df: DataFrame,
    subscriptions: DataFrame,
    date_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add each member's `plan_type` as of `date_col`, or null if they had no plan on that date."""
    periods = build_plan_timeline(subscriptions)
    return with_value_as_of(df, periods, "member_id", date_col, "plan_type", partitions)


def _resolve_plans_at_boundaries(subscriptions: DataFrame) -> DataFrame:
    """Return the effective plan (`winner`) on each boundary `day`, or null if no period covers it.

    The boundaries are each period's start date and the day after its end date. Only the longest
    period per start date and plan can take effect, so the size of a member's period array is
    bounded by their distinct start dates and plans, regardless of how many rows they have.
    """
    open_end_sentinel = date_literal(date.max) + 1
    end_date = coalesce("end_date", open_end_sentinel)
    precedence = struct(
        -unix_date("start_date"),
        isnull("plan_type"),
        "plan_type",
        "start_date",
        "end_date",
    )
    exclusive_end_dates = transform("periods", lambda period: period["end_date"] + 1)
    boundary_dates = array_union("periods.start_date", exclusive_end_dates)

    def covers_day(period: Column) -> Column:
        return col("day").between(period["start_date"], period["end_date"])

    period = col("period")
    return (
        subscriptions.filter(
            all_not_null("member_id", "start_date") & (col("start_date") <= end_date)
        )
        .groupBy("member_id", "start_date", "plan_type")
        .agg(F.max(end_date).alias("end_date"))
        .groupBy("member_id")
        .agg(sort_array(collect_list(precedence)).alias("periods"))
        .withColumn("day", explode(boundary_dates))
        .filter(col("day") <= open_end_sentinel)
        .withColumn("period", get(F.filter("periods", covers_day), 0))
        .withColumn("winner", when(period.isNotNull(), struct("period.plan_type")))
        .select("member_id", "day", "winner")
    )
