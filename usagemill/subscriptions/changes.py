"""Detect subscription starts, renewals, upgrades, downgrades and cancellations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from usagemill.functions.columns import all_not_null
from usagemill.functions.dates import month_start
from usagemill.sources.schemas import PLANS


def detect_plan_changes(
    subscriptions: DataFrame, plans: Sequence[str] = PLANS
) -> DataFrame:
    """Return one row per subscription change, with `change_date`, `kind`, `from_plan` and `to_plan`.

    `plans` lists the plans to include, from lowest to highest tier. Each period is compared with
    the member's previous period, even if there is a gap between them. The last period also
    produces a cancellation if it has an end date and `auto_renew` is false.
    """

    def get_plan_rank(plan: Column) -> Column:
        return array_position(lit(list(plans)), plan)

    def build_change(
        date_col: str, kind: Column, from_plan: Column, to_plan: Column
    ) -> Column:
        return struct(
            col(date_col).alias("change_date"),
            kind.alias("kind"),
            from_plan.alias("from_plan"),
            to_plan.alias("to_plan"),
        )

    plan = col("plan_type")
    previous_plan = col("previous_plan")
    end_date = col("end_date")
    is_valid = (
        all_not_null("member_id", "start_date")
        & plan.isin(*plans)
        & (end_date.isNull() | (end_date >= col("start_date")))
    )
    # Deduplicate periods with the same start date: prefer highest plan, latest end, then auto-renew.
    dedup_priority = struct(
        get_plan_rank(plan), end_date.isNull(), "end_date", "auto_renew", "plan_type"
    )
    member_window = Window.partitionBy("member_id").orderBy("start_date")
    start_kind = (
        when(previous_plan.isNull(), "start")
        .when(get_plan_rank(plan) > get_plan_rank(previous_plan), "upgrade")
        .when(get_plan_rank(plan) < get_plan_rank(previous_plan), "downgrade")
        .otherwise("renewal")
    )
    end_kind = when(
        col("is_last") & end_date.isNotNull() & ~col("auto_renew"), "cancel"
    )
    changes = array(
        build_change("start_date", start_kind, previous_plan, plan),
        build_change("end_date", end_kind, plan, lit(None).cast("string")),
    )
    return (
        subscriptions.filter(is_valid)
        .groupBy("member_id", "start_date")
        .agg(F.max(dedup_priority).alias("kept"))
        .select(
            "member_id",
            "start_date",
            "kept.plan_type",
            "kept.end_date",
            "kept.auto_renew",
        )
        .withColumn("previous_plan", lag(plan).over(member_window))
        .withColumn("is_last", lead("start_date").over(member_window).isNull())
        .select("member_id", inline(changes))
        .filter(all_not_null("kind"))
    )


def count_monthly_changes(changes: DataFrame) -> DataFrame:
    """Count the rows from `detect_plan_changes` by month, `kind`, `from_plan` and `to_plan`."""
    month = month_start("change_date").alias("month_start")
    grouped = changes.groupBy(month, "kind", "from_plan", "to_plan")
    return grouped.agg(count("*").alias("n_changes"))
