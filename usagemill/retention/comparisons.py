"""Compare retention across groupings other than the standard cohorts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from usagemill.functions.columns import all_not_null
from usagemill.functions.ratios import ratio
from usagemill.members import SEGMENT_COLUMNS, get_known_signups
from usagemill.retention.cohorts import (
    count_active,
    build_retention_cohorts,
    with_rates,
)
from usagemill.retention.windows import (
    DAY_30,
    WINDOWS,
    RetentionWindow,
    build_activity_masks,
    flag_windows,
)
from usagemill.subscriptions.timeline import with_effective_plan

CONTROL_VARIANT = "control"


def build_subscription_cohorts(
    members: DataFrame, daily_metrics: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Build the cohort table using the subscription plan in effect at signup (null if none)."""
    signups = members.select(
        "member_id", "acquisition_channel", "signup_date"
    ).distinct()
    signups_with_plan = with_effective_plan(signups, subscriptions, "signup_date")
    return build_retention_cohorts(signups_with_plan, daily_metrics)


def compute_variant_retention(
    assignments: DataFrame, daily_metrics: DataFrame, control: str = CONTROL_VARIANT
) -> DataFrame:
    """Compute post-assignment retention per experiment variant, with day 30 lift over `control`.

    Each member is counted once per experiment, using their earliest assignment. Ties are broken
    by variant name.
    """
    variant_key = ["experiment_id", "variant"]
    first_assignments = (
        assignments.filter(all_not_null("member_id", *variant_key, "assignment_date"))
        .groupBy("member_id", "experiment_id")
        .agg(F.min(struct("assignment_date", "variant")).alias("first"))
        .select("member_id", "experiment_id", "first.*")
    )
    flags = flag_windows(
        first_assignments,
        build_activity_masks(daily_metrics),
        variant_key,
        "assignment_date",
    )
    control_rate = F.max(when(col("variant") == control, col(DAY_30.rate)))
    lift = ratio(DAY_30.rate, control_rate.over(Window.partitionBy("experiment_id")))
    return with_rates(count_active(flags, variant_key)).withColumn("lift_d30", lift)


def compute_mature_retention(
    members: DataFrame,
    daily_metrics: DataFrame,
    as_of_date: date | None,
    segments: Sequence[str] = SEGMENT_COLUMNS,
    windows: Sequence[RetentionWindow] = WINDOWS,
) -> DataFrame:
    """Compute retention per segment and window for members whose window ended by `as_of_date`."""

    def aggregate_horizon(window: RetentionWindow) -> Column:
        has_ended = window.has_ended(as_of_date)
        return struct(
            lit(window.day).alias("horizon_day"),
            count_if(has_ended).alias("eligible"),
            (count("*") - count_if(has_ended)).alias("too_young"),
            count_if(has_ended & col(window.flag)).alias("active"),
        )

    signups = get_known_signups(members, segments)
    masks = build_activity_masks(daily_metrics)
    return (
        flag_windows(signups, masks, [*segments, "signup_date"], windows=windows)
        .groupBy(*segments)
        .agg(array(*map(aggregate_horizon, windows)).alias("horizons"))
        .select(*segments, inline("horizons"))
        .withColumn("retention", ratio("active", "eligible"))
    )
