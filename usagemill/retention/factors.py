"""Analyze factors that correlate with retention or explain changes in it.

Only members whose `window` has ended by `as_of_date` are included. Windows are measured from each
member's earliest signup.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from usagemill.adoption.weekly import build_usage_day_masks
from usagemill.functions.columns import is_true
from usagemill.functions.dates import month_start
from usagemill.functions.day_bits import any_day_between, extract_day_mask
from usagemill.functions.ratios import ratio
from usagemill.members import FIRST_WEEK_DAYS, SEGMENT_COLUMNS, get_known_signups
from usagemill.retention.cohorts import count_active
from usagemill.retention.windows import (
    DAY_30,
    RetentionWindow,
    build_activity_masks,
    flag_windows,
)
from usagemill.storage.workspace import materialize


def compute_early_use_lift(
    members: DataFrame,
    events: DataFrame,
    daily_metrics: DataFrame,
    as_of_date: date | None,
    window: RetentionWindow = DAY_30,
) -> DataFrame:
    """Compute the retention lift of each feature's first-week users over all other members."""
    mature_signups = get_known_signups(members).filter(window.has_ended(as_of_date))
    outcomes = materialize(
        flag_windows(
            mature_signups,
            build_activity_masks(daily_metrics),
            ["signup_date"],
            windows=[window],
        ),
        "outcomes",
    )
    n_members, n_retained = outcomes.agg(count("*"), count_if(window.flag)).first()

    first_week_bounds = col("signup_date"), col("signup_date") + (FIRST_WEEK_DAYS - 1)
    return (
        outcomes.join(build_usage_day_masks(events), "member_id")
        .filter(any_day_between("block", "days", *first_week_bounds))
        .select("member_id", "feature", window.flag)
        .distinct()
        .groupBy("feature")
        .agg(count("*").alias("users"), count_if(window.flag).alias("users_retained"))
        .withColumn("non_users", n_members - col("users"))
        .withColumn("non_users_retained", n_retained - col("users_retained"))
        .withColumn("retention_users", ratio("users_retained", "users"))
        .withColumn("retention_non_users", ratio("non_users_retained", "non_users"))
        .withColumn("lift", ratio("retention_users", "retention_non_users"))
    )


def evaluate_habit_thresholds(
    members: DataFrame,
    daily_metrics: DataFrame,
    as_of_date: date | None,
    window: RetentionWindow = DAY_30,
) -> DataFrame:
    """Compute retention for members with at least `min_days` active days in their first week.

    `separation` is the share of retained members who meet the threshold minus the share of churned
    members who do (Youden's J). The threshold that maximizes it is the best onboarding target.
    """
    signup_date = col("signup_date")
    is_retained = col("is_retained")
    early_days = bit_count(
        bit_or(extract_day_mask("block", "days", signup_date, FIRST_WEEK_DAYS))
    )

    def conditional_rate(outcome: Column, condition: Column) -> Column:
        return ratio(count_if(outcome & condition), count_if(condition))

    def evaluate_threshold(min_days: int) -> Column:
        meets_threshold = is_true(col("early_days") >= min_days)
        return struct(
            lit(min_days).alias("min_days"),
            count_if(meets_threshold).alias("members"),
            conditional_rate(is_retained, meets_threshold).alias("retention"),
            conditional_rate(is_retained, ~meets_threshold).alias("retention_others"),
            (
                conditional_rate(meets_threshold, is_retained)
                - conditional_rate(meets_threshold, ~is_retained)
            ).alias("separation"),
        )

    return (
        get_known_signups(members)
        .filter(window.has_ended(as_of_date))
        .join(build_activity_masks(daily_metrics), "member_id", "left")
        .groupBy("member_id")
        .agg(
            early_days.alias("early_days"),
            bool_or(window.is_hit(signup_date)).alias("is_retained"),
        )
        .agg(
            array(*map(evaluate_threshold, range(1, FIRST_WEEK_DAYS + 1))).alias(
                "thresholds"
            )
        )
        .select(inline("thresholds"))
    )


def decompose_mix_shift(
    members: DataFrame,
    daily_metrics: DataFrame,
    as_of_date: date | None,
    segments: Sequence[str] = SEGMENT_COLUMNS,
    window: RetentionWindow = DAY_30,
) -> DataFrame:
    """Decompose each signup month's change in retention into a `mix_effect` and a `rate_effect`.

    The mix effect comes from changes in the segment mix of signups, and the rate effect from
    retention changes within segments. They sum to the month-over-month change (Kitagawa, 1955). A
    segment present in only one of the two months is attributed to the mix effect.
    """
    signups = get_known_signups(members, segments).filter(window.has_ended(as_of_date))
    monthly_signups = signups.withColumn("month", month_start("signup_date"))
    group_cols = ["month", *segments]
    flags = flag_windows(
        monthly_signups,
        build_activity_masks(daily_metrics),
        group_cols,
        windows=[window],
    )

    def aggregate_period(months_back: int, period: str) -> Column:
        size, active = (
            F.sum(when(col("months_back") == months_back, col(count_col)).otherwise(0))
            for count_col in ("cohort_size", window.active)
        )
        return struct(size.alias("size"), ratio(active, size).alias("rate")).alias(
            period
        )

    def segment_share(period: str) -> Column:
        return ratio(
            f"{period}.size",
            F.sum(f"{period}.size").over(Window.partitionBy("signup_month")),
        )

    rate = coalesce("now.rate", "before.rate")
    prev_rate = coalesce("before.rate", "now.rate")
    share = col("share")
    prev_share = col("old_share")
    return (
        count_active(flags, group_cols, [window])
        .withColumn("months_back", explode(lit([0, 1])))
        .groupBy(add_months("month", "months_back").alias("signup_month"), *segments)
        .agg(aggregate_period(0, "now"), aggregate_period(1, "before"))
        .withColumns(
            {"share": segment_share("now"), "old_share": segment_share("before")}
        )
        .filter(share.isNotNull() & prev_share.isNotNull())
        .groupBy("signup_month")
        .agg(
            F.sum(share * rate).alias("retention"),
            F.sum(prev_share * prev_rate).alias("previous_retention"),
            F.sum((share - prev_share) * (rate + prev_rate) / 2).alias("mix_effect"),
            F.sum((rate - prev_rate) * (share + prev_share) / 2).alias("rate_effect"),
        )
    )
