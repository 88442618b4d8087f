"""Build the cohort retention table.

A cohort groups members by plan, channel and signup week, with null treated as a regular value.
The denominator includes all members, even those who signed up too recently to have reached a
window. A member with records in multiple cohorts is counted in each.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
)

from usagemill.functions.columns import all_not_null, is_true
from usagemill.functions.ratios import ratio, rounded_ratio
from usagemill.members import MEMBER_COLUMNS, SEGMENT_COLUMNS, with_cohort_week
from usagemill.retention.windows import (
    WINDOWS,
    RetentionWindow,
    build_activity_masks,
    flag_windows,
)

COHORT_KEY = (*SEGMENT_COLUMNS, "cohort_week")
COHORT_COUNT_COLUMNS = ("cohort_size", *(window.active for window in WINDOWS))
COHORT_SCHEMA = ", ".join(
    [
        "plan_type string, acquisition_channel string, cohort_week date",
        *(f"{name} long" for name in COHORT_COUNT_COLUMNS),
        *(f"{window.rate} double" for window in WINDOWS),
    ]
)


def build_retention_cohorts(
    members: DataFrame,
    daily_metrics: DataFrame,
    segments: Sequence[str] = SEGMENT_COLUMNS,
    windows: Sequence[RetentionWindow] = WINDOWS,
) -> DataFrame:
    """Return each cohort's size, with active member counts and unrounded rates per window."""
    group_cols = [*segments, "cohort_week"]
    masks = build_activity_masks(daily_metrics)
    flags = flag_windows(with_cohort_week(members), masks, group_cols, windows=windows)
    return with_rates(count_active(flags, group_cols, windows), windows)


def sizes(members: DataFrame) -> DataFrame:
    """Count the distinct members in each cohort."""
    cohort_size = count_distinct("member_id").alias("cohort_size")
    return with_cohort_week(members).groupBy(*COHORT_KEY).agg(cohort_size)


def build_cohort_flags(members: DataFrame, masks: DataFrame) -> DataFrame:
    """Flag activity in each standard window per cohort and member, using the activity `masks`."""
    return flag_windows(with_cohort_week(members), masks, COHORT_KEY)


def count_active(
    flags: DataFrame,
    group_cols: Sequence[str] = COHORT_KEY,
    windows: Sequence[RetentionWindow] = WINDOWS,
) -> DataFrame:
    """Aggregate the output of `flag_windows` into cohort sizes and active counts per window.

    A null `member_id` still produces a row for its cohort but is not counted.
    """
    return flags.groupBy(*group_cols).agg(
        F.count("member_id").alias("cohort_size"),
        *(count_if(window.flag).alias(window.active) for window in windows),
    )


def with_rates(
    counts: DataFrame, windows: Sequence[RetentionWindow] = WINDOWS
) -> DataFrame:
    """Add each window's retention rate (active members / `cohort_size`), null for empty cohorts."""
    return counts.withColumns(
        {window.rate: ratio(window.active, "cohort_size") for window in windows}
    )


def with_rounded_rates(
    counts: DataFrame, windows: Sequence[RetentionWindow] = WINDOWS, places: int = 3
) -> DataFrame:
    """Add the same rates as `with_rates`, rounded half up to `places` decimal places."""
    return counts.withColumns(
        {
            window.rate: rounded_ratio(window.active, "cohort_size", places)
            for window in windows
        }
    )


def sort_by_cohort_week(cohorts: DataFrame) -> DataFrame:
    """Sort cohorts by signup week, plan and channel, with nulls last."""
    return cohorts.orderBy(
        *(asc_nulls_last(name) for name in ("cohort_week", *SEGMENT_COLUMNS))
    )


def compute_churn(
    cohorts: DataFrame, windows: Sequence[RetentionWindow] = WINDOWS
) -> DataFrame:
    """Compute churn counts and rates per cohort, where churn means no activity in a window."""
    churned_by_day = {
        window.day: col("cohort_size") - col(window.active) for window in windows
    }
    return cohorts.select(
        *COHORT_KEY,
        "cohort_size",
        *(count.alias(f"churned_d{day}") for day, count in churned_by_day.items()),
        *(
            ratio(count, "cohort_size").alias(f"churn_d{day}")
            for day, count in churned_by_day.items()
        ),
    )


def build_member_flags(members: DataFrame, daily_metrics: DataFrame) -> DataFrame:
    """Flag activity in each standard window per member and signup date."""
    valid_members = with_cohort_week(members.filter(all_not_null("member_id")))
    return flag_windows(
        valid_members,
        build_activity_masks(daily_metrics),
        ["signup_date", "cohort_week"],
    )


def compute_window_dates(
    members: DataFrame, windows: Sequence[RetentionWindow] = WINDOWS
) -> DataFrame:
    """Return the start and end date of each window per member and signup date."""
    signups = (
        members.filter(all_not_null("member_id"))
        .select("member_id", "signup_date")
        .distinct()
    )
    return signups.withColumns(
        {
            f"d{window.day}_{bound}": date_add("signup_date", offset_days)
            for window in windows
            for bound, offset_days in (("from", window.first), ("to", window.last))
        }
    )


def join_member_activity(members: DataFrame, daily_metrics: DataFrame) -> DataFrame:
    """Left join distinct member records to their active dates (null if there is no activity)."""
    active_days = (
        daily_metrics.filter(all_not_null("member_id", "metric_date"))
        .select("member_id", "metric_date")
        .distinct()
    )
    member_records = with_cohort_week(members.select(*MEMBER_COLUMNS).distinct())
    return member_records.join(active_days, "member_id", "left")


def flag_activity(
    activity: DataFrame, windows: Sequence[RetentionWindow] = WINDOWS
) -> DataFrame:
    """Flag the retention windows that each row from `join_member_activity` falls in."""
    days_since_signup = datediff("metric_date", "signup_date")
    return activity.withColumns(
        {window.flag: is_true(window.holds(days_since_signup)) for window in windows}
    )
