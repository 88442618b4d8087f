"""Retention queries over the raw tables at a source location."""

from pyspark.sql import DataFrame, SparkSession

from usagemill.members import MEMBER_COLUMNS, with_cohort_week
from usagemill.retention import cohorts, comparisons, curves, factors, rollups
from usagemill.sources.raw import get_last_load_date, read_raw
from usagemill.sources.schemas import (
    DAILY_METRICS,
    EXPERIMENT_ASSIGNMENTS,
    FEATURE_EVENTS,
    MEMBERS,
    SUBSCRIPTIONS,
)


def member_cohort_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Return each member record with the Monday of its signup week."""
    return with_cohort_week(read_raw(spark, source, MEMBERS).select(*MEMBER_COLUMNS))


def activity_records(spark: SparkSession, source: str) -> DataFrame:
    """Return the member ID and date of each daily metrics row."""
    return read_raw(spark, source, DAILY_METRICS).select("member_id", "metric_date")


def retention_window_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the date ranges in which each member must be active to count as retained."""
    return cohorts.compute_window_dates(read_raw(spark, source, MEMBERS))


def member_activity(spark: SparkSession, source: str) -> DataFrame:
    """Return each member record joined to the member's active dates."""
    return cohorts.join_member_activity(*_read_members_and_activity(spark, source))


def activity_in_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return each member's active dates, flagged with the retention window they fall in."""
    return cohorts.flag_activity(member_activity(spark, source))


def member_retention_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each member was active in the day 7, 30 and 90 windows."""
    return cohorts.build_member_flags(*_read_members_and_activity(spark, source))


def cohort_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct members per plan, channel and signup week."""
    return cohorts.sizes(read_raw(spark, source, MEMBERS))


def cohort_active_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each cohort's active members in the day 7, 30 and 90 windows."""
    return _build_cohorts(spark, source).select(
        *cohorts.COHORT_KEY, *cohorts.COHORT_COUNT_COLUMNS[1:]
    )


def fct_retention_cohorts_rounded(spark: SparkSession, source: str) -> DataFrame:
    """Return the cohort table for reports, sorted by signup week with rates to three decimals."""
    return cohorts.sort_by_cohort_week(
        cohorts.with_rounded_rates(_build_cohorts(spark, source))
    )


def cohort_churn(spark: SparkSession, source: str) -> DataFrame:
    """Return each cohort's churn counts and rates for the day 7, 30 and 90 windows."""
    return cohorts.compute_churn(_build_cohorts(spark, source))


def cohort_report_labels(spark: SparkSession, source: str) -> DataFrame:
    """Format each cohort's week, plan, size and rates as report labels."""
    return rollups.format_cohort_labels(_build_cohorts(spark, source))


def retention_by_cohort_week(spark: SparkSession, source: str) -> DataFrame:
    """Return retention per signup week, pooled over plans and channels."""
    return rollups.aggregate_cohorts(_build_cohorts(spark, source), "cohort_week")


def retention_by_plan(spark: SparkSession, source: str) -> DataFrame:
    """Return retention per plan, pooled over channels and signup weeks."""
    return rollups.aggregate_cohorts(_build_cohorts(spark, source), "plan_type")


def retention_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """Return retention per acquisition channel, pooled over plans and signup weeks."""
    return rollups.aggregate_cohorts(
        _build_cohorts(spark, source), "acquisition_channel"
    )


def retention_by_channel_rounded(spark: SparkSession, source: str) -> DataFrame:
    """Return retention per acquisition channel for reports, with rates to three decimals."""
    return cohorts.with_rounded_rates(retention_by_channel(spark, source))


def retention_of_listed_plans(spark: SparkSession, source: str) -> DataFrame:
    """Return pooled retention for each of the three documented plans."""
    return rollups.aggregate_by_plan(_build_cohorts(spark, source))


def retention_overall(spark: SparkSession, source: str) -> DataFrame:
    """Return retention pooled over all cohorts."""
    return rollups.aggregate_cohorts(_build_cohorts(spark, source))


def retention_segment_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return pooled retention by plan, by channel, by both and overall."""
    return rollups.aggregate_by_segment(_build_cohorts(spark, source))


def earliest_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Return pooled retention for each of the 20 earliest signup weeks."""
    return rollups.aggregate_earliest_weeks(_build_cohorts(spark, source))


def retention_heatmap_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return labeled heatmap cells for the 20 earliest signup weeks."""
    return rollups.build_heatmap_cells(_build_cohorts(spark, source))


def retention_curve_by_plan(spark: SparkSession, source: str) -> DataFrame:
    """Return retention at day 0, 7, 30 and 90 for the three documented plans."""
    return rollups.build_plan_curves(_build_cohorts(spark, source))


def retention_by_subscription(spark: SparkSession, source: str) -> DataFrame:
    """Return cohorts by the subscription in effect at signup instead of the member record's plan."""
    members, activity = _read_members_and_activity(spark, source)
    subscriptions = read_raw(spark, source, SUBSCRIPTIONS)
    return comparisons.build_subscription_cohorts(members, activity, subscriptions)


def retention_by_experiment_variant(spark: SparkSession, source: str) -> DataFrame:
    """Return post-assignment retention for each experiment variant, with lift over its control."""
    assignments = read_raw(spark, source, EXPERIMENT_ASSIGNMENTS)
    return comparisons.compute_variant_retention(
        assignments, read_raw(spark, source, DAILY_METRICS)
    )


def retention_mature_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Return retention per plan, channel and window for members whose window has ended."""
    members, activity = _read_members_and_activity(spark, source)
    return comparisons.compute_mature_retention(
        members, activity, get_last_load_date(activity)
    )


def early_use_retention_lift(spark: SparkSession, source: str) -> DataFrame:
    """Return the day 30 retention lift associated with first-week use of each feature."""
    members, activity = _read_members_and_activity(spark, source)
    events = read_raw(spark, source, FEATURE_EVENTS)
    return factors.compute_early_use_lift(
        members, events, activity, get_last_load_date(activity)
    )


def first_week_habit_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate how well each threshold of first-week active days predicts day 30 retention."""
    members, activity = _read_members_and_activity(spark, source)
    return factors.evaluate_habit_thresholds(
        members, activity, get_last_load_date(activity)
    )


def retention_mix_shift(spark: SparkSession, source: str) -> DataFrame:
    """Decompose month-over-month changes in day 30 retention into mix and rate effects."""
    members, activity = _read_members_and_activity(spark, source)
    return factors.decompose_mix_shift(members, activity, get_last_load_date(activity))


def retention_daily_curve(spark: SparkSession, source: str) -> DataFrame:
    """Return each plan's N-day and rolling retention for every day up to day 92."""
    members, activity = _read_members_and_activity(spark, source)
    return curves.compute_daily_curve(members, activity, get_last_load_date(activity))


def retention_weekly_triangle(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of each weekly cohort that is active in each calendar week since signup."""
    members, activity = _read_members_and_activity(spark, source)
    return curves.compute_weekly_triangle(
        members, activity, get_last_load_date(activity)
    )


def churn_survival_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate a survival curve per channel, treating still-active members as censored."""
    members, activity = _read_members_and_activity(spark, source)
    segment = "acquisition_channel"
    lifetimes = curves.count_lifetimes(
        members, activity, get_last_load_date(activity), segment
    )
    return curves.estimate_survival_curve(lifetimes, segment)


def _read_members_and_activity(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, source, MEMBERS), read_raw(spark, source, DAILY_METRICS)


def _build_cohorts(spark: SparkSession, source: str) -> DataFrame:
    return cohorts.build_retention_cohorts(*_read_members_and_activity(spark, source))
