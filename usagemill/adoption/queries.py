"""Adoption queries over the raw tables at a source location."""

from pyspark.sql import DataFrame, SparkSession

from usagemill.adoption import (
    journeys,
    pairs,
    revisions,
    rollups,
    segments,
    trends,
    weekly,
)
from usagemill.functions.columns import concat_key
from usagemill.sources.raw import get_load_date_range, read_raw
from usagemill.sources.schemas import FEATURE_EVENTS, MEMBERS, SUBSCRIPTIONS


def event_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Return each event with its week start date (Monday)."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    return weekly.with_event_week(events.select("member_id", "event_date", "feature"))


def event_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct event date with its reporting week."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    return weekly.with_event_week(events.select("event_date").distinct())


def first_feature_use(spark: SparkSession, source: str) -> DataFrame:
    """Return the first-use date for each member and feature."""
    return weekly.first_use(read_raw(spark, source, FEATURE_EVENTS))


def events_with_first_use(spark: SparkSession, source: str) -> DataFrame:
    """Return each event with the first-use date for its member and feature."""
    return weekly.with_first_use(read_raw(spark, source, FEATURE_EVENTS))


def flag_new_or_repeat(spark: SparkSession, source: str) -> DataFrame:
    """Flag each event as new or repeat use."""
    return weekly.with_adoption_flags(read_raw(spark, source, FEATURE_EVENTS))


def weekly_unique_users(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct users per feature and week."""
    return _load_weekly_adoption(spark, source).select(
        *weekly.ADOPTION_KEY, "unique_users"
    )


def weekly_new_adopters(spark: SparkSession, source: str) -> DataFrame:
    """Count first-time users per feature and week."""
    return _load_weekly_adoption(spark, source).select(
        *weekly.ADOPTION_KEY, "new_adopters"
    )


def weekly_repeat_users(spark: SparkSession, source: str) -> DataFrame:
    """Count each feature's weekly users who also used it in an earlier week."""
    return _load_weekly_adoption(spark, source).select(
        *weekly.ADOPTION_KEY, "repeat_users"
    )


def adoption_in_week_order(spark: SparkSession, source: str) -> DataFrame:
    """Return the adoption table sorted by week and feature."""
    return rollups.sort_by_week(_load_weekly_adoption(spark, source))


def adoption_row_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return each adoption row's concatenated key, as used by the uniqueness check."""
    row_key = concat_key("-", *weekly.ADOPTION_KEY).alias("row_key")
    return _load_weekly_adoption(spark, source).select(*weekly.ADOPTION_KEY, row_key)


def feature_user_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Rank all features by user-weeks and include their distinct member counts."""
    return rollups.rank_features(read_raw(spark, source, FEATURE_EVENTS))


def top_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five features by user-weeks."""
    return rollups.get_top_features(_load_weekly_adoption(spark, source))


def top_feature_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return weekly unique users for the top five features."""
    return rollups.get_top_feature_series(_load_weekly_adoption(spark, source))


def top_feature_adoption(spark: SparkSession, source: str) -> DataFrame:
    """Return the adoption table filtered to the top five features."""
    return rollups.filter_to_top_features(_load_weekly_adoption(spark, source)).drop(
        "feature_rank"
    )


def weekly_new_vs_repeat(spark: SparkSession, source: str) -> DataFrame:
    """Sum new adopters and repeat users per week across all features."""
    return rollups.aggregate_new_vs_repeat(_load_weekly_adoption(spark, source))


def feature_stickiness(spark: SparkSession, source: str) -> DataFrame:
    """Compute the weekly ratio of repeat users to new adopters for each feature."""
    return rollups.with_stickiness(_load_weekly_adoption(spark, source))


def adoption_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly adoption by plan and acquisition channel."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    return segments.compute_segment_adoption(events, read_raw(spark, source, MEMBERS))


def top_features_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five features for each plan and acquisition channel."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    return segments.get_top_features_per_segment(
        events, read_raw(spark, source, MEMBERS)
    )


def adoption_by_plan_in_force(spark: SparkSession, source: str) -> DataFrame:
    """Count weekly feature users by their subscription plan as of the event date."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    return segments.compute_plan_adoption(
        events, read_raw(spark, source, SUBSCRIPTIONS)
    )


def adoption_cumulative_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute cumulative adopters and their share of all signups per feature and week."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    return trends.compute_cumulative_adoption(
        events, read_raw(spark, source, MEMBERS), *get_load_date_range(events)
    )


def adoption_trend_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return each feature's week-over-week user counts, with drops and spikes flagged."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    return trends.detect_trend_alerts(events, *get_load_date_range(events))


def time_to_adopt(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of days from signup to first use for each feature."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    return journeys.compute_time_to_adopt(events, read_raw(spark, source, MEMBERS))


def feature_return_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each week's adopters who reuse the feature around day 7, 30 and 90."""
    return journeys.compute_return_rates(read_raw(spark, source, FEATURE_EVENTS))


def feature_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count members who open, start, complete and share each feature within a week."""
    return journeys.compute_funnel(read_raw(spark, source, FEATURE_EVENTS))


def feature_co_usage(spark: SparkSession, source: str) -> DataFrame:
    """Compute co-occurrence counts, Jaccard index and lift for features used in the same week."""
    return pairs.co_usage(read_raw(spark, source, FEATURE_EVENTS))


def adoption_order(spark: SparkSession, source: str) -> DataFrame:
    """Compute transitions between consecutively adopted features and their mean gap in days."""
    return pairs.compute_adoption_transitions(read_raw(spark, source, FEATURE_EVENTS))


def _load_weekly_adoption(spark: SparkSession, source: str) -> DataFrame:
    return weekly.compute_weekly_adoption(read_raw(spark, source, FEATURE_EVENTS))


def adoption_revision_history(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct the values reported by past weekly builds, to explain restated metrics."""
    return revisions.build_revision_history(read_raw(spark, source, FEATURE_EVENTS))
