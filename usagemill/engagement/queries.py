"""Engagement queries over the raw tables at a source location."""

from pyspark.sql import DataFrame, SparkSession

from usagemill.engagement import active_users, activity, sessions
from usagemill.engagement.around_adoption import compute_activity_around_first_use
from usagemill.engagement.profile import build_engagement_profiles
from usagemill.sources.raw import get_last_load_date, read_raw
from usagemill.sources.schemas import DAILY_METRICS, FEATURE_EVENTS, MEMBERS, SESSIONS


def weekly_growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Each week's new, retained, resurrected and lapsed members."""
    daily_metrics = read_raw(spark, source, DAILY_METRICS)
    return activity.compute_growth_accounting(
        daily_metrics, "metric_date", get_last_load_date(daily_metrics)
    )


def feature_growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Each feature's weekly users as new, retained or resurrected, and those who dropped it."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    return activity.compute_growth_accounting(
        events, "event_date", get_last_load_date(events), "feature"
    )


def active_days_histogram(spark: SparkSession, source: str) -> DataFrame:
    """How many members were active on one, two, three or more days of each month."""
    return activity.compute_monthly_frequency(read_raw(spark, source, DAILY_METRICS))


def activity_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Each member's runs of consecutive active days and their longest absence."""
    return activity.compute_streaks(read_raw(spark, source, DAILY_METRICS))


def member_engagement_profile(spark: SparkSession, source: str) -> DataFrame:
    """One record per member, for finding dormant members and power users."""
    daily_metrics = read_raw(spark, source, DAILY_METRICS)
    return build_engagement_profiles(
        read_raw(spark, source, MEMBERS),
        daily_metrics,
        read_raw(spark, source, FEATURE_EVENTS),
        read_raw(spark, source, SESSIONS),
        get_last_load_date(daily_metrics),
    )


def active_users_dau_wau_mau(spark: SparkSession, source: str) -> DataFrame:
    """Active users per calendar day, week and month."""
    return active_users.count_calendar_active_users(read_raw(spark, source, SESSIONS))


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Active users over the trailing 1, 7 and 30 days for every date."""
    return active_users.count_rolling_active_users(read_raw(spark, source, SESSIONS))


def session_stats_by_device(spark: SparkSession, source: str) -> DataFrame:
    """Weekly sessions, members and session length per device type."""
    return sessions.compute_weekly_device_stats(read_raw(spark, source, SESSIONS))


def member_time_in_app(spark: SparkSession, source: str) -> DataFrame:
    """Each member's time in the app per day, with overlapping sessions counted once."""
    return sessions.compute_daily_time_in_app(read_raw(spark, source, SESSIONS))


def peak_concurrent_members(spark: SparkSession, source: str) -> DataFrame:
    """The most members in the app at the same moment on each day, and when."""
    return sessions.compute_daily_peak_concurrency(read_raw(spark, source, SESSIONS))


def activity_around_adoption(spark: SparkSession, source: str) -> DataFrame:
    """How active members are in the four weeks before and after first using each feature."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    members = read_raw(spark, source, MEMBERS)
    daily_metrics = read_raw(spark, source, DAILY_METRICS)
    return compute_activity_around_first_use(
        events, members, daily_metrics, get_last_load_date(daily_metrics)
    )
