"""Machine learning queries over the raw tables at a source location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from usagemill.learning.bundles import find_frequent_itemsets
from usagemill.learning.churn_risk import predict_churn_risk
from usagemill.learning.forecast import backtest_forecast
from usagemill.learning.lifecycle import forecast_states, count_weekly_transitions
from usagemill.learning.lifetime import fit_lifetimes
from usagemill.learning.segments import cluster_members_by_usage
from usagemill.learning.suggestions import suggest_features
from usagemill.retention.curves import count_lifetimes
from usagemill.sources.raw import get_last_load_date, read_raw
from usagemill.sources.schemas import DAILY_METRICS, FEATURE_EVENTS, MEMBERS


def feature_bundles(spark: SparkSession, source: str) -> DataFrame:
    """Find all sets of features that at least 5% of members have adopted together."""
    return find_frequent_itemsets(read_raw(spark, source, FEATURE_EVENTS))


def lifecycle_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast the distribution of current members across engagement levels for 13 weeks."""
    activity = read_raw(spark, source, DAILY_METRICS)
    transitions = count_weekly_transitions(
        read_raw(spark, source, MEMBERS), activity, get_last_load_date(activity)
    )
    return forecast_states(transitions)


def member_lifetime_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a lifetime distribution per plan to extrapolate retention beyond the observed period."""
    members = read_raw(spark, source, MEMBERS)
    activity = read_raw(spark, source, DAILY_METRICS)
    lifetimes = count_lifetimes(
        members, activity, get_last_load_date(activity), "plan_type"
    )
    return fit_lifetimes(lifetimes, "plan_type")


def churn_risk_scores(
    spark: SparkSession, source: str, score_from: date = date(2024, 11, 1)
) -> DataFrame:
    """Predict each recent member's day-30 churn probability from their first two weeks."""
    members = read_raw(spark, source, MEMBERS)
    activity = read_raw(spark, source, DAILY_METRICS)
    events = read_raw(spark, source, FEATURE_EVENTS)
    return predict_churn_risk(
        members, activity, events, get_last_load_date(activity), score_from
    )


def member_usage_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster members into five segments by their feature usage profiles."""
    return cluster_members_by_usage(read_raw(spark, source, FEATURE_EVENTS))


def next_feature_suggestions(
    spark: SparkSession, source: str, before: date = date(2025, 1, 1)
) -> DataFrame:
    """Recommend three unused features to each member, based on what similar members adopted."""
    return suggest_features(read_raw(spark, source, FEATURE_EVENTS), before)


def weekly_users_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Backtest a four-week forecast of each feature's weekly users against the actuals."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    return backtest_forecast(events, get_last_load_date(events))
