"""Per-member engagement profiles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, datediff, size, struct

from usagemill.adoption.weekly import aggregate_feature_usage
from usagemill.engagement.sessions import deduplicate_sessions
from usagemill.functions.columns import coalesce_zero
from usagemill.functions.dates import date_literal
from usagemill.members import get_earliest_signups
from usagemill.operators.date_sets import collect_member_dates


def build_engagement_profiles(
    members: DataFrame,
    daily_metrics: DataFrame,
    events: DataFrame,
    sessions: DataFrame,
    as_of_date: date | None,
) -> DataFrame:
    """Summarize active days, idle days, feature usage and sessions for each member in `members`.

    `top_feature` is the feature used on the most days, with ties broken by name. Each input is
    aggregated to one row per member before joining.
    """
    metrics_to_date = daily_metrics.filter(
        col("metric_date") <= date_literal(as_of_date)
    )
    activity_stats = collect_member_dates(metrics_to_date, "metric_date").select(
        "member_id",
        size("days").cast("long").alias("active_days"),
        array_max("days").alias("last_active_date"),
    )
    top_feature = F.min(struct(-col("use_days"), "feature"))["feature"]
    feature_stats = (
        aggregate_feature_usage(events)
        .groupBy("member_id")
        .agg(count("*").alias("n_features"), top_feature.alias("top_feature"))
    )
    session_counts = (
        deduplicate_sessions(sessions)
        .groupBy("member_id")
        .agg(count("*").alias("n_sessions"))
    )
    return (
        get_earliest_signups(members)
        .join(activity_stats, "member_id", "left")
        .join(feature_stats, "member_id", "left")
        .join(session_counts, "member_id", "left")
        .select(
            "member_id",
            "signup_date",
            coalesce_zero("active_days").alias("active_days"),
            "last_active_date",
            datediff(date_literal(as_of_date), "last_active_date").alias("days_idle"),
            coalesce_zero("n_features").alias("n_features"),
            "top_feature",
            coalesce_zero("n_sessions").alias("n_sessions"),
        )
    )
