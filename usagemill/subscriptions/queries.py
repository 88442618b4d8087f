"""Subscription queries over the raw tables at a source location."""

from pyspark.sql import DataFrame, SparkSession

from usagemill.sources.raw import read_raw
from usagemill.sources.schemas import SUBSCRIPTIONS
from usagemill.subscriptions.changes import count_monthly_changes, detect_plan_changes
from usagemill.subscriptions.timeline import build_plan_timeline


def subscription_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly counts of starts, renewals, upgrades, downgrades and cancellations."""
    return count_monthly_changes(
        detect_plan_changes(read_raw(spark, source, SUBSCRIPTIONS))
    )


def subscription_plan_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Flatten overlapping subscription records into a plan history for each member."""
    return build_plan_timeline(read_raw(spark, source, SUBSCRIPTIONS))
