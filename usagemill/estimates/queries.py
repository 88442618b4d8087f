"""Approximate queries over the raw tables at a source location."""

from pyspark.sql import DataFrame, SparkSession

from usagemill.estimates import audiences, distributions
from usagemill.estimates.panel import sample_panel, compute_panel_retention
from usagemill.sources.raw import read_raw
from usagemill.sources.schemas import DAILY_METRICS, FEATURE_EVENTS, MEMBERS, SESSIONS
from usagemill.storage.catalog import DEFAULT_SCHEMA, publish_table

SKETCH_TABLE = "feature_reach_sketches"
PANEL_TABLE = "retention_panel"


def approx_feature_reach(
    spark: SparkSession, source: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Publish daily sketches per feature and estimate weekly, monthly and all-time users."""
    sketches = audiences.build_daily_feature_sketches(
        read_raw(spark, source, FEATURE_EVENTS)
    )
    return audiences.estimate_feature_reach(
        publish_table(sketches, SKETCH_TABLE, schema)
    )


def approx_rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate active members over the trailing 7, 30 and 90 days."""
    return audiences.estimate_rolling_active_members(
        read_raw(spark, source, DAILY_METRICS)
    )


def approx_feature_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the audience union and intersection for each pair of features."""
    return audiences.estimate_feature_overlap(read_raw(spark, source, FEATURE_EVENTS))


def approx_session_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail percentiles of session duration per month and device type."""
    return distributions.estimate_session_percentiles(read_raw(spark, source, SESSIONS))


def approx_heavy_members(spark: SparkSession, source: str) -> DataFrame:
    """Find members with about 0.1% or more of all events: shared, test or runaway accounts."""
    return distributions.find_heavy_hitters(read_raw(spark, source, FEATURE_EVENTS))


def sampled_retention_estimate(
    spark: SparkSession, source: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Publish a deterministic 10% sample of each plan's members and estimate retention from it."""
    panel = publish_table(
        sample_panel(read_raw(spark, source, MEMBERS)), PANEL_TABLE, schema
    )
    return compute_panel_retention(panel, read_raw(spark, source, DAILY_METRICS))
