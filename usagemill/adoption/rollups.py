"""Rollups of the weekly adoption table. Output size scales with features and weeks, not members."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bit_count,
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    row_number,
)

from usagemill.adoption.weekly import build_usage_week_masks
from usagemill.functions.ratios import ratio

TOP_FEATURES = 5


def feature_ranking_order() -> list[Column]:
    """Return the sort order for all feature rankings: user-weeks descending, then feature name."""
    return [desc("user_weeks"), asc("feature")]


def user_weeks(adoption: DataFrame) -> DataFrame:
    """Sum weekly unique users for each feature. A member counts once per week of use."""
    return adoption.groupBy("feature").agg(F.sum("unique_users").alias("user_weeks"))


def get_top_features(adoption: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """Return the top `k` features by user-weeks, with their `feature_rank`."""
    return _with_feature_rank(
        user_weeks(adoption).orderBy(*feature_ranking_order()).limit(k)
    )


def filter_to_top_features(adoption: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """Filter the adoption table to the top `k` features and add their `feature_rank`."""
    ranks = get_top_features(adoption, k).drop("user_weeks")
    return adoption.join(broadcast(ranks), "feature")


def get_top_feature_series(adoption: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """Return weekly unique users for the top `k` features."""
    top_adoption = filter_to_top_features(adoption, k)
    return top_adoption.select("feature", "week_start", "feature_rank", "unique_users")


def rank_features(events: DataFrame) -> DataFrame:
    """Rank all features by user-weeks and include their distinct member counts."""
    totals = (
        build_usage_week_masks(events)
        .groupBy("feature")
        .agg(
            # Events with a null date have a null bitmask, which counts as one week.
            F.sum(coalesce(bit_count("weeks"), lit(1))).alias("user_weeks"),
            count_distinct("member_id").alias("distinct_members"),
        )
    )
    return _with_feature_rank(totals)


def aggregate_new_vs_repeat(adoption: DataFrame) -> DataFrame:
    """Sum new and repeat users per non-null week. A member counts once per feature used."""
    return (
        adoption.filter(col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(*(F.sum(name).alias(name) for name in ("new_adopters", "repeat_users")))
    )


def with_stickiness(adoption: DataFrame) -> DataFrame:
    """Add `stickiness`, repeat users per new adopter; null in weeks without new adopters."""
    return adoption.withColumn("stickiness", ratio("repeat_users", "new_adopters"))


def sort_by_week(adoption: DataFrame) -> DataFrame:
    """Sort the adoption table by week (nulls last) and feature."""
    return adoption.orderBy(asc_nulls_last("week_start"), "feature")


def _with_feature_rank(features: DataFrame) -> DataFrame:
    rank = row_number().over(Window.orderBy(*feature_ranking_order()))
    return features.withColumn("feature_rank", rank)
