"""Weekly feature adoption metrics and the first-use logic they are based on.

A member's first use of a feature is their earliest dated event for it over all history. They are
a new adopter in that week and a repeat user in every later week in which they use it. Events with
a null date are grouped under a null week, which counts unique users but not new or repeat users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode_outer,
)

from usagemill.functions.columns import all_not_null, is_true, coalesce_zero
from usagemill.functions.dates import date_range, week_start
from usagemill.functions.day_bits import day_bit, day_block, week_block
from usagemill.operators.skew import with_group_aggregates

MEMBER_FEATURE_KEY = ("member_id", "feature")
ADOPTION_KEY = ("week_start", "feature")
ADOPTION_COUNT_COLUMNS = ("unique_users", "new_adopters", "repeat_users")
ADOPTION_SCHEMA = "week_start date, feature string, unique_users long, new_adopters long, repeat_users long"


def filter_attributed_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null member ID and feature."""
    return events.filter(all_not_null(*MEMBER_FEATURE_KEY))


def dated_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null member ID, feature and event date."""
    return events.filter(all_not_null(*MEMBER_FEATURE_KEY, "event_date"))


def with_event_week(events: DataFrame) -> DataFrame:
    """Add `week_start`, the Monday of each event's week."""
    return events.withColumn("week_start", week_start("event_date"))


def build_usage_week_masks(events: DataFrame) -> DataFrame:
    """Aggregate events into a `weeks` bitmask per member, feature and 64-week block.

    `earliest` and `latest` are the first and last weeks set in the mask. Weekly metrics build on
    this pre-aggregation: even a high-volume shared account reduces to about one row per feature
    and year, which avoids hot keys in shuffles. Undated events produce one row of nulls.
    """
    week = col("week_start")
    return (
        with_event_week(filter_attributed_events(events))
        .groupBy(*MEMBER_FEATURE_KEY, week_block(week).alias("block"))
        .agg(
            bit_or(day_bit(week)).alias("weeks"),
            F.min(week).alias("earliest"),
            F.max(week).alias("latest"),
        )
        .drop("block")
    )


def explode_weeks_with_first_week(masks: DataFrame) -> DataFrame:
    """Explode week bitmasks to one row per week, adding `first_week` per member and feature."""
    first_week = F.min("earliest").over(Window.partitionBy(*MEMBER_FEATURE_KEY))
    return explode_week_masks(masks.withColumn("first_week", first_week))


def explode_week_masks(masks: DataFrame) -> DataFrame:
    """Explode each bitmask into one row per active `week_start`."""
    week = col("week_start")
    return (
        masks.withColumn(
            "week_start", explode_outer(date_range("earliest", "latest", step=7))
        )
        .withColumn("week_start", date_from_unix_date(week))
        .filter(week.isNull() | (col("weeks").bitwiseAND(day_bit(week)) != 0))
        .drop("weeks", "earliest", "latest")
    )


def use_days(events: DataFrame) -> DataFrame:
    """Return the distinct combinations of member, feature and event date."""
    return dated_events(events).select(*MEMBER_FEATURE_KEY, "event_date").distinct()


def build_usage_day_masks(events: DataFrame) -> DataFrame:
    """Compute the `days` bitmask and `first_day` per member, feature and calendar `block`."""
    return (
        filter_attributed_events(events)
        .groupBy(*MEMBER_FEATURE_KEY, day_block("event_date").alias("block"))
        .agg(
            bit_or(day_bit("event_date")).alias("days"),
            F.min("event_date").alias("first_day"),
        )
    )


def aggregate_feature_usage(events: DataFrame) -> DataFrame:
    """Compute the `use_days` count and `first_event_date` per member and feature.

    The result is partitioned by member, so a subsequent group by member needs no extra shuffle.
    """
    n_days = coalesce_zero(F.sum(bit_count("days")))
    return (
        build_usage_day_masks(events)
        .repartition("member_id")
        .groupBy(*MEMBER_FEATURE_KEY)
        .agg(n_days.alias("use_days"), F.min("first_day").alias("first_event_date"))
    )


def count_users(
    usage_weeks: DataFrame, segment_columns: Sequence[str] = ()
) -> DataFrame:
    """Count unique, new and repeat users in the output of `explode_weeks_with_first_week`."""
    week = col("week_start")
    first_week = col("first_week")
    return usage_weeks.groupBy(*ADOPTION_KEY, *segment_columns).agg(
        count("*").alias("unique_users"),
        count_if(first_week == week).alias("new_adopters"),
        count_if(first_week < week).alias("repeat_users"),
    )


def compute_weekly_adoption(events: DataFrame) -> DataFrame:
    """Count unique, new and repeat users per week and feature, omitting weeks without events."""
    return count_users(explode_weeks_with_first_week(build_usage_week_masks(events)))


def first_use(events: DataFrame) -> DataFrame:
    """Return `first_event_date` and `first_week` per member and feature; null if never dated."""
    return (
        filter_attributed_events(events)
        .groupBy(*MEMBER_FEATURE_KEY)
        .agg(F.min("event_date").alias("first_event_date"))
        .withColumn("first_week", week_start("first_event_date"))
    )


def with_first_use(events: DataFrame) -> DataFrame:
    """Return attributed events with `week_start` and `first_event_date`, keeping duplicates."""
    columns = ["member_id", "event_date", "feature", "event_name"]
    joined = with_group_aggregates(
        filter_attributed_events(events).select(*columns),
        MEMBER_FEATURE_KEY,
        F.min("event_date").alias("first_event_date"),
    )
    return with_event_week(joined).select(*columns, "week_start", "first_event_date")


def with_adoption_flags(events: DataFrame) -> DataFrame:
    """Extend `with_first_use` with `is_new` and `is_repeat`; both are false for undated events."""
    first_week = week_start("first_event_date")
    week = col("week_start")
    return with_first_use(events).withColumns(
        {"is_new": is_true(first_week == week), "is_repeat": is_true(first_week < week)}
    )
