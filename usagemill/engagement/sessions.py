"""Session duration, time in app and concurrency metrics.

Sessions are half-open intervals: the start is inclusive and the end is exclusive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    hour,
    inline,
    least,
    lit,
    minute,
    struct,
    when,
)

from usagemill.functions.columns import all_not_null, is_true
from usagemill.functions.dates import date_range, to_seconds, start_of_day, week_start
from usagemill.operators.quantiles import compute_exact_quantile
from usagemill.sources.schemas import SESSIONS


def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Drop duplicate sessions and sessions with a null start time."""
    return (
        sessions.filter(all_not_null("session_start"))
        .select(*SESSIONS.required)
        .distinct()
    )


def session_duration_seconds() -> Column:
    """Return the session duration in seconds, or null if the end is null or before the start."""
    start = col("session_start")
    end = col("session_end")
    return when(end >= start, to_seconds(end - start))


def compute_weekly_device_stats(sessions: DataFrame) -> DataFrame:
    """Compute session and member counts and mean and exact median duration per week and device."""
    # Pack both keys into one struct so that the join is null-safe on its fields.
    durations = deduplicate_sessions(sessions).select(
        struct(week_start("session_start").alias("week_start"), "device_type").alias(
            "key"
        ),
        "member_id",
        session_duration_seconds().alias("seconds"),
    )
    totals = durations.groupBy("key").agg(
        count("*").alias("n_sessions"),
        count_distinct("member_id").alias("members"),
        count_if(col("seconds").isNull()).alias("n_unmeasured"),
        avg("seconds").alias("mean_seconds"),
    )
    medians = compute_exact_quantile(
        durations, ["key"], "seconds", 50, "median_seconds"
    )
    return totals.join(medians, "key", "left").select("key.*", "*").drop("key")


def compute_daily_time_in_app(sessions: DataFrame) -> DataFrame:
    """Compute visits and seconds in the app per member and day.

    Overlapping or contiguous sessions count as one visit.
    """
    return (
        _merge_session_intervals(sessions)
        .groupBy("member_id", "usage_date")
        .agg(
            count_if("opens_visit").alias("n_visits"),
            to_seconds(F.sum(col("until") - col("since"))).alias("seconds_in_app"),
        )
    )


def compute_daily_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent members per day and when it was first reached.

    The running sum of interval starts (+1) and ends (-1) is computed in two stages, first within
    each minute and then across the minutes of a day, so no task has to sort a whole day.
    """
    boundary_events = array(
        struct(col("since").alias("instant"), lit(1).alias("step")),
        struct(col("until").alias("instant"), lit(-1).alias("step")),
    )
    minute_window = Window.partitionBy("usage_date", "minute").orderBy("instant")
    minute_stats = (
        _merge_session_intervals(sessions)
        .select("usage_date", inline(boundary_events))
        .filter(col("instant").cast("date") == col("usage_date"))
        .groupBy("usage_date", "instant")
        .agg(F.sum("step").alias("step"))
        .withColumn("minute", hour("instant") * 60 + minute("instant"))
        .withColumn("level", F.sum("step").over(minute_window))
        .groupBy("usage_date", "minute")
        .agg(F.sum("step").alias("net"), _earliest_peak(col("level"), col("instant")))
    )
    day_window = Window.partitionBy("usage_date").orderBy("minute")
    return (
        minute_stats.withColumn(
            "opening_level", F.sum("net").over(day_window) - col("net")
        )
        .groupBy("usage_date")
        .agg(
            _earliest_peak(
                col("opening_level") - col("peak.depth"), col("peak.instant")
            )
        )
        .select(
            "usage_date",
            (-col("peak.depth")).alias("peak_members"),
            col("peak.instant").alias("peak_at"),
        )
    )


def _earliest_peak(concurrency: Column, timestamp: Column) -> Column:
    """Aggregate to a struct of the negated peak concurrency (`depth`) and its first `instant`."""
    return F.min(
        struct((-concurrency).alias("depth"), timestamp.alias("instant"))
    ).alias("peak")


def _merge_session_intervals(sessions: DataFrame) -> DataFrame:
    """Convert each member's sessions into non-overlapping [`since`, `until`) intervals.

    Sessions are split at midnight and only the longest per start time is kept, so even a
    high-volume shared account is processed one day at a time. Each interval is the part of a
    session not already covered by sessions that started earlier.
    """
    start = col("session_start")
    end = col("session_end")
    day = col("usage_date")
    interval_start = col("since")
    interval_end = col("until")
    covered_until = col("covered_until")
    preceding_window = (
        Window.partitionBy("member_id", "usage_date")
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.filter(all_not_null("member_id") & (end > start))
        .withColumn("day_no", explode(date_range(start.cast("date"), end.cast("date"))))
        .withColumn("usage_date", date_from_unix_date("day_no"))
        .groupBy(
            "member_id", "usage_date", greatest(start, start_of_day(day)).alias("since")
        )
        .agg(F.max(least(end, start_of_day(day + 1))).alias("until"))
        .withColumn("covered_until", F.max(interval_end).over(preceding_window))
        .withColumn("opens_visit", ~is_true(interval_start <= covered_until))
        .withColumn("since", greatest(interval_start, covered_until))
        .filter(interval_end > interval_start)
    )
