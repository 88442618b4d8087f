"""Exact active user counts from app sessions. Each session is attributed to its start date.

Both metrics avoid a `count_distinct` per period. A member's previous and next active days are
enough to count them exactly once in any period, which turns distinct counts into plain sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from usagemill.functions.columns import coalesce_zero
from usagemill.functions.dates import date_range, month_start, week_start
from usagemill.functions.ratios import ratio
from usagemill.operators.date_sets import (
    collect_member_dates,
    explode_with_adjacent_days,
)

TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}

_PERIOD_STARTS = {"day": col, "week": week_start, "month": month_start}


def count_calendar_active_users(sessions: DataFrame) -> DataFrame:
    """Count distinct members with a session in each calendar day, week and month."""
    first_in_period_counts = [
        count_if(~period_start("day").eqNullSafe(period_start("previous_day"))).alias(
            f"{grain}_users"
        )
        for grain, period_start in _PERIOD_STARTS.items()
    ]
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("day").alias("period_start"),
            col(f"{grain}_users").alias("users"),
        )
        for grain, period_start in _PERIOD_STARTS.items()
    ]
    return (
        _build_session_date_sets(sessions)
        .groupBy("day")
        .agg(*first_in_period_counts)
        .select(inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("users").alias("active_users"))
    )


def count_rolling_active_users(sessions: DataFrame) -> DataFrame:
    """Count distinct members over the trailing 1, 7 and 30 days for each date, with no gaps."""
    max_window_days = max(TRAILING_DAYS.values())
    # An active day counts until the member's next active day or until it leaves the longest window.
    last_covered = least(col("next_day") - 1, col("day") + (max_window_days - 1))
    intervals = (
        _build_session_date_sets(sessions)
        .groupBy("day", last_covered.alias("last_covered"))
        .count()
    )

    def count_users_in_window(days: int) -> Column:
        is_in_window = col("day_no") - unix_date("day") < days
        return F.sum(when(is_in_window, col("count")))

    counts = (
        intervals.withColumn("day_no", explode(date_range("day", "last_covered")))
        .groupBy("day_no")
        .agg(
            *(
                count_users_in_window(days).alias(name)
                for name, days in TRAILING_DAYS.items()
            )
        )
    )
    date_spine = (
        intervals.filter(col("count") > 0)
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .select(explode(date_range("first", "last")).alias("day_no"))
    )
    return (
        date_spine.join(counts, "day_no", "left")
        .select(
            date_from_unix_date("day_no").alias("report_date"),
            *(coalesce_zero(name).alias(name) for name in TRAILING_DAYS),
        )
        .withColumn("dau_mau_ratio", ratio("dau", "mau"))
    )


def _build_session_date_sets(sessions: DataFrame) -> DataFrame:
    return explode_with_adjacent_days(
        collect_member_dates(sessions, col("session_start").cast("date"))
    )
