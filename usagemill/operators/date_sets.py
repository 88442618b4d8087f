"""Sorted distinct dates per member, for analyzing gaps, reactivations and streaks.

A set stores each date once, so its size is bounded by the date range regardless of how many rows a
member has, and dates are deduplicated before the shuffle. A single aggregation therefore replaces
the usual `distinct` followed by a window, which shuffles twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
)

from usagemill.functions.columns import ColumnOrName, all_not_null


def collect_member_dates(
    df: DataFrame, date_col: ColumnOrName, *group_cols: str
) -> DataFrame:
    """Collect sorted, distinct, non-null dates into `days` per `member_id` and `group_cols`."""
    return (
        df.filter(all_not_null("member_id", *group_cols, date_col))
        .groupBy("member_id", *group_cols)
        .agg(sort_array(collect_set(date_col)).alias("days"))
    )


def explode_with_adjacent_days(date_sets: DataFrame) -> DataFrame:
    """Explode each set to one row per `day`, with `previous_day` and `next_day` (null if none)."""
    return (
        date_sets.select("*", posexplode("days").alias("position", "day"))
        .withColumn("previous_day", get("days", col("position") - 1))
        .withColumn("next_day", get("days", col("position") + 1))
        .drop("days", "position")
    )


def runs(date_sets: DataFrame, max_step: int) -> DataFrame:
    """Split each set into runs in which successive dates are at most `max_step` days apart.

    Returns one row per run with `first_day`, `last_day`, `n_days` and `previous_day`, which is the
    last day of the previous run or null.
    """
    n_dates = size("days")
    run_starts = F.filter(
        sequence(lit(0), n_dates - 1),
        lambda i: (i == 0) | (datediff(get("days", i), get("days", i - 1)) > max_step),
    )
    run_start = col("opening")
    next_run_start = coalesce(get("openings", col("run_no") + 1), n_dates)
    return (
        date_sets.withColumn("openings", run_starts)
        .select("*", posexplode_outer("openings").alias("run_no", "opening"))
        .select(
            "member_id",
            get("days", run_start).alias("first_day"),
            get("days", next_run_start - 1).alias("last_day"),
            (next_run_start - run_start).alias("n_days"),
            get("days", run_start - 1).alias("previous_day"),
        )
    )
