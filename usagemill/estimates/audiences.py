"""Approximate distinct member counts using mergeable sketches.

Only the sketches, which are bounded in size, are shuffled rather than individual member rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
    when,
)

from usagemill.adoption.weekly import filter_attributed_events, dated_events
from usagemill.functions.columns import all_not_null
from usagemill.functions.dates import month_start, week_start
from usagemill.storage.workspace import materialize

# Base-2 logarithms of the sketch sizes. A HyperLogLog sketch uses at most 16 kB with about 0.8%
# error; a theta sketch, which also supports intersection, uses at most 64 kB with about 1.1% error.
HLL_PRECISION = 14
THETA_PRECISION = 13

ROLLING_WINDOW_DAYS = (7, 30, 90)

_FEATURES_PER_GROUP = 64


def build_daily_feature_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of member IDs per feature and day."""
    return dated_events(events).groupBy("feature", "event_date").agg(_member_sketch())


def estimate_feature_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time users per feature from the daily sketches alone."""
    period_starts = {
        "week": week_start("event_date"),
        "month": month_start("event_date"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("feature", "sketch", inline(array(*periods)))
        .groupBy("feature", "grain", "period_start")
        .agg(_estimate_cardinality(hll_union_agg("sketch")).alias("approx_users"))
    )


def estimate_rolling_active_members(
    daily_metrics: DataFrame, window_sizes: Sequence[int] = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Estimate active members over each trailing window, for every date with activity.

    Dates are partitioned into blocks of the window size, so each window is a prefix of its own
    block plus a suffix of the previous block. Both are cumulative unions, so each sketch is merged
    twice instead of once for every window that contains it.
    """
    day_no = unix_date("report_date")
    window_days = col("window_days")
    is_from_previous_block = col("carried") == 1
    block_window = Window.partitionBy(
        window_days, floor(day_no / window_days) + col("carried")
    )
    block_offset = pmod(day_no, window_days)
    prefix_sketch = hll_union_agg(when(~is_from_previous_block, col("sketch"))).over(
        block_window.orderBy(block_offset)
    )
    suffix_sketch = hll_union_agg(when(is_from_previous_block, col("sketch"))).over(
        block_window.orderBy(block_offset.desc()).rangeBetween(
            Window.unboundedPreceding, -1
        )
    )
    return (
        daily_metrics.filter(all_not_null("member_id", "metric_date"))
        .groupBy(col("metric_date").alias("report_date"))
        .agg(_member_sketch())
        .withColumn("window_days", explode(lit(list(window_sizes))))
        .withColumn("carried", explode(lit([0, 1])))
        .withColumn(
            "merged",
            hll_union(prefix_sketch, suffix_sketch, allowDifferentLgConfigK=True),
        )
        .filter(~is_from_previous_block)
        .select(
            "report_date",
            window_days,
            _estimate_cardinality(col("merged")).alias("approx_members"),
        )
    )


def estimate_feature_overlap(events: DataFrame) -> DataFrame:
    """Estimate how many members used either feature and both features, for each feature pair.

    Events are first aggregated to one theta sketch per feature, so the self-join only produces the
    pairs in the result. Features are hashed into small buckets and joined on the bucket pair, so
    a sketch is shuffled once per bucket pair rather than once per feature pair.
    """
    sketch = theta_sketch_agg("member_id", THETA_PRECISION).alias("sketch")
    feature_sketches = materialize(
        filter_attributed_events(events).groupBy("feature").agg(sketch), "audiences"
    )
    n_buckets = feature_sketches.count() // _FEATURES_PER_GROUP + 1
    bucket_id = pmod(F.hash("feature"), lit(n_buckets))
    replicated = feature_sketches.select(
        "*", bucket_id, explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    join_keys = ["group_a", "group_b"]
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", THETA_PRECISION)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        replicated.toDF("feature_a", "sketch_a", *join_keys)
        .join(
            replicated.toDF("feature_b", "sketch_b", *reversed(join_keys)).hint(
                "merge"
            ),
            join_keys,
        )
        .filter("feature_a < feature_b")
        .select(
            "feature_a",
            "feature_b",
            union_size.alias("approx_either"),
            least(intersection_size, union_size).alias("approx_both"),
        )
    )


def _member_sketch() -> Column:
    return hll_sketch_agg("member_id", HLL_PRECISION).alias("sketch")


def _estimate_cardinality(sketch: Column) -> Column:
    # The estimate of an unmerged sketch depends on insertion order. Union the sketch with itself
    # so that the estimate depends only on the set of members.
    return hll_sketch_estimate(hll_union(sketch, sketch))
