"""Approximate percentiles and heavy hitters using bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from usagemill.engagement.sessions import deduplicate_sessions, session_duration_seconds
from usagemill.functions.columns import all_not_null, integer_divide
from usagemill.functions.dates import month_start

PERCENTILES = (50, 90, 99)

# The relative rank error of an estimated percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

HEAVY_HITTER_SHARE = 0.001

# Merge sketches in two stages so that no single task has to read every partition's sketch.
_SKETCHES_PER_MERGE = 512


def estimate_session_percentiles(
    sessions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return exact valid-session counts and estimated duration percentiles per month and device."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(session_duration_seconds(), quantiles, RANK_ACCURACY)
    return (
        deduplicate_sessions(
            sessions.filter(col("session_end") >= col("session_start"))
        )
        .groupBy(month_start("session_start").alias("month_start"), "device_type")
        .agg(
            count("*").alias("n_sessions"),
            *(
                estimates[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find members with a large share of all events, without shuffling by member.

    Members with at least `min_share` of the events are always reported, and those below half of
    it never are. The sketch is sized to keep the count error under a fifth of that share.
    """
    max_items_tracked = lit(math.ceil(20 / min_share))
    report_threshold = 0.75 * min_share
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("member_id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    return (
        events.filter(all_not_null("member_id"))
        .select(
            "member_id",
            integer_divide(spark_partition_id(), _SKETCHES_PER_MERGE).alias("merge"),
        )
        .groupBy("merge")
        .agg(partial_sketch.alias("sketch"), count("*").alias("n_events"))
        # Unlike a global aggregation, grouping by a constant returns no rows for empty input.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n_events").alias("total_events"))
        .select(inline(top_k).alias("member_id", "approx_events"), "total_events")
        .filter(col("approx_events") >= report_threshold * col("total_events"))
    )
