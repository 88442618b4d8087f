"""Pairwise feature metrics: co-usage and adoption transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    collect_set,
    datediff,
    lead,
    lit,
)

from usagemill.adoption.weekly import dated_events, first_use, with_event_week
from usagemill.operators.pair_sums import compute_pair_sums
from usagemill.storage.workspace import materialize


def co_usage(events: DataFrame) -> DataFrame:
    """Compute co-occurrence counts, Jaccard index and lift for feature pairs by member-week."""
    # Add a null sentinel to every basket so the same pass also yields the marginal counts:
    # (feature, null) counts that feature's member-weeks and (null, null) counts all member-weeks.
    basket = array_append(collect_set("feature"), lit(None).cast("string"))
    baskets = (
        with_event_week(dated_events(events))
        .groupBy("member_id", "week_start")
        .agg(basket.alias("features"))
    )
    pair_counts = materialize(
        compute_pair_sums(baskets, {"weeks": lit(1)}, "features"), "co-usage"
    )
    marginals = pair_counts.filter(col("right_item").isNull()).drop("right_item")
    total_weeks = marginals.filter(col("left_item").isNull()).select("weeks").scalar()

    weeks_both = col("weeks_both")
    weeks_a = col("weeks_a")
    weeks_b = col("weeks_b")
    return (
        pair_counts.toDF("feature_a", "feature_b", "weeks_both")
        .filter(col("feature_a") < col("feature_b"))
        .join(marginals.toDF("feature_a", "weeks_a"), "feature_a")
        .join(marginals.toDF("feature_b", "weeks_b"), "feature_b")
        .select(
            "feature_a",
            "feature_b",
            weeks_both,
            weeks_a,
            weeks_b,
            (weeks_both / (weeks_a + weeks_b - weeks_both)).alias("jaccard"),
            (
                weeks_both.cast("double")
                * total_weeks
                / (weeks_a.cast("double") * weeks_b)
            ).alias("lift"),
        )
    )


def compute_adoption_transitions(events: DataFrame) -> DataFrame:
    """Compute the member count, share and mean gap in days for each feature-to-feature transition.

    Each feature adopted on a date is paired with every feature adopted on the member's next
    adoption date.
    """
    member_window = Window.partitionBy("member_id").orderBy("first_event_date")
    gap_days = datediff(
        lead("first_event_date").over(member_window), "first_event_date"
    )
    transitions = (
        first_use(dated_events(events))
        .repartition("member_id")
        .groupBy("member_id", "first_event_date")
        .agg(collect_list("feature").alias("adopted"))
        .select(
            "adopted",
            lead("adopted").over(member_window).alias("next"),
            gap_days.alias("gap"),
        )
        .filter(col("next").isNotNull())
    )
    member_count = col("members")
    pair_sums = compute_pair_sums(
        transitions, {"members": lit(1), "gap_days": col("gap")}, "adopted", "next"
    )
    return pair_sums.select(
        col("left_item").alias("from_feature"),
        col("right_item").alias("to_feature"),
        member_count,
        (col("gap_days") / member_count).alias("mean_gap_days"),
        (
            member_count / F.sum(member_count).over(Window.partitionBy("left_item"))
        ).alias("share"),
    )
