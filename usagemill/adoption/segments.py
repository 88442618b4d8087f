"""Feature adoption by member segment and subscription plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, row_number

from usagemill.adoption.rollups import TOP_FEATURES, feature_ranking_order
from usagemill.adoption.weekly import (
    ADOPTION_KEY,
    MEMBER_FEATURE_KEY,
    count_users,
    explode_weeks_with_first_week,
    use_days,
    build_usage_week_masks,
    with_event_week,
)
from usagemill.members import SEGMENT_COLUMNS, get_member_segments
from usagemill.parallel import compute_num_partitions
from usagemill.subscriptions.timeline import with_effective_plan


def compute_segment_adoption(
    events: DataFrame, members: DataFrame, segment_cols: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute weekly adoption grouped by the given segment columns of `members`.

    A member counts in every segment they belong to. Those missing from `members` count in the
    all-null segment.
    """
    week_masks = build_usage_week_masks(events).join(
        get_member_segments(members, segment_cols), "member_id", "left"
    )
    return count_users(explode_weeks_with_first_week(week_masks), segment_cols)


def get_top_features_per_segment(
    events: DataFrame,
    members: DataFrame,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
    k: int = TOP_FEATURES,
) -> DataFrame:
    """Return the top `k` features per segment, with their `share` of the segment's user-weeks."""
    segment_window = Window.partitionBy(*segment_cols)
    return (
        compute_segment_adoption(events, members, segment_cols)
        .groupBy(*segment_cols, "feature")
        .agg(F.sum("unique_users").alias("user_weeks"))
        .select(
            *segment_cols,
            row_number()
            .over(segment_window.orderBy(*feature_ranking_order()))
            .alias("feature_rank"),
            "feature",
            "user_weeks",
            (col("user_weeks") / F.sum("user_weeks").over(segment_window)).alias(
                "share"
            ),
        )
        .filter(col("feature_rank") <= k)
    )


def compute_plan_adoption(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count weekly users and new adopters by their subscription plan as of the event date.

    A member who changes plan mid-week can count as a user under both plans, but as a new adopter
    under only one.
    """
    # Size partitions by row count: daily usage rows compress so well that sizing by shuffle bytes
    # would leave each task with too many rows to sort.
    num_partitions = compute_num_partitions(events.sparkSession, events.count())
    daily_usage = with_effective_plan(
        use_days(events), subscriptions, "event_date", num_partitions
    )
    usage_window = Window.partitionBy(*MEMBER_FEATURE_KEY).orderBy(
        "week_start", "plan_type", "event_date"
    )
    unbounded_window = usage_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def matches_previous_row(col_name: str) -> Column:
        return col(col_name).eqNullSafe(lag(col_name).over(usage_window))

    flags = {
        "is_first": col("event_date") == F.min("event_date").over(unbounded_window),
        "is_counted": ~(
            matches_previous_row("week_start") & matches_previous_row("plan_type")
        ),
    }
    return (
        with_event_week(daily_usage)
        .withColumns(flags)
        .groupBy(*ADOPTION_KEY, "plan_type")
        .agg(
            count_if("is_counted").alias("unique_users"),
            count_if("is_first").alias("new_adopters"),
        )
    )
