"""Forecast engagement levels with a Markov chain fitted to observed weekly transitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    element_at,
    explode,
    inline,
    lead,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
)

from usagemill.functions.columns import coalesce_zero, integer_divide
from usagemill.functions.dates import date_literal, week_start
from usagemill.functions.ratios import ratio
from usagemill.members import get_known_signups, with_cohort_week
from usagemill.operators.date_sets import collect_member_dates

# A week's level is ceil(active days / 2), capped at 3: 0, 1-2, 3-4 and 5-7 days.
STATES = ("idle", "light", "regular", "heavy")
IDLE = 0
FORECAST_WEEKS = 13

_LEVELS = range(len(STATES))


def count_weekly_transitions(
    members: DataFrame, daily_metrics: DataFrame, today: date | None
) -> DataFrame:
    """Count member-weeks, from signup through the last full week, by `level` and `next_level`.

    `next_level` is null in the last full week. Idle weeks between a member's active weeks are not
    expanded into rows; their transitions are derived from the length of each gap.
    """
    last_week = week_start(date_literal(today)) - 7
    week = col("week")
    level = col("level")
    next_level = col("next_level")
    gap = col("gap")
    member_window = Window.partitionBy("member_id").orderBy("week")

    def build_transition(
        source: Column | int, target: Column | int, weeks: Column | int
    ) -> Column:
        return struct(
            lit(source).alias("level"),
            lit(target).alias("next_level"),
            lit(weeks).cast("long").alias("weeks"),
        )

    transitions = when(
        gap > 0,
        array(
            build_transition(level, IDLE, 1),
            build_transition(IDLE, IDLE, gap - 1),
            build_transition(IDLE, next_level, 1),
        ),
    ).otherwise(array(build_transition(level, next_level, 1)))
    return (
        _compute_weekly_activity_levels(members, daily_metrics, last_week)
        .withColumn("next_level", lead(level).over(member_window))
        .withColumn(
            "gap", integer_divide(datediff(lead(week).over(member_window), week), 7) - 1
        )
        .select(inline(transitions))
        .groupBy("level", "next_level")
        .agg(F.sum("weeks").alias("weeks"))
    )


def forecast_states(transitions: DataFrame, n_weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Return the expected member count per state, from the last full week to `n_weeks` ahead.

    A state with no observed outgoing transitions or self-transitions is treated as absorbing.
    """
    next_level = col("next_level")

    def sum_weeks(level: int, condition: Column) -> Column:
        return coalesce_zero(
            F.sum(when((col("level") == level) & condition, col("weeks")))
        )

    def transition_probability(source: int, target: int) -> Column:
        probability = ratio(
            sum_weeks(source, next_level == target),
            sum_weeks(source, next_level.isNotNull()),
        )
        return coalesce(probability, lit(float(source == target)))

    def append_next_week(trajectory: Column, _: Column) -> Column:
        current_counts = element_at(trajectory, -1)
        transition_matrix = col("chances")
        next_counts = (
            sum(current_counts[i] * transition_matrix[i][j] for i in _LEVELS)
            for j in _LEVELS
        )
        return array_append(trajectory, array(*next_counts))

    markov_chain = transitions.agg(
        array(
            *(sum_weeks(i, next_level.isNull()).cast("double") for i in _LEVELS)
        ).alias("now"),
        array(
            *(array(*(transition_probability(i, j) for j in _LEVELS)) for i in _LEVELS)
        ).alias("chances"),
    )
    trajectory = aggregate(
        array_repeat(lit(0), n_weeks), array("now"), append_next_week
    )
    counts_by_state = map_from_arrays(lit(list(STATES)), "spread")
    return markov_chain.select(
        posexplode(trajectory).alias("weeks_ahead", "spread")
    ).select("weeks_ahead", explode(counts_by_state).alias("state", "expected_members"))


def _compute_weekly_activity_levels(
    members: DataFrame, daily_metrics: DataFrame, last_week: Column
) -> DataFrame:
    """Return each member's `level` for their active weeks, signup week and the last full week."""
    # The two boundary weeks come first in the array and are not counted as active days.
    days = concat(array("cohort_week", last_week), coalesce("days", array()))
    active_days = count_if(col("position") >= 2)
    level = least(integer_divide(active_days + 1, 2).cast("int"), lit(max(_LEVELS)))
    return (
        with_cohort_week(get_known_signups(members))
        .join(collect_member_dates(daily_metrics, "metric_date"), "member_id", "left")
        .select("member_id", "cohort_week", posexplode(days).alias("position", "day"))
        .withColumn("week", week_start("day"))
        .filter(col("week").between(col("cohort_week"), last_week))
        .groupBy("member_id", "week")
        .agg(level.alias("level"))
    )
