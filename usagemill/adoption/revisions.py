"""Reconstruct the adoption table's revision history without rerunning past weekly builds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from usagemill.adoption.weekly import (
    ADOPTION_COUNT_COLUMNS,
    ADOPTION_KEY,
    MEMBER_FEATURE_KEY,
    filter_attributed_events,
    with_event_week,
)
from usagemill.functions.columns import is_true
from usagemill.functions.dates import week_start


def build_revision_history(events: DataFrame) -> DataFrame:
    """Return every revision of each adoption row, effective from the load week `valid_from`.

    A member's usage week is counted when it is first loaded. It is reclassified at most once, from
    new to repeat, when an earlier week for the same member and feature arrives late. Each build's
    counts are the running sums of these deltas.
    """
    week = col("week_start")
    load_week = col("loaded")
    earlier_load_week = col("earlier_week_loaded")
    usage_window = Window.partitionBy(*MEMBER_FEATURE_KEY).orderBy(
        week.asc_nulls_last()
    )
    min_preceding_load = F.min(load_week).over(
        usage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_repeat = is_true(earlier_load_week <= load_week)
    deltas = array(
        _build_delta_struct(load_week, 1, week.isNotNull() & ~is_repeat, is_repeat),
        _build_delta_struct(
            when(earlier_load_week > load_week, earlier_load_week), 0, -1, 1
        ),
    )
    revision_window = Window.partitionBy(*ADOPTION_KEY).orderBy("valid_from")
    return (
        with_event_week(filter_attributed_events(events))
        .groupBy(*MEMBER_FEATURE_KEY, week)
        .agg(week_start(F.min("loaded_at")).alias("loaded"))
        .withColumn("earlier_week_loaded", when(week.isNotNull(), min_preceding_load))
        .select(*ADOPTION_KEY, inline(deltas))
        .filter(col("valid_from").isNotNull())
        .groupBy(*ADOPTION_KEY, "valid_from")
        .agg(*(F.sum(name).alias(name) for name in ADOPTION_COUNT_COLUMNS))
        .select(
            *ADOPTION_KEY,
            row_number().over(revision_window).alias("revision_no"),
            "valid_from",
            lead("valid_from").over(revision_window).alias("superseded_in"),
            *(
                F.sum(name).over(revision_window).alias(name)
                for name in ADOPTION_COUNT_COLUMNS
            ),
        )
    )


def _build_delta_struct(valid_from: Column, *deltas: Column | int) -> Column:
    delta_cols = (
        lit(delta).cast("int").alias(name)
        for delta, name in zip(deltas, ADOPTION_COUNT_COLUMNS)
    )
    return struct(valid_from.alias("valid_from"), *delta_cols)
