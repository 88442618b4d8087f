"""Feature adoption journeys: time to adopt, funnel conversion and return rates."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    count_if,
    datediff,
    get,
    lit,
    posexplode,
    when,
)

from usagemill.adoption.weekly import (
    MEMBER_FEATURE_KEY,
    dated_events,
    first_use,
    build_usage_day_masks,
)
from usagemill.functions.columns import coalesce_zero
from usagemill.functions.dates import week_start
from usagemill.functions.day_bits import (
    BLOCK_DAYS,
    day_bit,
    day_block,
    extract_day_mask,
)
from usagemill.functions.ratios import ratio
from usagemill.members import FIRST_WEEK_DAYS, get_known_signups
from usagemill.operators.quantiles import quantile, with_cumulative_counts
from usagemill.retention.windows import WINDOWS, RetentionWindow

FUNNEL_STEPS = ("open", "start", "complete", "share")
FUNNEL_DAYS = 7


def compute_time_to_adopt(events: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the distribution of days from signup to first use for each feature.

    Members whose first use predates their signup are counted separately in `before_signup`.
    """
    days_to_adopt = datediff("first_event_date", "signup_date")
    delay, count = col("delay"), col("count")
    histogram = (
        first_use(dated_events(events))
        .join(get_known_signups(members), "member_id")
        .groupBy("feature", when(days_to_adopt >= 0, days_to_adopt).alias("delay"))
        .count()
    )
    adopters = coalesce_zero(F.sum(when(delay.isNotNull(), count)))
    return (
        with_cumulative_counts(histogram, ["feature"], "delay")
        .groupBy("feature")
        .agg(
            (F.sum(count) - adopters).alias("before_signup"),
            adopters.alias("adopters"),
            coalesce_zero(F.sum(when(delay < FIRST_WEEK_DAYS, count))).alias(
                "first_week_adopters"
            ),
            ratio(F.sum(delay * count), adopters).alias("mean_days"),
            quantile("delay", 50).alias("median_days"),
            quantile("delay", 90).alias("p90_days"),
        )
    )


def compute_return_rates(
    events: DataFrame, windows: Sequence[RetentionWindow] = WINDOWS
) -> DataFrame:
    """Compute adopter return rates in each retention window, by feature and adoption week."""
    adopted_on = col("adopted_on")
    windows_by_col = {f"returned_d{window.day}": window for window in windows}
    return (
        build_usage_day_masks(dated_events(events))
        .withColumn(
            "adopted_on",
            F.min("first_day").over(Window.partitionBy(*MEMBER_FEATURE_KEY)),
        )
        .groupBy(*MEMBER_FEATURE_KEY, adopted_on)
        .agg(
            *(
                bool_or(window.is_hit(adopted_on)).alias(name)
                for name, window in windows_by_col.items()
            )
        )
        .groupBy("feature", week_start(adopted_on).alias("adoption_week"))
        .agg(
            F.count("*").alias("adopters"),
            *(count_if(name).alias(name) for name in windows_by_col),
        )
        .withColumns(
            {
                f"return_d{window.day}": ratio(name, "adopters")
                for name, window in windows_by_col.items()
            }
        )
    )


def compute_funnel(
    events: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    within_days: int = FUNNEL_DAYS,
) -> DataFrame:
    """Compute member counts and step-to-step `conversion` for each feature's funnel.

    A member's conversion window spans `within_days` days from the earliest date of their first
    step. Each subsequent step must occur on or after the date of the previous step.
    """
    if not 0 < within_days < BLOCK_DAYS:
        raise ValueError(f"A funnel lasts from 1 to {BLOCK_DAYS - 1} days")
    mask_cols = [f"step_{index}" for index in range(len(steps))]
    journeys = _build_step_day_masks(events, dict(zip(mask_cols, steps)), within_days)
    for prev_col, next_col in pairwise(mask_cols):
        # `x | -x` sets every bit from the lowest set bit upward, selecting the day the previous
        # step was reached and all later days.
        eligible_days = col(prev_col).bitwiseOR(-col(prev_col))
        journeys = journeys.withColumn(
            next_col, col(next_col).bitwiseAND(eligible_days)
        )

    step_counts = array(*(count_if(col(mask_col) != 0) for mask_col in mask_cols))
    position = col("position")
    return (
        journeys.groupBy("feature")
        .agg(step_counts.alias("reached"))
        .select("*", posexplode("reached").alias("position", "members"))
        .select(
            "feature",
            (position + 1).alias("step_no"),
            get(lit(list(steps)), position).alias("event_name"),
            "members",
            ratio("members", get("reached", position - 1)).alias("conversion"),
        )
    )


def _build_step_day_masks(
    events: DataFrame, steps_by_col: dict[str, str], within_days: int
) -> DataFrame:
    """Build a bitmask of each step's event days in the conversion window, per member and feature."""
    step_names = list(steps_by_col.values())
    event_name = col("event_name")
    event_date = col("event_date")
    entered_on = col("entered_on")
    block_masks = (
        bit_or(when(event_name == step, day_bit(event_date))).alias(mask_col)
        for mask_col, step in steps_by_col.items()
    )
    funnel_masks = (
        coalesce_zero(
            bit_or(extract_day_mask("block", mask_col, entered_on, within_days))
        ).alias(mask_col)
        for mask_col in steps_by_col
    )
    return (
        dated_events(events)
        .filter(event_name.isin(step_names))
        .groupBy(*MEMBER_FEATURE_KEY, day_block(event_date).alias("block"))
        .agg(
            F.min(when(event_name == step_names[0], event_date)).alias("entered_on"),
            *block_masks,
        )
        .withColumn(
            "entered_on",
            F.min(entered_on).over(Window.partitionBy(*MEMBER_FEATURE_KEY)),
        )
        .filter(entered_on.isNotNull())
        .groupBy(*MEMBER_FEATURE_KEY)
        .agg(*funnel_masks)
    )
