"""Rollups of the cohort table. Pooled rates are ratios of sums, never averages of rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    grouping,
    initcap,
    inline,
    lit,
    struct,
    when,
)

from usagemill.functions.columns import all_not_null, coalesce_zero
from usagemill.functions.ratios import (
    format_count,
    align_left,
    percent_label,
    align_right,
)
from usagemill.members import SEGMENT_COLUMNS
from usagemill.retention.cohorts import COHORT_COUNT_COLUMNS, with_rates
from usagemill.retention.windows import WINDOWS
from usagemill.sources.schemas import PLANS

HEATMAP_WEEKS = 20


def aggregate_cohorts(cohorts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate counts and rates by `group_cols`, excluding cohorts with a null in any of them.

    Without `group_cols`, always returns a single row covering all cohorts.
    """
    filtered_cohorts = (
        cohorts.filter(all_not_null(*group_cols)) if group_cols else cohorts
    )
    return with_rates(filtered_cohorts.groupBy(*group_cols).agg(*_sum_count_columns()))


def aggregate_by_segment(cohorts: DataFrame) -> DataFrame:
    """Return pooled retention at the `plan_channel`, `plan`, `channel` and `overall` levels."""
    plan, channel = (col(name) for name in SEGMENT_COLUMNS)
    by_plan = grouping(plan) == 0
    by_channel = grouping(channel) == 0
    level = (
        when(by_plan & by_channel, when(all_not_null(plan, channel), "plan_channel"))
        .when(by_plan, when(all_not_null(plan), "plan"))
        .when(all_not_null(channel), "channel")
    )
    segment_counts = cohorts.groupBy(*SEGMENT_COLUMNS).agg(*_sum_count_columns())
    subtotals = (
        segment_counts.groupingSets([[plan, channel], [plan], [channel]], plan, channel)
        .agg(level.alias("level"), *_sum_count_columns())
        .filter(all_not_null("level"))
    )
    grand_total = segment_counts.agg(*_sum_count_columns()).withColumn(
        "level", lit("overall")
    )
    totals = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return with_rates(totals.select("level", *SEGMENT_COLUMNS, *COHORT_COUNT_COLUMNS))


def aggregate_earliest_weeks(
    cohorts: DataFrame, n_weeks: int = HEATMAP_WEEKS
) -> DataFrame:
    """Return pooled retention for each of the `n_weeks` earliest signup weeks."""
    return (
        aggregate_cohorts(cohorts, "cohort_week").orderBy("cohort_week").limit(n_weeks)
    )


def build_heatmap_cells(cohorts: DataFrame, n_weeks: int = HEATMAP_WEEKS) -> DataFrame:
    """Build one labeled cell per window for each of the `n_weeks` earliest signup weeks."""
    cells = (
        struct(
            lit(window.day).alias("horizon_day"),
            col(window.rate).alias("retention"),
            col("cohort_week").cast("string").alias("week_label"),
            percent_label(window.active, "cohort_size").alias("cell_label"),
        )
        for window in WINDOWS
    )
    return aggregate_earliest_weeks(cohorts, n_weeks).select(
        "cohort_week", inline(array(*cells))
    )


def aggregate_by_plan(cohorts: DataFrame, plans: Sequence[str] = PLANS) -> DataFrame:
    """Return pooled retention for each of the given plans, omitting plans with no cohorts."""
    return aggregate_cohorts(cohorts.filter(col("plan_type").isin(*plans)), "plan_type")


def build_plan_curves(cohorts: DataFrame, plans: Sequence[str] = PLANS) -> DataFrame:
    """Return each plan's retention at day 0 (1.0 by definition) and in each window."""
    rates_by_day = {0: lit(1.0)} | {window.day: col(window.rate) for window in WINDOWS}
    curve_points = (
        struct(
            lit(day).alias("horizon_day"),
            initcap("plan_type").alias("plan_label"),
            rate.alias("retention"),
        )
        for day, rate in rates_by_day.items()
    )
    return aggregate_by_plan(cohorts, plans).select(
        "plan_type", inline(array(*curve_points))
    )


def format_cohort_labels(cohorts: DataFrame) -> DataFrame:
    """Format each cohort's metrics as report labels, padded for column alignment."""
    return cohorts.select(
        *SEGMENT_COLUMNS,
        col("cohort_week").cast("string").alias("week_label"),
        align_left(initcap("plan_type"), 10).alias("plan_label"),
        align_right(format_count("cohort_size"), 6).alias("size_label"),
        *(
            percent_label(window.active, "cohort_size", places=1).alias(
                f"d{window.day}_label"
            )
            for window in WINDOWS
        ),
    )


def _sum_count_columns() -> list[Column]:
    return [coalesce_zero(F.sum(name)).alias(name) for name in COHORT_COUNT_COLUMNS]
