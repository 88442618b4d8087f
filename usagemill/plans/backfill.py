"""Backfill a range of weeks in a published fact table, leaving other weeks unchanged."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest

from usagemill.adoption.weekly import compute_weekly_adoption
from usagemill.functions.columns import is_true
from usagemill.functions.dates import date_literal
from usagemill.plans.build import ADOPTION_TABLE, COHORT_TABLE
from usagemill.retention.cohorts import build_retention_cohorts
from usagemill.retention.windows import WINDOWS
from usagemill.storage.warehouse import Warehouse


def in_week_range(week_col: str, first_week: date, last_week: date) -> Column:
    """Return whether `week_col` is between two Mondays, inclusive. Nulls evaluate to false."""
    if first_week.weekday() or last_week.weekday() or first_week > last_week:
        raise ValueError(
            f"Expected two Mondays in order, not {first_week} and {last_week}"
        )
    return is_true(
        col(week_col).between(date_literal(first_week), date_literal(last_week))
    )


def backfill_adoption(
    warehouse: Warehouse, events: DataFrame, first_week: date, last_week: date
) -> None:
    """Rebuild a range of weeks in the adoption table, deriving first use from all events."""
    in_range = in_week_range("week_start", first_week, last_week)
    # Later events are irrelevant, and earlier ones only indicate prior use. Clamping those to one
    # date collapses the history to one row per member and feature before the shuffle.
    relevant_events = events.filter(col("event_date") < date_literal(last_week) + 7)
    clamped_date = greatest("event_date", date_literal(first_week) - 1)
    rebuilt = compute_weekly_adoption(
        relevant_events.withColumn("event_date", clamped_date)
    )
    _replace_rows(warehouse, ADOPTION_TABLE, in_range, rebuilt)


def backfill_cohorts(
    warehouse: Warehouse,
    members: DataFrame,
    daily_metrics: DataFrame,
    first_week: date,
    last_week: date,
) -> None:
    """Rebuild the cohorts for a range of signup weeks, reading only the dates that affect them."""
    in_range = in_week_range("cohort_week", first_week, last_week)
    start_date = date_literal(first_week)
    end_date = date_literal(last_week) + 6
    horizon_days = max(window.last for window in WINDOWS)
    rebuilt = build_retention_cohorts(
        members.filter(col("signup_date").between(start_date, end_date)),
        daily_metrics.filter(
            col("metric_date").between(start_date, end_date + horizon_days)
        ),
    )
    _replace_rows(warehouse, COHORT_TABLE, in_range, rebuilt)


def _replace_rows(
    warehouse: Warehouse, table_name: str, in_range: Column, rebuilt: DataFrame
) -> None:
    """Replace the rows matching `in_range` by republishing the whole table.

    A full rewrite is cheap because the table has one row per week and group, not per member.
    """
    version = warehouse.version(table_name)
    unchanged = warehouse.read(table_name, version).filter(~in_range)
    warehouse.publish(
        unchanged.unionByName(rebuilt.filter(in_range)), table_name, replacing=version
    )
