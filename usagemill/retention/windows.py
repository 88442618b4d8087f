"""Retention window definitions and per-member activity flags.

Retention is point-in-time: day 7 means some activity on days 6 to 8, not any activity up to then.
Any row of `daily_metrics` counts as activity, regardless of its metric values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bool_or, col

from usagemill.functions.columns import all_not_null
from usagemill.functions.dates import date_literal
from usagemill.functions.day_bits import any_day_between, day_bit, day_block


@dataclass(frozen=True)
class RetentionWindow:
    """An inclusive range of days, `first` to `last`, after a start date, reported as `day`."""

    day: int
    first: int
    last: int

    @property
    def flag(self) -> str:
        """Name of the boolean column for whether a member was active in the window."""
        return f"in_d{self.day}"

    @property
    def active(self) -> str:
        """Name of the active member count column."""
        return f"active_d{self.day}"

    @property
    def rate(self) -> str:
        """Name of the retention rate column."""
        return f"retention_d{self.day}"

    def holds(self, days_after_start: Column) -> Column:
        """Check whether a day offset falls within the window."""
        return days_after_start.between(self.first, self.last)

    def is_hit(self, start_date: Column) -> Column:
        """Check whether a row's `block` and `days` bitmask include a date in the window."""
        return any_day_between(
            "block", "days", start_date + self.first, start_date + self.last
        )

    def has_ended(self, today: date | None, start_col: str = "signup_date") -> Column:
        """Check whether the window has ended as of `today`, so that its outcome is known."""
        return col(start_col) + self.last <= date_literal(today)


# Standard windows around days 7, 30 and 90. Both bounds are inclusive.
DAY_7 = RetentionWindow(7, first=6, last=8)
DAY_30 = RetentionWindow(30, first=28, last=32)
DAY_90 = RetentionWindow(90, first=88, last=92)
WINDOWS = (DAY_7, DAY_30, DAY_90)


def build_activity_masks(daily_metrics: DataFrame) -> DataFrame:
    """Aggregate active dates into a `days` bitmask per member and calendar `block`."""
    return (
        daily_metrics.filter(all_not_null("member_id", "metric_date"))
        .groupBy("member_id", day_block("metric_date").alias("block"))
        .agg(bit_or(day_bit("metric_date")).alias("days"))
    )


def flag_windows(
    start_dates_df: DataFrame,
    masks_df: DataFrame,
    group_cols: Sequence[str],
    start_col: str = "signup_date",
    windows: Sequence[RetentionWindow] = WINDOWS,
) -> DataFrame:
    """Flag activity in each window after any start date, per member and `group_cols`.

    `masks_df` comes from `build_activity_masks`, so each start date joins to at most one row per
    64 days of member history, regardless of activity volume. Members with no activity or no start
    date are kept but not flagged.
    """
    return (
        start_dates_df.select(*dict.fromkeys(["member_id", *group_cols, start_col]))
        .distinct()
        .join(masks_df, "member_id", "left")
        .groupBy("member_id", *group_cols)
        .agg(
            *(
                bool_or(window.is_hit(col(start_col))).alias(window.flag)
                for window in windows
            )
        )
    )
