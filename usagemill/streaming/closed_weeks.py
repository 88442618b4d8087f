"""Publish final weekly user counts per feature, exactly once for each week.

With a watermark, lateness depends on when Spark processes an event. Here it is determined by the
event's `loaded_at`, so the result does not depend on micro-batch boundaries.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest

from usagemill.adoption.weekly import ADOPTION_KEY, dated_events, with_event_week
from usagemill.functions.columns import is_true
from usagemill.functions.dates import date_literal, week_start
from usagemill.parallel import run_concurrently
from usagemill.sources.schemas import FEATURE_EVENTS
from usagemill.storage.versioned import VersionedTable
from usagemill.streaming.job import StreamJob

# A week closes this many days after it starts: the week itself plus a one-week grace period.
OPEN_DAYS = 14


class ClosedWeeksStore:
    """Stores the `published` weeks and the `late_events` that arrived after their week closed.

    Events must arrive in `loaded_at` order. An out-of-order event whose week is already published
    is also routed to `late_events`.
    """

    def __init__(self, spark: SparkSession, folder: str, open_days: int = OPEN_DAYS):
        def open_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, f"{folder}/{name}", schema)

        key_ddl = "week_start date, feature string"
        self.published = open_table(
            "closed_weeks", f"{key_ddl}, unique_users long, n_events long"
        )
        self.late_events = open_table("late_events", FEATURE_EVENTS.ddl)
        self._open_weeks = open_table(
            "open_weeks", f"{key_ddl}, member_id long, n_events long"
        )
        self._last_closed = open_table("last_closed_week", "week_start date")
        self._open_days = open_days

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Process one micro-batch and publish the weeks that it closes."""
        prev_version = version - 1
        cutoff_at_load = week_start(col("loaded_at").cast("date") - self._open_days)
        cutoffs_df = self._last_closed.read(prev_version).union(
            batch_df.select(cutoff_at_load)
        )
        self._last_closed.replace(
            cutoffs_df.agg(F.max("week_start").alias("week_start")), version
        )
        prev_cutoff = self._closed_through(prev_version)
        new_cutoff = self._closed_through(version)

        events = with_event_week(dated_events(batch_df))
        is_late = _is_closed(greatest(cutoff_at_load, date_literal(prev_cutoff)))
        on_time_groups = events.filter(~is_late).groupBy(*ADOPTION_KEY, "member_id")
        batch_counts_df = on_time_groups.agg(count("*").alias("n_events"))
        pending_df = self._open_weeks.read(prev_version).unionByName(batch_counts_df)
        is_closing = _is_closed(date_literal(new_cutoff))

        def update_open_weeks() -> None:
            if new_cutoff == prev_cutoff:
                self._open_weeks.append(batch_counts_df, version)
            else:
                self._open_weeks.replace(pending_df.filter(~is_closing), version)

        run_concurrently(
            batch_df.sparkSession,
            update_open_weeks,
            lambda: self.late_events.append(events.filter(is_late), version),
        )
        if new_cutoff != prev_cutoff:
            closed_groups = pending_df.filter(is_closing).groupBy(*ADOPTION_KEY)
            unique_users = count_distinct("member_id").alias("unique_users")
            self.published.append(
                closed_groups.agg(unique_users, F.sum("n_events").alias("n_events")),
                version,
            )

    def _closed_through(self, version: int) -> date | None:
        row = self._last_closed.read(version).first()
        return row and row["week_start"]


def closed_weeks_job(events: DataFrame, folder: str) -> StreamJob:
    """Append each week's unique user and event counts per feature once the week has closed."""
    store = ClosedWeeksStore(events.sparkSession, folder)
    return StreamJob(events, folder, store.apply, store.published)


def _is_closed(last_closed_week: Column) -> Column:
    return is_true(col("week_start") <= last_closed_week)
