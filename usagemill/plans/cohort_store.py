"""Maintain the cohort table incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, lit

from usagemill.members import MEMBER_COLUMNS
from usagemill.plans.build import COHORT_TABLE
from usagemill.plans.history import HistoryStore, find_new_bits
from usagemill.retention.cohorts import (
    COHORT_COUNT_COLUMNS,
    COHORT_KEY,
    COHORT_SCHEMA,
    build_cohort_flags,
    count_active,
    with_rates,
)
from usagemill.retention.windows import build_activity_masks
from usagemill.storage.versioned import VersionedTable

# Each row is either an activity bitmask (a member's active `days` within a `block`) or a member
# record (null `block`, with a single bit set in `days`).
_HISTORY_SCHEMA = (
    "member_id long, plan_type string, acquisition_channel string, signup_date date,"
    " block int, days long"
)
_HISTORY_KEY = (*MEMBER_COLUMNS, "block")


def open_cohort_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the cohort table stored in `folder`."""
    return VersionedTable(spark, f"{folder}/{COHORT_TABLE}", COHORT_SCHEMA, COHORT_KEY)


class CohortStore(HistoryStore):
    """A cohort table maintained by merging batches of members and activity.

    The store also tracks all member records and all active days, including those of unknown
    members, because a member record may arrive after its activity. A merge recomputes counts only
    for members with new data, before and after the batch, and applies the delta to their cohorts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        history = VersionedTable(spark, f"{folder}/member_activity", _HISTORY_SCHEMA)
        super().__init__(open_cohort_table(spark, folder), history)

    def merge(self, members: DataFrame, daily_metrics: DataFrame) -> None:
        """Idempotently merge a batch of members and daily metrics."""
        member_records = members.select(*MEMBER_COLUMNS, lit(1).alias("days"))
        incoming = member_records.unionByName(
            build_activity_masks(daily_metrics), allowMissingColumns=True
        )
        member_ids = daily_metrics.select("member_id").union(
            members.select("member_id")
        )
        self._merge(
            member_ids,
            lambda existing: find_new_bits(incoming, existing, _HISTORY_KEY, "days"),
        )

    def _folded(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*_HISTORY_KEY).agg(bit_or("days").alias("days"))

    def _counted(self, rows: DataFrame) -> DataFrame:
        return with_rates(_compute_cohort_counts(rows))

    def _adjusted(self, new_rows: DataFrame) -> DataFrame:
        existing = self._known(new_rows, self.table.version()).join(
            new_rows, "member_id", "left_semi"
        )
        negated_old_counts = _compute_cohort_counts(existing).withColumns(
            {name: -col(name) for name in COHORT_COUNT_COLUMNS}
        )
        new_counts = _compute_cohort_counts(
            existing.unionByName(new_rows.select(existing.columns))
        )
        return with_rates(self.table.plus(new_counts.unionByName(negated_old_counts)))


def _compute_cohort_counts(history: DataFrame) -> DataFrame:
    activity = history.filter("block IS NOT NULL").select("member_id", "block", "days")
    return count_active(build_cohort_flags(history.filter("block IS NULL"), activity))
