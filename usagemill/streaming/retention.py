"""Incrementally update the cohort table from the activity stream."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, bit_or, col, lit, xxhash64

from usagemill.members import MEMBER_COLUMNS, with_cohort_week
from usagemill.plans.cohort_store import open_cohort_table
from usagemill.plans.history import HistoryStore, find_new_bits
from usagemill.retention.cohorts import COHORT_KEY, count_active, with_rates
from usagemill.retention.windows import WINDOWS, build_activity_masks
from usagemill.storage.commit_log import NO_VERSION, CommitLog
from usagemill.storage.versioned import VersionedTable
from usagemill.storage.workspace import materialize
from usagemill.streaming.job import StreamJob

_ACTIVITY_MASK_KEY = ("member_id", *COHORT_KEY)
_ACTIVITY_MASK_SCHEMA = "member_id long, plan_type string, acquisition_channel string, cohort_week date, windows int"


def retention_job(
    daily_metrics: DataFrame, members: DataFrame, folder: str
) -> StreamJob:
    """Build a job that updates the cohort table for static `members` from streaming activity."""
    writer = _ActivityMaskWriter(members, folder)
    activity = daily_metrics.select("member_id", "metric_date")
    return StreamJob(
        activity,
        folder,
        writer.merge,
        writer.table,
        initial_rows=writer.without_activity(),
    )


class _ActivityMaskWriter(HistoryStore):
    """Store a bitmask of each member's active retention windows instead of raw activity.

    Each micro-batch shuffles only its own members and applies their newly set bits to the table.
    A full recount happens only when the history is compacted or a run detects that the members
    have changed.
    """

    def __init__(self, members: DataFrame, folder: str):
        spark = members.sparkSession
        mask_table = VersionedTable(
            spark, f"{folder}/window_hits", _ACTIVITY_MASK_SCHEMA
        )
        super().__init__(open_cohort_table(spark, folder), mask_table)
        self._members = with_cohort_week(members)
        self._counted_members = CommitLog(spark, f"{folder}/counted_members")

    def without_activity(self) -> DataFrame:
        """Return the initial cohort table, with no activity recorded."""
        return self._counted(self.history.read(as_of=NO_VERSION))

    def merge(self, activity: DataFrame, version: int) -> None:
        """Merge one micro-batch of activity into the history and cohort tables."""
        # Materializing gives Spark size statistics, so it can broadcast the masks of a small batch.
        masks = materialize(build_activity_masks(activity), "activity")
        signup_date = col("signup_date")
        window_mask = sum(
            w.is_hit(signup_date).cast("int") * (1 << bit)
            for bit, w in enumerate(WINDOWS)
        )
        batch_df = self._members.join(masks, "member_id").select(
            *_ACTIVITY_MASK_KEY, window_mask.alias("windows")
        )

        def compute_delta(history_df: DataFrame) -> DataFrame:
            return find_new_bits(
                batch_df,
                history_df.join(masks, "member_id", "left_semi"),
                _ACTIVITY_MASK_KEY,
                "windows",
            )

        log = self._counted_members
        members_changed = (
            log.latest() == NO_VERSION
            or log.entry(log.latest())["sum"] != self._checksum
        )
        self._merge(masks, compute_delta, version, recount=members_changed)
        if members_changed and len(self.history.folders()) == 1:
            log.commit(version, sum=self._checksum)

    @cached_property
    def _checksum(self) -> str:
        return str(
            self._members.agg(
                F.sum(xxhash64(*MEMBER_COLUMNS).cast("decimal(38)"))
            ).first()[0]
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_ACTIVITY_MASK_KEY).agg(bit_or("windows").alias("windows"))

    def _counted(self, df: DataFrame) -> DataFrame:
        all_members = self._members.select(*_ACTIVITY_MASK_KEY, lit(0).alias("windows"))
        return with_rates(
            _count_active_from_masks(self._folded(all_members.unionByName(df)))
        )

    def _adjusted(self, delta_df: DataFrame) -> DataFrame:
        return with_rates(
            self.table.plus(
                _count_active_from_masks(delta_df).withColumn("cohort_size", lit(0))
            )
        )


def _count_active_from_masks(masks: DataFrame) -> DataFrame:
    flags = {w.flag: bit_get("windows", lit(bit)) == 1 for bit, w in enumerate(WINDOWS)}
    return count_active(masks.withColumns(flags))
