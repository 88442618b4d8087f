"""Maintain the adoption table incrementally."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bitwise_not, col, least, lit, when

from usagemill.adoption.weekly import (
    ADOPTION_KEY,
    ADOPTION_SCHEMA,
    MEMBER_FEATURE_KEY,
    count_users,
    explode_week_masks,
    build_usage_week_masks,
)
from usagemill.functions.columns import coalesce_zero
from usagemill.functions.day_bits import week_block
from usagemill.plans.build import ADOPTION_TABLE
from usagemill.plans.history import HistoryStore
from usagemill.storage.versioned import VersionedTable

# `first_week` is the week of first use as known at write time. If the row moved it earlier,
# `displaced_week` holds the previous value.
_WEEKS_SCHEMA = (
    "member_id long, feature string, weeks long, earliest date, latest date,"
    " first_week date, displaced_week date"
)


def open_adoption_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the adoption table stored in `folder`."""
    return VersionedTable(
        spark, f"{folder}/{ADOPTION_TABLE}", ADOPTION_SCHEMA, ADOPTION_KEY
    )


class AdoptionStore(HistoryStore):
    """An adoption table maintained by merging batches of events.

    Distinct counts are not additive, so the store also tracks each member's active weeks. Merges
    read that history and never rescan earlier raw events.
    """

    def __init__(self, spark: SparkSession, folder: str):
        history = VersionedTable(spark, f"{folder}/use_weeks", _WEEKS_SCHEMA)
        super().__init__(open_adoption_table(spark, folder), history)

    def merge(self, events: DataFrame, version: int | None = None) -> None:
        """Idempotently merge a batch of events, including late-arriving ones."""
        self._merge(events, partial(_find_new_weeks, events), version)

    def _folded(self, rows: DataFrame) -> DataFrame:
        grouped = rows.repartition(*MEMBER_FEATURE_KEY).groupBy(
            *MEMBER_FEATURE_KEY, week_block("earliest")
        )
        masks = grouped.agg(
            bit_or("weeks").alias("weeks"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
        return _with_first_week(masks.withColumn("known_first", lit(None).cast("date")))

    def _counted(self, rows: DataFrame) -> DataFrame:
        return count_users(explode_week_masks(rows))

    def _adjusted(self, new_rows: DataFrame) -> DataFrame:
        new_to_repeat_deltas = new_rows.filter(
            col("displaced_week").isNotNull()
        ).select("displaced_week", "feature", lit(0), lit(-1), lit(1))
        return self.table.plus(self._counted(new_rows).union(new_to_repeat_deltas))


def _find_new_weeks(events: DataFrame, existing: DataFrame) -> DataFrame:
    # Events with a null date have no week bit, so assign a placeholder bit.
    incoming = build_usage_week_masks(events).fillna({"weeks": 1})
    existing = existing.select(
        *MEMBER_FEATURE_KEY,
        col("weeks").alias("known_weeks"),
        col("earliest").alias("since"),
    )
    is_same_block = week_block("earliest").eqNullSafe(week_block("since"))
    known_weeks = coalesce_zero(bit_or(when(is_same_block, col("known_weeks"))))
    joined = (
        incoming.repartition(*MEMBER_FEATURE_KEY)
        .join(existing, list(MEMBER_FEATURE_KEY), "left")
        .groupBy(*incoming.columns)
        .agg(known_weeks.alias("known_weeks"), F.min("since").alias("known_first"))
    )
    new_weeks = col("weeks").bitwiseAND(bitwise_not("known_weeks"))
    return _with_first_week(joined.withColumn("weeks", new_weeks).filter("weeks != 0"))


def _with_first_week(masks: DataFrame) -> DataFrame:
    earliest = col("earliest")
    known_first = col("known_first")
    first_week = least(
        F.min(earliest).over(Window.partitionBy(*MEMBER_FEATURE_KEY)), known_first
    )
    is_earlier_first_use = (earliest == col("first_week")) & (earliest < known_first)
    return masks.withColumn("first_week", first_week).withColumn(
        "displaced_week", when(is_earlier_first_use, known_first)
    )
