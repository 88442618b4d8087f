"""Maintain a table with the latest record for each member."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from usagemill.functions.columns import all_not_null
from usagemill.members import SEGMENT_COLUMNS
from usagemill.storage.versioned import VersionedTable

_SCHEMA = (
    "member_id long, plan_type string, acquisition_channel string, signup_date date,"
    " loaded_at timestamp_ntz, first_loaded_at timestamp_ntz"
)


class MemberStore:
    """A table of each member's latest record and first load timestamp.

    Ties on `loaded_at` are broken by signup date, plan and channel, with nulls ranked lowest.
    This is a total order, so upserts are idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, f"{folder}/members_latest", _SCHEMA, ["member_id"]
        )

    def upsert(self, members: DataFrame) -> None:
        """Upsert a batch of raw member records. Only members in the batch are written."""
        valid_members = members.filter(all_not_null("member_id"))
        incoming = _latest(
            valid_members.withColumn("first_loaded_at", col("loaded_at"))
        )
        # Superseded rows never outrank current ones, so the history needs no deduplication first.
        existing = self.table.history().select(*self.table.columns)
        self.table.upsert(
            _latest(
                existing.join(incoming, "member_id", "left_semi").unionByName(incoming)
            )
        )

    def erase(self, members: DataFrame) -> list[str]:
        """Delete `members` and return the folders from earlier runs that may still contain them."""
        self.table.replace(self.table.read().join(members, "member_id", "left_anti"))
        return self.table.remove_own_superseded()


def _latest(member_records: DataFrame) -> DataFrame:
    return (
        member_records.groupBy("member_id")
        .agg(
            F.max(struct("loaded_at", "signup_date", *SEGMENT_COLUMNS)).alias("latest"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .select("member_id", "latest.*", "first_loaded_at")
    )
