"""Streaming jobs that maintain the adoption tables. Late events are never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    size,
    struct,
)

from usagemill.adoption.weekly import MEMBER_FEATURE_KEY, dated_events
from usagemill.functions.columns import all_not_null
from usagemill.functions.day_bits import blocks_between, day_block
from usagemill.members import FIRST_WEEK_DAYS
from usagemill.plans.adoption_store import AdoptionStore
from usagemill.storage.versioned import VersionedTable
from usagemill.streaming.job import StreamJob

_FIRST_USE_SCHEMA = "member_id long, feature string, first_event_date date, last_event_date date, n_events long"
_ACTIVATION_SCHEMA = (
    "member_id long, signup_date date, activated_on date, n_features long"
)


def adoption_job(events: DataFrame, folder: str) -> StreamJob:
    """Maintain the weekly adoption table, correcting earlier weeks as late events arrive.

    Each micro-batch is merged as an incremental load, so the only state is the store's week
    bitmasks.
    """
    store = AdoptionStore(events.sparkSession, folder)
    return StreamJob(
        events.select(*MEMBER_FEATURE_KEY, "event_date"),
        folder,
        store.merge,
        store.table,
    )


def first_use_job(events: DataFrame, folder: str) -> StreamJob:
    """Maintain the first event date, last event date and event count per member and feature."""
    spark = events.sparkSession
    table = VersionedTable(
        spark, f"{folder}/feature_use", _FIRST_USE_SCHEMA, MEMBER_FEATURE_KEY
    )
    feature_usage_df = (
        dated_events(events)
        .groupBy(*MEMBER_FEATURE_KEY)
        .agg(
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
            count("*").alias("n_events"),
        )
    )
    return StreamJob(feature_usage_df, folder, table.upsert, table)


def activation_job(members: DataFrame, events: DataFrame, folder: str) -> StreamJob:
    """Maintain each signup's activation date and distinct feature count for its first week.

    Either stream may lag the other by any amount. Both are aggregated into one state entry per
    member and calendar block of signup dates, and each event is exploded to every block that could
    contain a matching signup date. The size of an entry is therefore bounded by the block length
    and the number of features, regardless of event volume.
    """
    spark = members.sparkSession
    signup_key = ["member_id", "signup_date"]
    table = VersionedTable(
        spark, f"{folder}/signup_activation", _ACTIVATION_SCHEMA, signup_key
    )
    max_day_offset = FIRST_WEEK_DAYS - 1
    event_date = col("event_date")
    signups_df = members.filter(all_not_null(*signup_key)).select(
        *signup_key, day_block("signup_date").alias("block")
    )
    usage_df = dated_events(events).select(
        "member_id",
        explode(blocks_between(event_date - max_day_offset, event_date)).alias("block"),
        struct("event_date", "feature").alias("use"),
    )

    def is_in_first_week(event: Column) -> Column:
        return datediff(event["event_date"], "signup_date").between(0, max_day_offset)

    activations_df = (
        signups_df.unionByName(usage_df, allowMissingColumns=True)
        .groupBy("member_id", "block")
        .agg(
            collect_set("signup_date").alias("signups"),
            collect_set("use").alias("uses"),
        )
        .withColumn("signup_date", explode("signups"))
        .withColumn("early", F.filter("uses", is_in_first_week))
        .filter(size("early") > 0)
        .select(
            *signup_key,
            array_min("early.event_date").alias("activated_on"),
            size(array_distinct("early.feature")).alias("n_features"),
        )
    )
    return StreamJob(activations_df, folder, table.upsert, table)
