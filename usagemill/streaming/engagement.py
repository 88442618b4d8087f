"""Streaming jobs that maintain the engagement tables from the activity and session streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from usagemill.engagement.activity import SPELL_SCHEMA, SPELL_STEP_DAYS, spells
from usagemill.functions.columns import all_not_null
from usagemill.operators.date_sets import collect_member_dates
from usagemill.storage.versioned import VersionedTable
from usagemill.streaming.job import StreamJob
from usagemill.streaming.state import first_sightings


def daily_users_job(sessions: DataFrame, folder: str) -> StreamJob:
    """Maintain exact daily active user and session counts per device type."""
    key_cols = ["usage_date", "device_type"]
    table = VersionedTable(
        sessions.sparkSession,
        f"{folder}/daily_active_users",
        "usage_date date, device_type string, active_users long, n_sessions long",
        key_cols,
    )
    # Emit each row twice so one state store deduplicates sessions (start set) and members (null).
    session_start = col("session_start")
    exploded_df = (
        sessions.filter(all_not_null("member_id", session_start))
        .withColumn("usage_date", session_start.cast("date"))
        .withColumn("session_start", explode(array(session_start, lit(None))))
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        increments_df = batch_df.groupBy(*key_cols).agg(
            count_if(session_start.isNull()).alias("active_users"),
            count(session_start).alias("n_sessions"),
        )
        table.upsert(table.plus(increments_df), version)

    return StreamJob(
        first_sightings(exploded_df, [*key_cols, "member_id", session_start]),
        folder,
        process_batch,
        table,
    )


def spells_job(
    daily_metrics: DataFrame, folder: str, max_step: int = SPELL_STEP_DAYS
) -> StreamJob:
    """Maintain each member's activity spells (runs of active days at most `max_step` apart).

    The state is each member's set of active dates. Any update to it replaces all of that member's
    spells, so late data that extends a spell or merges two leaves no stale rows.
    """
    table = VersionedTable(
        daily_metrics.sparkSession,
        f"{folder}/activity_spells",
        SPELL_SCHEMA,
        ["member_id"],
    )
    updated_spells_df = spells(
        collect_member_dates(daily_metrics, "metric_date"), max_step
    )
    return StreamJob(updated_spells_df, folder, table.upsert, table)
