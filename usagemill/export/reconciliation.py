"""Reconcile the event CSV files against the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, count_if, lit, substring

from usagemill.export.payloads import exportable_events
from usagemill.sources.event_csv import valid_records
from usagemill.storage.workspace import materialize


def reconcile(records: DataFrame, events: DataFrame) -> DataFrame:
    """For each day in the files, count distinct events found in both sources or in only one.

    Ids are compared as strings, as the receiver sees them. A record's day is the date part of its
    timestamp text, with no time zone conversion.
    """
    day = col("event_day")
    event_key = [
        col("member_id").cast("string").alias("member_id"),
        day,
        "feature",
        "event_name",
    ]
    record_day = substring("event_date", 1, 10).try_cast("date")
    file_events = (
        valid_records(records).withColumn("event_day", record_day).select(*event_key)
    )
    file_events = materialize(file_events, "filed-events")
    # Distinct days are few enough to broadcast. The semi join drops other days before the shuffle.
    table_events = (
        exportable_events(events)
        .withColumnRenamed("event_date", "event_day")
        .join(broadcast(file_events.select(day).distinct()), "event_day", "left_semi")
        .select(*event_key)
    )
    in_files = col("in_files")
    in_table = col("in_table")
    return (
        file_events.withColumn("in_files", lit(True))
        .unionByName(table_events.withColumn("in_files", lit(False)))
        .groupBy(*file_events.columns)
        .agg(bool_or(in_files).alias("in_files"), bool_or(~in_files).alias("in_table"))
        .groupBy("event_day")
        .agg(
            count_if(in_files & in_table).alias("in_both"),
            count_if(~in_table).alias("only_files"),
            count_if(~in_files).alias("only_table"),
        )
    )
