"""Ingest event CSV files into a versioned table as they land."""

from pyspark.sql import DataFrame, SparkSession

from usagemill.functions.dates import to_utc_date
from usagemill.sources import event_csv
from usagemill.storage.versioned import VersionedTable
from usagemill.storage.workspace import materialize
from usagemill.streaming.job import StreamJob

_SCHEMA = "file_name string, member_id string, event_day date, feature string, event_name string"


def get_quarantine_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of invalid records quarantined by the job in `folder`."""
    return VersionedTable(spark, f"{folder}/quarantine", event_csv.REJECTED_SCHEMA)


def csv_ingest_job(
    spark: SparkSession, landing_folder: str, folder: str, max_files: int | None = None
) -> StreamJob:
    """Append valid records from `landing_folder` exactly once and quarantine invalid ones.

    Files must land atomically. A file that Spark would skip fails the job at startup or on the
    next micro-batch, until the file is renamed.
    """
    text_stream = event_csv.read_text_stream(spark, landing_folder, max_files)
    table = VersionedTable(spark, f"{folder}/csv_events", _SCHEMA)
    quarantine = get_quarantine_table(spark, folder)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        event_csv.readable_files(spark, landing_folder)
        lines_df = event_csv.number_lines(batch_df)
        records_df = materialize(event_csv.classify_records(lines_df), "csv-records")
        quarantine.append(event_csv.rejected_records(records_df), version)
        valid_df = event_csv.valid_records(records_df)
        table.append(valid_df.withColumn("event_day", to_utc_date("time")), version)

    return StreamJob(text_stream, folder, process_batch, table)
