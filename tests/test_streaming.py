"""Tests that streaming jobs match batch results despite out-of-order data and restarts."""

import os
import random
from dataclasses import replace
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import create_arrow_table, day, create_raw_df
from usagemill.definitions import load_definition
from usagemill.sources.raw import parquet_path, read_raw, read_raw_stream
from usagemill.sources.schemas import (
    DAILY_METRICS,
    FEATURE_EVENTS,
    MEMBERS,
    SESSIONS,
    RawTable,
)
from usagemill.storage.versioned import VersionedTable
from usagemill.streaming.adoption import activation_job, adoption_job, first_use_job
from usagemill.streaming.closed_weeks import ClosedWeeksStore, closed_weeks_job
from usagemill.streaming.csv_ingest import csv_ingest_job, get_quarantine_table
from usagemill.streaming.engagement import daily_users_job, spells_job
from usagemill.streaming.job import STATE_SETTINGS, StreamJob
from usagemill.streaming.retention import retention_job

PARTITIONS = 2


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def stream_of(spark, tmp_path):
    """Return a factory for file streams that read each given batch as one micro-batch, in order."""
    mtimes = count(1_700_000_000)

    def create_stream(table: RawTable, *batches: list[tuple] | pa.Table):
        input_dir = tmp_path / table.name
        input_dir.mkdir()
        for index, rows in enumerate(batches):
            path = input_dir / f"{index}.parquet"
            pq.write_table(
                rows if isinstance(rows, pa.Table) else create_arrow_table(table, rows),
                path,
            )
            os.utime(path, (mtime := next(mtimes), mtime))
        return read_raw_stream(spark, str(input_dir), table, max_files=1)

    return create_stream


def split_into_random_thirds(source: str, table: RawTable) -> list[pa.Table]:
    rows = pq.read_table(parquet_path(source, table))
    shuffled_indices = random.Random(4).sample(range(len(rows)), len(rows))
    return [rows.take(shuffled_indices[start::3]) for start in range(3)]


def run_with_crash_and_restart(job: StreamJob) -> None:
    """Crash between writing the second micro-batch and its checkpoint commit, then restart."""

    def apply_then_fail(batch, version):
        job.apply(batch, version)
        if version == 2:
            raise RuntimeError("the process died")

    with pytest.raises(StreamingQueryException, match="the process died"):
        replace(job, apply=apply_then_fail).catch_up(PARTITIONS)
    job.catch_up(PARTITIONS)


def test_adoption_matches_batch_table(spark, awkward_source, stream_of, store):
    events = stream_of(
        FEATURE_EVENTS, *split_into_random_thirds(awkward_source, FEATURE_EVENTS)
    )
    job = adoption_job(events, store)
    run_with_crash_and_restart(job)

    assert job.table.version() == 3
    assert_matches_sql(
        job.table.read(), awkward_source, load_definition("fct_feature_adoption")
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_retention_matches_batch_table(spark, awkward_source, stream_of, store):
    activity = stream_of(
        DAILY_METRICS, *split_into_random_thirds(awkward_source, DAILY_METRICS)
    )
    job = retention_job(activity, read_raw(spark, awkward_source, MEMBERS), store)
    run_with_crash_and_restart(job)
    assert_matches_sql(
        job.table.read(), awkward_source, load_definition("fct_retention_cohorts")
    )


def test_cohorts_exist_before_any_activity_arrives(spark, stream_of, store):
    members = create_raw_df(spark, MEMBERS, [(1, "pro", None, day(1))])
    job = retention_job(stream_of(DAILY_METRICS), members, store)
    job.catch_up(PARTITIONS)
    assert collect_rows(job.table.read()) == [
        ("pro", None, day(0), 1, 0, 0, 0, 0.0, 0.0, 0.0)
    ]


def test_retention_recomputes_cohorts_when_members_change(
    spark, stream_of, store, tmp_path
):
    activity = stream_of(DAILY_METRICS, [(1, day(7))])
    member_rows = [(member_id, "pro", None, day(0)) for member_id in (1, 2, 3)]
    retention_job(
        activity, create_raw_df(spark, MEMBERS, member_rows[:1]), store
    ).catch_up(PARTITIONS)
    new_activity = create_arrow_table(DAILY_METRICS, [(2, day(7))])
    pq.write_table(new_activity, tmp_path / DAILY_METRICS.name / "later.parquet")

    job = retention_job(activity, create_raw_df(spark, MEMBERS, member_rows), store)
    job.catch_up(PARTITIONS)

    assert collect_rows(job.table.read().select("cohort_size", "active_d7")) == [(3, 2)]


def test_first_use_counts_each_row_exactly_once(stream_of, store):
    events = stream_of(
        FEATURE_EVENTS,
        [(1, day(5), "a"), (2, day(5), "a"), (1, None, "a")],
        [(1, day(5), "a"), (1, day(9), "a"), (None, day(1), "a")],
        [(1, day(-900), "a"), (1, day(2), None)],
    )
    job = first_use_job(events, store)
    run_with_crash_and_restart(job)
    expected = [(1, "a", day(-900), day(9), 4), (2, "a", day(5), day(5), 1)]
    assert_same_rows(job.table.read(), expected)


def test_late_file_with_old_mtime_is_processed(stream_of, store, tmp_path):
    job = first_use_job(stream_of(FEATURE_EVENTS, [(1, day(5), "a")]), store)
    job.catch_up(PARTITIONS)
    late_file = tmp_path / FEATURE_EVENTS.name / "late.parquet"
    pq.write_table(create_arrow_table(FEATURE_EVENTS, [(1, day(0), "a")]), late_file)
    os.utime(late_file, (1_000_000_000, 1_000_000_000))
    job.catch_up(PARTITIONS)
    assert collect_rows(job.table.read()) == [(1, "a", day(0), day(5), 2)]


def test_missing_checkpoint_fails_instead_of_skipping_rows(stream_of, store):
    job = first_use_job(stream_of(FEATURE_EVENTS, [(1, day(0), "a")]), store)
    job.table.replace(job.table.read(), version=5)
    with pytest.raises(StreamingQueryException, match="ahead of the stream"):
        job.catch_up(PARTITIONS)


def test_daily_users_deduplicates_members_and_sessions(stream_of, store):
    morning = "2024-01-01 08:00:00"
    evening = "2024-01-01 23:59:59"
    sessions = stream_of(
        SESSIONS,
        [(1, morning, None, "web"), (1, morning, None, None)],
        [
            (1, morning, evening, "web"),
            (1, evening, None, "web"),
            (None, morning, None, "web"),
        ],
        [(2, morning, None, "web"), (1, evening, None, "web"), (3, None, None, "web")],
    )
    job = daily_users_job(sessions, store)
    run_with_crash_and_restart(job)
    assert_same_rows(job.table.read(), [(day(0), "web", 2, 3), (day(0), None, 1, 1)])


def test_late_activity_merges_adjacent_spells(stream_of, store):
    activity = stream_of(
        DAILY_METRICS,
        [(1, day(28)), (1, day(43)), (2, day(0))],
        [(1, day(0))],
        [(1, day(14))] * 2,
    )
    job = spells_job(activity, store)
    run_with_crash_and_restart(job)

    assert job.table.read(as_of=2).count() == 4
    assert_same_rows(
        job.table.read(),
        [
            (1, day(0), day(28), 3, False),
            (1, day(43), day(43), 1, True),
            (2, day(0), day(0), 1, False),
        ],
    )


def test_activation_joins_signups_and_events_in_any_arrival_order(stream_of, store):
    # Use 70 consecutive signup dates so that some first weeks span a calendar block boundary.
    signups = [(n, "pro", "paid", day(n)) for n in range(70)]
    feature_by_offset = {-1: "too early", 2: "a", 6: "b", 7: "too late"}
    events = [
        (n, day(n + offset), feature)
        for n in range(70)
        for offset, feature in feature_by_offset.items()
    ]
    job = activation_job(
        stream_of(MEMBERS, signups[:35], [(99, "pro", "paid", day(0))], signups),
        stream_of(FEATURE_EVENTS, events[::2], events[1::2], [(99, day(0), None)]),
        store,
    )
    run_with_crash_and_restart(job)
    assert_same_rows(job.table.read(), [(n, day(n), day(n + 2), 2) for n in range(70)])


def test_week_is_published_exactly_once_after_grace_period(spark, stream_of, store):
    on_time = (1, day(0), "a", "open", f"{day(13)} 23:59:59")
    at_cutoff = (2, day(0), "a", "open", day(14))
    out_of_order = (3, day(0), "a", "open", day(1))
    events = stream_of(
        FEATURE_EVENTS,
        [on_time, (1, day(7), "a", "open", day(7)), (1, day(400), "a", "open", day(7))],
        [on_time],
        [at_cutoff, (2, day(7), "a", "open", day(14))],
        [out_of_order, (None, None, None, None, day(21))],
    )
    job = closed_weeks_job(events, store)
    weeks_store = ClosedWeeksStore(spark, store)
    original_append = VersionedTable.append

    def fail_before_publish(table, df, version):
        if table == weeks_store.published:
            raise RuntimeError("the process died")
        original_append(table, df, version)

    with mock.patch.object(VersionedTable, "append", fail_before_publish):
        with pytest.raises(StreamingQueryException, match="the process died"):
            job.catch_up(PARTITIONS)
    job.catch_up(PARTITIONS)

    assert_same_rows(
        weeks_store.published.history(),
        [(day(0), "a", 1, 2, 3), (day(7), "a", 2, 2, 4)],
    )
    assert_same_rows(weeks_store.late_events.read().select("member_id"), [(2,), (3,)])


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, store):
    # The malformed line is synthetic test data.
    files = {
        "a.csv": "member_id,event_date,feature,event_name\n"
        + "01,2024-01-01,a,open\n" * 2,
        "b.csv": (
            'event_name,feature,event_date,member_id\n"broken\nopen,b,2024-01-01T23:00:00-08:00,2'
        ),
        "c.csv": "member_id,event_date,feature,event_name\n",
    }
    input_dir = Path(tmp_path, "inbox")
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_text(content)
    job = csv_ingest_job(spark, str(input_dir), store, max_files=1)
    run_with_crash_and_restart(job)

    assert_same_rows(
        job.table.read(),
        [("a.csv", "01", day(0), "a", "open")] * 2
        + [("b.csv", "2", day(1), "b", "open")],
    )
    assert collect_rows(get_quarantine_table(spark, store).read()) == [
        ("b.csv", 2, '"broken', "malformed")
    ]


def test_state_partitions_default_to_session_shuffle_partitions(
    spark, stream_of, store
):
    job = first_use_job(stream_of(FEATURE_EVENTS, [(1, day(0), "a")]), store)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        job.catch_up()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert len(list(Path(store, "progress", "state", "0").glob("[0-9]*"))) == 3
