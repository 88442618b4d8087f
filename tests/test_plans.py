"""Test the build, report, incremental merge, erasure and backfill jobs."""

import csv
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import day, create_raw_df, write_source
from usagemill.adoption.weekly import compute_weekly_adoption
from usagemill.definitions import load_definition
from usagemill.plans import history
from usagemill.plans.adoption_store import AdoptionStore
from usagemill.plans.backfill import backfill_adoption, backfill_cohorts
from usagemill.plans.build import (
    ADOPTION_TABLE,
    COHORT_TABLE,
    check_fact_tables,
    run_build,
)
from usagemill.plans.cohort_store import CohortStore
from usagemill.plans.erasure import erase_members
from usagemill.plans.loads import split_by_load_quarter
from usagemill.plans.member_store import MemberStore
from usagemill.plans.report import run_report
from usagemill.retention.cohorts import build_retention_cohorts
from usagemill.sources.raw import SOURCE_ENV_VAR, read_raw
from usagemill.sources.schemas import (
    DAILY_METRICS,
    ERASURE_REQUESTS,
    FEATURE_EVENTS,
    MEMBERS,
)
from usagemill.storage.commit_log import ConcurrentWriteError
from usagemill.storage.versioned import VersionedTable
from usagemill.storage.warehouse import Warehouse


def patch_upsert_to_fail():
    return mock.patch.object(VersionedTable, "upsert", side_effect=InterruptedError)


def test_build_writes_fact_tables_and_records_failed_checks(spark, awkward_source):
    result = run_build(spark, awkward_source, "built")

    assert not result.succeeded
    assert (
        collect_rows(spark.table("built.build_checks").select("build_status"))
        == [("failed",)] * 9
    )
    for table in ("fct_feature_adoption", "fct_retention_cohorts"):
        assert_matches_sql(
            spark.table(f"built.{table}"), awkward_source, load_definition(table)
        )


def test_null_and_duplicate_keys_fail_corresponding_checks(spark):
    adoption_df = compute_weekly_adoption(
        create_raw_df(spark, FEATURE_EVENTS, [(1, day(0), "a"), (1, None, "a")])
    )
    member_rows = [
        (1, "a-b", "c", day(0)),
        (2, "a", "b-c", day(0)),
        (3, None, "c", day(0)),
    ]
    cohorts_df = build_retention_cohorts(
        create_raw_df(spark, MEMBERS, member_rows),
        create_raw_df(spark, DAILY_METRICS, []),
    )

    checks_df = check_fact_tables(adoption_df.union(adoption_df), cohorts_df)
    assert dict(
        collect_rows(checks_df.filter("NOT passed").select("column_name", "failures"))
    ) == {
        "week_start": 2,
        "week_start-feature": 1,
        "plan_type": 1,
        "plan_type-acquisition_channel-cohort_week": 1,
    }


def test_report_rerun_overwrites_chart_files(
    spark, awkward_source, tmp_path, monkeypatch
):
    source = write_source(
        tmp_path / "source",
        members=[(member, "pro", "paid", day(0)) for member in range(8)],
        daily_metrics=[(0, day(7))],
        feature_events=[(0, day(0), 'a, "b"'), (0, day(7), 'a, "b"')],
    )
    run_report(spark, awkward_source, str(tmp_path / "report"))
    monkeypatch.setenv(SOURCE_ENV_VAR, source)
    run_report(spark, folder=str(tmp_path / "report"))

    def read_csv_rows(path: Path) -> list[list[str]]:
        return list(csv.reader(path.read_text().splitlines()))[1:]

    assert {
        path.stem: read_csv_rows(path) for path in (tmp_path / "report").glob("*.csv")
    } == {
        "top_feature_trend": [
            ['a, "b"', "2024-01-01", "1", "1"],
            ['a, "b"', "2024-01-08", "1", "1"],
        ],
        "new_vs_repeat": [["2024-01-01", "1", "0"], ["2024-01-08", "0", "1"]],
        "retention_heatmap": [
            ["2024-01-01", "7", "0.125", "2024-01-01", "12%"],
            ["2024-01-01", "30", "0", "2024-01-01", "0%"],
            ["2024-01-01", "90", "0", "2024-01-01", "0%"],
        ],
        "retention_by_plan": [
            ["pro", "0", "Pro", "1"],
            ["pro", "7", "Pro", "0.125"],
            ["pro", "30", "Pro", "0"],
            ["pro", "90", "Pro", "0"],
        ],
    }


def test_late_arriving_event_reclassifies_adopter_as_repeat_user(spark, tmp_path):
    store = AdoptionStore(spark, str(tmp_path))
    initial_rows = [(1, day(14), "a"), (2, day(14), "a"), (1, None, "a")]
    store.merge(create_raw_df(spark, FEATURE_EVENTS, initial_rows))
    late_df = create_raw_df(spark, FEATURE_EVENTS, [(1, day(0), "a"), (1, None, "a")])
    expected = [(day(0), "a", 1, 1, 0), (day(14), "a", 2, 1, 1), (None, "a", 1, 0, 0)]

    for _ in range(2):
        store.merge(late_df)
        assert_same_rows(store.table.read(), expected)
        assert store.history.read().count() == 4


def test_table_matches_full_build_after_history_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "MAX_FOLDERS", 2)
    batches = [
        [(1, day(-300 * n), "a"), (1, day(500 * n), "a"), (n, day(0), "a")]
        for n in range(4)
    ]
    store = AdoptionStore(spark, str(tmp_path))
    for batch in batches:
        store.merge(create_raw_df(spark, FEATURE_EVENTS, batch))
        assert len(store.history.folders()) <= 2
    full_build_df = compute_weekly_adoption(
        create_raw_df(spark, FEATURE_EVENTS, sum(batches, []))
    )
    assert_same_rows(store.table.read(), collect_rows(full_build_df))


def test_next_merge_recovers_interrupted_merge(spark, tmp_path):
    store = AdoptionStore(spark, str(tmp_path))
    store.merge(create_raw_df(spark, FEATURE_EVENTS, [(1, day(0), "a")]))
    with patch_upsert_to_fail(), pytest.raises(InterruptedError):
        store.merge(create_raw_df(spark, FEATURE_EVENTS, [(2, day(0), "a")]))
    store.merge(create_raw_df(spark, FEATURE_EVENTS, [(3, day(0), "a")]))
    assert collect_rows(store.table.read()) == [(day(0), "a", 3, 3, 0)]


def test_concurrent_merge_conflict_raises_without_double_counting(spark, tmp_path):
    store = AdoptionStore(spark, str(tmp_path))
    concurrent_store = AdoptionStore(spark, str(tmp_path))
    batch_df = create_raw_df(spark, FEATURE_EVENTS, [(1, day(0), "a")])
    original_lookup = store._known

    def lookup_after_concurrent_merge(*args):
        concurrent_store.merge(batch_df)
        return original_lookup(*args)

    with mock.patch.object(
        store, "_known", lookup_after_concurrent_merge
    ), pytest.raises(ConcurrentWriteError):
        store.merge(batch_df)
    assert collect_rows(store.table.read()) == [(day(0), "a", 1, 1, 0)]


def test_activity_of_late_arriving_member_is_counted_once(spark, tmp_path):
    store = CohortStore(spark, str(tmp_path))
    store.merge(
        create_raw_df(spark, MEMBERS, [(1, "pro", None, day(0))]),
        create_raw_df(spark, DAILY_METRICS, [(1, day(6)), (2, day(7))]),
    )
    batch = (
        create_raw_df(spark, MEMBERS, [(2, "pro", None, day(1))]),
        create_raw_df(spark, DAILY_METRICS, [(1, day(7)), (1, day(30))]),
    )
    with patch_upsert_to_fail(), pytest.raises(InterruptedError):
        store.merge(*batch)

    for _ in range(2):
        store.merge(*batch)
        assert collect_rows(store.table.read()) == [
            ("pro", None, day(0), 2, 2, 1, 0, 1.0, 0.5, 0.0)
        ]
        assert store.history.read().count() == 5


def test_erasure_purges_member_from_all_files_and_allows_later_merges(spark, tmp_path):
    adoption_store = AdoptionStore(spark, str(tmp_path))
    cohort_store = CohortStore(spark, str(tmp_path))
    event_rows = [(1, day(0), "a"), (1, day(0), "only theirs"), (2, day(0), "a")]
    member_rows = [(member, "pro", None, day(0)) for member in (1, 2)]
    adoption_store.merge(create_raw_df(spark, FEATURE_EVENTS, event_rows))
    cohort_store.merge(
        create_raw_df(spark, MEMBERS, member_rows),
        create_raw_df(spark, DAILY_METRICS, [(1, day(7))]),
    )
    requests_df = create_raw_df(spark, ERASURE_REQUESTS, [(1,), (None,)])
    with mock.patch.object(AdoptionStore, "_counted", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            erase_members(adoption_store, cohort_store, requests_df)

    assert (
        erase_members(adoption_store, cohort_store, requests_df).folders_to_delete == []
    )
    adoption_store.merge(create_raw_df(spark, FEATURE_EVENTS, [(2, day(-7), "a")]))

    file_contents = (
        pq.read_table(path).to_pydict() for path in tmp_path.rglob("*.parquet")
    )
    assert {
        member for columns in file_contents for member in columns.get("member_id", [])
    } == {2}
    assert_same_rows(
        adoption_store.table.read(), [(day(-7), "a", 1, 1, 0), (day(0), "a", 1, 0, 1)]
    )
    assert collect_rows(
        cohort_store.table.read().select("cohort_size", "active_d7")
    ) == [(1, 0)]


def test_erasure_reports_folders_from_previous_runs_without_deleting_them(
    spark, tmp_path
):
    previous_store = AdoptionStore(spark, str(tmp_path))
    previous_store.merge(create_raw_df(spark, FEATURE_EVENTS, [(1, day(0), "a")]))
    (folder,) = previous_store.history.folders()

    current_store = AdoptionStore(spark, str(tmp_path))
    assert current_store.erase(create_raw_df(spark, ERASURE_REQUESTS, [(1,)])) == [
        folder
    ]
    assert Path(folder).exists() and current_store.table.read().isEmpty()


def test_member_upsert_is_idempotent_and_order_independent(
    spark, awkward_source, tmp_path
):
    batches = split_by_load_quarter(read_raw(spark, awkward_source, MEMBERS))
    store = MemberStore(spark, str(tmp_path))
    for batch in [*reversed(batches), batches[1]]:
        store.upsert(batch)
    assert_matches_sql(
        store.table.read(), awkward_source, load_definition("members_latest_upsert")
    )


def test_backfill_overwrites_only_target_weeks_and_is_idempotent(spark, tmp_path):
    stale_rows = [
        (1, day(7), "a"),
        (1, day(7), "withdrawn"),
        (1, day(21), "a"),
        (1, None, "a"),
    ]
    corrected_rows = [
        (1, day(0), "a"),
        (1, day(7), "a"),
        (2, day(20), "a"),
        (2, day(21), "a"),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish(
        compute_weekly_adoption(create_raw_df(spark, FEATURE_EVENTS, stale_rows)),
        ADOPTION_TABLE,
    )
    backfilled_rows = [(day(7), "a", 1, 0, 1), (day(14), "a", 1, 1, 0)]
    expected = [*backfilled_rows, (day(21), "a", 1, 0, 1), (None, "a", 1, 0, 0)]

    for _ in range(2):
        backfill_adoption(
            warehouse,
            create_raw_df(spark, FEATURE_EVENTS, corrected_rows),
            day(7),
            day(14),
        )
        assert_same_rows(warehouse.read(ADOPTION_TABLE), expected)


def test_cohort_backfill_removes_stale_cohorts(spark, tmp_path):
    stale_df = create_raw_df(
        spark, MEMBERS, [(1, "typo", None, day(6)), (2, "pro", None, day(7))]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish(
        build_retention_cohorts(stale_df, create_raw_df(spark, DAILY_METRICS, [])),
        COHORT_TABLE,
    )
    corrected_df = create_raw_df(spark, MEMBERS, [(1, "free", None, day(6))])
    activity_df = create_raw_df(spark, DAILY_METRICS, [(1, day(98)), (2, day(98))])

    backfill_cohorts(warehouse, corrected_df, activity_df, day(0), day(0))

    cohorts_df = warehouse.read(COHORT_TABLE).select("plan_type", "active_d90")
    assert_same_rows(cohorts_df, [("free", 1), ("pro", 0)])


@pytest.mark.parametrize(("first", "last"), [(1, 7), (0, 8), (7, 0)])
def test_backfill_rejects_non_monday_or_reversed_bounds(spark, tmp_path, first, last):
    warehouse = Warehouse(spark, str(tmp_path))
    events_df = create_raw_df(spark, FEATURE_EVENTS, [])
    with pytest.raises(ValueError, match="Mondays"):
        backfill_adoption(warehouse, events_df, day(first), day(last))
