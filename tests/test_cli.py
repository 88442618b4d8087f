"""End-to-end CLI tests covering arguments, output tables and exit codes."""

import subprocess
import sys
from pathlib import Path

import pytest

from tests.compare import collect_rows
from tests.tables import build_csv_line_rows, day, create_raw_df, write_source
from usagemill.cli import FAILURE, SUCCESS, main
from usagemill.plans.adoption_store import open_adoption_table
from usagemill.plans.cohort_store import open_cohort_table
from usagemill.sources.schemas import FEATURE_EVENTS
from usagemill.storage.warehouse import Warehouse
from usagemill.storage.workspace import claim_folder

EVENTS = [(1, day(0), "goals", "open")]
EXPECTED_ADOPTION = [(day(0), "goals", 1, 1, 0)]


@pytest.fixture
def source(spark, tmp_path):
    return write_source(
        tmp_path / "source",
        members=[(1, "pro", "paid", day(0))],
        daily_metrics=[(1, day(7))],
        feature_events=EVENTS,
        erasure_requests=[(1,)],
        event_csv_lines=build_csv_line_rows(
            monday=[
                "member_id,event_date,feature,event_name",
                "1,2024-01-01,goals,open",
            ]
        ),
    )


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def test_build_exit_code_reflects_check_results(source, awkward_source):
    assert main(["build", "--source", source, "--schema", "nightly"]) == SUCCESS
    assert main(["build", "--source", awkward_source, "--schema", "nightly"]) == FAILURE


def test_report_prints_summary(source, store, capsys):
    assert main(["report", "--source", source, "--folder", store]) == SUCCESS
    assert "100.0%" in capsys.readouterr().out


def test_merge_updates_stored_tables(spark, source, store):
    assert main(["merge", "--source", source, "--store", store]) == SUCCESS
    assert collect_rows(open_adoption_table(spark, store).read()) == EXPECTED_ADOPTION
    assert open_cohort_table(spark, store).read().first().active_d7 == 1


def test_erase_updates_merged_store_and_reports_remaining_data(
    spark, source, store, capsys
):
    common_args = ["--source", source, "--store", store]
    assert main(["erase", *common_args]) == FAILURE
    assert main(["merge", *common_args]) == SUCCESS
    assert main(["erase", *common_args]) == FAILURE
    assert len(capsys.readouterr().out.splitlines()) == 3
    assert open_adoption_table(spark, store).read().isEmpty()


def test_backfill_requires_and_updates_existing_table(spark, source, store, tmp_path):
    backfill_source = write_source(
        tmp_path / "later", feature_events=[(2, day(7), "goals")]
    )
    target_args = ["--schema", "refilled", "--warehouse", store]
    backfill_args = [
        "backfill",
        "2024-01-08",
        "2024-01-15",
        "--source",
        backfill_source,
        *target_args,
    ]

    assert main(backfill_args) == FAILURE
    assert main(["build", "--source", source, *target_args]) == SUCCESS
    assert (
        main(backfill_args) == main([*backfill_args, "--table", "retention"]) == SUCCESS
    )
    adoption = collect_rows(Warehouse(spark, store).read("fct_feature_adoption"))
    assert sorted(adoption) == [*EXPECTED_ADOPTION, (day(7), "goals", 1, 1, 0)]
    assert spark.table("refilled.fct_feature_adoption").count() == 2


def test_built_tables_are_readable_from_another_process(source, store):
    assert (
        main(["build", "--source", source, "--schema", "kept", "--warehouse", store])
        == SUCCESS
    )
    command = [sys.executable, "-m", "usagemill", "summary", "--warehouse", store]
    project_root = Path(__file__).parents[1]
    stdout = subprocess.check_output(command, cwd=project_root, text=True, timeout=300)
    assert stdout.splitlines()[-6:-2] == [
        "  1 rows",
        f"    {'goals':30}  {1:6}",
        "  1 rows",
        "    D7:  100.0%",
    ]


def test_build_from_staged_tables_passes_not_null_checks(spark, awkward_source, store):
    assert main(["stage", store, "--source", awkward_source]) == SUCCESS
    main(["build", "--source", f"warehouse:{store}", "--schema", "cleaned"])
    checks = spark.table("cleaned.build_checks").filter("check_name = 'not_null'")
    assert collect_rows(checks.select("passed")) == [(True,)] * 7


def test_job_rejects_store_owned_by_another_job(spark, source, store, caplog):
    claim_folder(spark, store, "stream-adoption")
    assert main(["merge", "--source", source, "--store", store]) == FAILURE
    assert "belongs to the job stream-adoption" in caplog.text
    assert open_adoption_table(spark, store).read().isEmpty()


def test_stream_processes_available_data_and_stops(spark, tmp_path, store):
    landing_dir = str(tmp_path / "landing")
    create_raw_df(spark, FEATURE_EVENTS, EVENTS).write.parquet(
        f"{landing_dir}/feature_events.parquet"
    )
    assert (
        main(["stream", "adoption", "--source", landing_dir, "--store", store])
        == SUCCESS
    )
    assert collect_rows(open_adoption_table(spark, store).read()) == EXPECTED_ADOPTION


def test_listed_query_runs_by_name(spark, source, store, capsys):
    assert main(["list"]) == SUCCESS
    assert "top_features " in capsys.readouterr().out
    assert (
        main(["query", "top_features", "--source", source, "--output", store])
        == SUCCESS
    )
    assert collect_rows(spark.read.parquet(store)) == [("goals", 1, 1)]
