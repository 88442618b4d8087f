"""Test that data quality checks and staging detect invalid and duplicate records."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows
from tests.tables import day, create_raw_df
from usagemill.quality import audits, checks, staging
from usagemill.sources.schemas import FEATURE_EVENTS, MEMBERS, PLANS
from usagemill.storage.warehouse import Warehouse

MEMBER_ROWS = [
    (1, "pro", None, day(5)),
    (1, "pro", None, day(5)),
    (2, "Pro", "paid", None),
    (2, "", "null", None),
    (None, "Pro", "paid", day(0)),
    (None, None, "paid", day(0)),
]


def test_empty_string_is_not_counted_as_null(spark):
    counts_df = checks.count_nulls(
        create_raw_df(spark, MEMBERS, MEMBER_ROWS), ["plan_type", "signup_date"]
    )
    assert_same_rows(counts_df, [("plan_type", 6, 1), ("signup_date", 6, 2)])


def test_distinguishes_exact_duplicates_from_conflicting_rows(spark):
    duplicates_df = checks.find_duplicate_keys(
        create_raw_df(spark, MEMBERS, MEMBER_ROWS), ["member_id"]
    )
    assert_same_rows(duplicates_df, [(1, 2, 1), (2, 2, 2)])


def test_accepted_values_require_exact_match(spark):
    unexpected_df = checks.find_unexpected_values(
        create_raw_df(spark, MEMBERS, MEMBER_ROWS), {"plan_type": PLANS}
    )
    assert_same_rows(
        unexpected_df, [("plan_type", "Pro", 2, 1), ("plan_type", "", 1, 1)]
    )


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    variants = ["Café", " café\t", "cafe\N{COMBINING ACUTE ACCENT}", "ｃafé"]
    names = ["café", "café", *variants, "cafe", "café🎉", "ca fé", None]
    events_df = create_raw_df(
        spark, FEATURE_EVENTS, [(1, None, name) for name in names]
    )
    expected = [(variant, 1, "café") for variant in variants]
    assert_same_rows(checks.find_spelling_variants(events_df, "feature"), expected)


def test_reference_audit_assigns_one_status_per_row_despite_duplicate_members(spark):
    rows = [
        (None, None),
        (9, None),
        (1, None),
        (2, day(9)),
        (1, day(4)),
        (1, day(5)),
        (1, day(5)),
    ]
    audit_df = audits.audit_member_references(
        create_raw_df(spark, MEMBERS, MEMBER_ROWS),
        {FEATURE_EVENTS: create_raw_df(spark, FEATURE_EVENTS, rows)},
    )
    assert_same_rows(
        audit_df.drop("source"),
        [
            ("no_member", 1, 0),
            ("unknown_member", 1, 1),
            ("undated", 2, 2),
            ("before_signup", 1, 1),
            ("ok", 2, 1),
        ],
    )


@pytest.mark.usefixtures("shuffled_joins")
def test_staging_shuffles_each_row_once(spark, tmp_path, capsys):
    events_df = create_raw_df(
        spark, FEATURE_EVENTS, [(1, day(5), f"feature {n}") for n in range(500)]
    )
    raw_dfs = {
        MEMBERS: create_raw_df(spark, MEMBERS, MEMBER_ROWS),
        FEATURE_EVENTS: events_df,
    }
    write_spy = mock.create_autospec(
        DataFrameWriter.parquet, side_effect=DataFrameWriter.parquet
    )
    with mock.patch.object(DataFrameWriter, "parquet", write_spy):
        staging.stage_sources(raw_dfs, Warehouse(spark, str(tmp_path)))

    for written_df in (call.args[0]._df for call in write_spy.call_args_list):
        written_df.collect()
        written_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 500 <= sum(map(float, shuffle_row_counts)) < 600


def test_staging_deduplicates_hot_key_across_salt_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(staging, "ROWS_PER_SALT", 5)
    duplicate_rows = [
        (1, day(9), "kiosk", None, day(load_day)) for load_day in range(8, 28)
    ] * 2
    invalid_rows = [
        (member, day(4), "kiosk", None, day(n))
        for member in (1, None)
        for n in range(4, 16)
    ]
    events_df = create_raw_df(spark, FEATURE_EVENTS, duplicate_rows + invalid_rows)
    raw_dfs = {
        MEMBERS: create_raw_df(spark, MEMBERS, MEMBER_ROWS),
        FEATURE_EVENTS: events_df,
    }
    counts_df = staging.stage_sources(
        raw_dfs, warehouse := Warehouse(spark, str(tmp_path))
    )

    assert_same_rows(
        warehouse.read("feature_events").selectExpr("date(loaded_at)"), [(day(9),)]
    )
    expected = {
        "kept": 1,
        "repeat": 37,
        "future_date": 2,
        "before_signup": 12,
        "missing_field": 12,
    }
    event_counts_df = counts_df.filter("source = 'feature_events'").select(
        "status", "n_rows"
    )
    assert_same_rows(event_counts_df, list(expected.items()))
