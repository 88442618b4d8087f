"""Test that every query with a SQL definition returns the same rows as that definition."""

import pytest

from tests.compare import assert_matches_sql, fetch_sql_rows
from usagemill.definitions import load_definition, find_definition_files
from usagemill.registry import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in find_definition_files()]


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_definition_on_edge_cases(spark, awkward_source, name):
    assert fetch_sql_rows(
        awkward_source, load_definition(name)
    ), "the comparison would prove nothing"
    assert_matches_sql(
        QUERIES[name](spark, awkward_source), awkward_source, load_definition(name)
    )


@pytest.mark.parametrize(
    "name",
    ["fct_feature_adoption", "fct_retention_cohorts", "usage_summary_report"],
)
def test_main_jobs_match_definition_on_sample_data(spark, medium_source, name):
    assert_matches_sql(
        QUERIES[name](spark, medium_source), medium_source, load_definition(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "activity_around_adoption",
        "adoption_cumulative_curve",
        "adoption_incremental_merge",
        "build_and_check_models",
        "check_not_null",
        "lifecycle_forecast",
        "member_erasure",
        "members_latest_upsert",
        "retention_segment_totals",
        "rolling_active_users",
        "stage_clean_sources",
        "usage_summary_report",
        "warehouse_publish_and_report",
    ],
)
def test_query_matches_definition_on_empty_input(spark, empty_source, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_source), empty_source, load_definition(name)
    )
