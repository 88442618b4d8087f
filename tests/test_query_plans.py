"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.tables import create_raw_df
from usagemill.estimates.audiences import estimate_feature_overlap
from usagemill.plans.build import build_adoption_from_raw, build_cohorts_from_raw
from usagemill.registry import discover_queries
from usagemill.sources.schemas import FEATURE_EVENTS

pytestmark = pytest.mark.usefixtures("shuffled_joins")


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scanned_columns(plan: str) -> list[list[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", plan))
    return sorted(scan.split(",") for scan in scans)


def test_adoption_scans_three_columns_once_without_joins(spark, small_source):
    plan = get_executed_plan(build_adoption_from_raw(spark, small_source))

    assert get_scanned_columns(plan) == [["member_id", "event_date", "feature"]]
    assert "PushedFilters: [IsNotNull(member_id), IsNotNull(feature)]" in plan
    assert "Join" not in plan and "Expand" not in plan


def test_retention_aggregates_activity_to_bitmasks_before_shuffle(spark, small_source):
    plan = get_executed_plan(build_cohorts_from_raw(spark, small_source))
    before_first_shuffle = plan[plan.rindex("Exchange hashpartitioning") :]

    assert get_scanned_columns(before_first_shuffle) == [["member_id", "metric_date"]]
    assert "partial_bit_or" in before_first_shuffle
    assert plan.count("Exchange hashpartitioning") == 5
    assert "Broadcast" not in plan and "Expand" not in plan


def test_sketches_are_materialized_once_and_joined_in_parallel(spark):
    events_df = create_raw_df(
        spark, FEATURE_EVENTS, [(n % 7, None, f"feature {n}") for n in range(300)]
    )
    pairs_df = estimate_feature_overlap(events_df)
    plan = get_executed_plan(pairs_df)

    assert pairs_df.count() == 300 * 299 // 2
    assert get_scanned_columns(plan) == [["feature", "sketch"]] * 2
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|sketch_agg", plan
    )


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("flag_new_or_repeat", 2),
        ("retention_segment_totals", 2),
        ("rolling_active_users", 1),
        ("session_stats_by_device", 1),
        ("top_feature_trend", 1),
    ],
)
def test_reused_results_are_not_recomputed(spark, small_source, name, n_scans):
    plan = get_executed_plan(discover_queries()[name](spark, small_source))

    assert len(get_scanned_columns(plan)) <= n_scans
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
