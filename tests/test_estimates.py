"""Test estimates against exact results on edge cases and on enough data to saturate sketches."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, when

from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from usagemill.definitions import expand_includes
from usagemill.estimates import audiences, distributions, queries
from usagemill.estimates.panel import build_panel_prefilter, sample_panel
from usagemill.sources.raw import read_raw
from usagemill.sources.schemas import DAILY_METRICS, MEMBERS


@pytest.fixture(params=["awkward_source", "large_source"])
def source(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[tuple]) -> dict:
    """Map each row's leading columns to its last column, asserting that the keys are unique."""
    values = {row[:-1]: row[-1] for row in rows}
    assert len(values) == len(rows)
    return values


def assert_close_counts(estimated_rows: list[tuple], exact_rows: list[tuple]) -> None:
    estimates = index_by_key(estimated_rows)
    exact_counts = index_by_key(exact_rows)
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_feature_reach(spark, source):
    exact_sql = """
        SELECT feature, grain, period, count(DISTINCT member_id)
        FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain,
                     unnest([week_start, date_trunc('month', event_date)::DATE, NULL]) AS period
              FROM ${dated_events})
        GROUP BY ALL
    """
    estimated_rows = collect_rows(queries.approx_feature_reach(spark, source))
    assert_close_counts(
        estimated_rows, fetch_sql_rows(source, expand_includes(exact_sql))
    )

    sketches = spark.table(f"analytics.{queries.SKETCH_TABLE}")
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 17_000


def test_rolling_active_members(spark, source):
    exact_sql = """
        WITH days AS (SELECT metric_date, list(member_id) AS ids FROM ${active_days} GROUP BY ALL)
        SELECT report_date, window_days, list_unique(flatten(list(ids)))
        FROM (SELECT metric_date AS report_date, unnest([7, 30, 90]) AS window_days FROM days)
        JOIN days ON report_date - metric_date BETWEEN 0 AND window_days - 1
        GROUP BY ALL
    """
    estimated_rows = collect_rows(queries.approx_rolling_active_users(spark, source))
    assert_close_counts(
        estimated_rows, fetch_sql_rows(source, expand_includes(exact_sql))
    )

    activity = read_raw(spark, source, DAILY_METRICS)
    assert_same_rows(
        audiences.estimate_rolling_active_members(
            activity.union(activity).repartition(3)
        ),
        estimated_rows,
    )


def test_feature_overlap(spark, source):
    exact_sql = (
        "SELECT feature, list(member_id) FROM ${first_feature_use} GROUP BY feature"
    )
    users_by_feature = {
        feature: set(ids)
        for feature, ids in fetch_sql_rows(source, expand_includes(exact_sql))
    }
    estimated_rows = collect_rows(queries.approx_feature_overlap(spark, source))

    assert sorted(row[:2] for row in estimated_rows) == list(
        combinations(sorted(users_by_feature), 2)
    )
    for a, b, union_size, intersection_size in estimated_rows:
        tolerance = max(4, 0.08 * len(users_by_feature[a] | users_by_feature[b]))
        assert 0 <= intersection_size <= union_size
        assert (
            abs(union_size - len(users_by_feature[a] | users_by_feature[b]))
            <= tolerance
        )
        assert (
            abs(intersection_size - len(users_by_feature[a] & users_by_feature[b]))
            <= tolerance
        )


def test_session_percentiles(spark, source):
    exact_sql = """
        SELECT date_trunc('month', session_start)::DATE, device_type, list(seconds ORDER BY seconds)
        FROM ${session_lengths} WHERE seconds IS NOT NULL GROUP BY ALL
    """
    durations_by_group = index_by_key(
        fetch_sql_rows(source, expand_includes(exact_sql))
    )
    estimated_rows = collect_rows(queries.approx_session_percentiles(spark, source))

    assert len(estimated_rows) == len(durations_by_group)
    for month, device, n_sessions, *estimates in estimated_rows:
        durations = durations_by_group[month, device]
        assert n_sessions == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert bisect_right(durations, estimate) >= (quantile - 0.005) * n_sessions
            assert bisect_left(durations, estimate) <= (quantile + 0.005) * n_sessions


def test_heavy_hitters(spark, source):
    exact_sql = "SELECT member_id, count(*) FROM feature_events WHERE member_id NOTNULL GROUP BY ALL"
    assert_heavy_members(
        queries.approx_heavy_members(spark, source),
        dict(fetch_sql_rows(source, exact_sql)),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 3000
    # Member -1 has a third of the events, -2 has exactly the 0.1% threshold, and -3 falls below it.
    # All other members appear once.
    member_id = coalesce(
        when(bucket < 1000, -1).when(bucket < 1003, -2).when(bucket < 1004, -3), "id"
    )
    events = spark.range(0, 900_000, numPartitions=4).select(
        member_id.alias("member_id")
    )
    exact_counts = dict(collect_rows(events.groupBy("member_id").count()))
    assert_heavy_members(distributions.find_heavy_hitters(events), exact_counts)


def assert_heavy_members(result, exact_counts: dict[int, int]) -> None:
    total = sum(exact_counts.values())
    rows = collect_rows(result)
    assert {row[0] for row in rows} >= {
        m for m, n in exact_counts.items() if 1000 * n >= total
    }
    for member_id, estimate, total_events in rows:
        assert total_events == total
        assert exact_counts[member_id] >= 0.0005 * total
        assert abs(estimate - exact_counts[member_id]) <= 0.0005 * total


def test_retention_estimates_match_stored_panel(spark, source):
    population_sql = """
        SELECT plan_type, member_id, [in_d7, in_d30, in_d90]
        FROM ${member_retention_flags} JOIN ${member_signups} USING (member_id, signup_date)
        JOIN (SELECT DISTINCT member_id, plan_type FROM members) USING (member_id)
    """
    retention_flags = index_by_key(
        fetch_sql_rows(source, expand_includes(population_sql))
    )
    estimated_rows = collect_rows(queries.sampled_retention_estimate(spark, source))
    stored_panel = spark.table(f"analytics.{queries.PANEL_TABLE}")
    panel_keys = collect_rows(stored_panel.select("plan_type", "member_id"))

    def compute_retention_rates(keys) -> list[float]:
        return [
            sum(retention_flags[key][window] for key in keys) / len(keys)
            for window in range(3)
        ]

    assert {row[0] for row in estimated_rows} == {plan for plan, _ in retention_flags}
    for plan, population_size, sample_size, *estimates in estimated_rows:
        population_keys = [key for key in retention_flags if key[0] == plan]
        sample_keys = {key for key in panel_keys if key[0] == plan}
        assert population_size == len(population_keys)
        assert sample_size == len(sample_keys) == math.ceil(population_size / 10)
        assert estimates == pytest.approx(compute_retention_rates(sample_keys))
        assert estimates == pytest.approx(
            compute_retention_rates(population_keys), abs=2 / math.sqrt(sample_size)
        )


def test_panel_sampling_is_deterministic_per_seed(spark, small_source):
    members = read_raw(spark, small_source, MEMBERS)
    panel = collect_rows(sample_panel(members))

    assert_same_rows(
        sample_panel(members.union(members.limit(50)).repartition(5)), panel
    )
    assert set(collect_rows(sample_panel(members, seed=1))) != set(panel)


def test_panel_prefilter_keeps_all_sampled_members_with_few_false_positives(spark):
    plan_expr = (
        "if(id < 30, concat('tiny ', id), if(id % 3 = 0, 'pro', 'free')) plan_type"
    )
    members = spark.range(20_000).selectExpr(
        "id member_id", plan_expr, "DATE '2024-01-01' signup_date"
    )
    panel = sample_panel(members)

    candidates = members.filter(build_panel_prefilter(panel))

    assert panel.join(candidates, "member_id", "left_anti").isEmpty()
    assert candidates.count() < 1.1 * panel.count()
    assert members.filter(build_panel_prefilter(panel.limit(0))).isEmpty()
