"""Test adoption metrics against hand-computed results."""

import re
from datetime import date

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.tables import day, create_raw_df
from usagemill.adoption import journeys, pairs, rollups, segments, trends
from usagemill.adoption.weekly import compute_weekly_adoption
from usagemill.sources.raw import read_raw
from usagemill.sources.schemas import FEATURE_EVENTS, SUBSCRIPTIONS

EVENTS = [
    (1, "2024-01-01", "coaching", "open"),
    (1, "2024-01-01", "coaching", "open"),
    (1, "2024-01-07", "coaching", "complete"),
    (1, "2024-01-08", "coaching", "open"),
    (2, "2024-01-07", "coaching", "open"),
    (2, "2024-01-22", "coaching", "open"),
    (3, "2024-01-10", "coaching", "open"),
    (1, "2024-01-09", "goals", "set"),
    (2, "2023-12-31", "sleep", "open"),
    (3, "2025-01-01", "sleep", "open"),
    (None, "2024-01-15", "coaching", "open"),
    (4, "2024-01-02", None, "open"),
    (4, None, "goals", "set"),
]


@pytest.fixture
def adoption(spark):
    return compute_weekly_adoption(create_raw_df(spark, FEATURE_EVENTS, EVENTS))


def test_weekly_counts_sorted_by_week(adoption):
    assert collect_rows(rollups.sort_by_week(adoption)) == [
        (date(2023, 12, 25), "sleep", 1, 1, 0),
        (date(2024, 1, 1), "coaching", 2, 2, 0),
        (date(2024, 1, 8), "coaching", 2, 1, 1),
        (date(2024, 1, 8), "goals", 1, 1, 0),
        (date(2024, 1, 22), "coaching", 1, 0, 1),
        (date(2024, 12, 30), "sleep", 1, 1, 0),
        (None, "goals", 1, 0, 0),
    ]


def test_top_features_count_user_weeks_and_break_ties_by_name(adoption):
    top_features = rollups.get_top_features(adoption, k=2)
    assert collect_rows(top_features) == [("coaching", 5, 1), ("goals", 2, 2)]


def test_member_feature_pair_counts_as_new_once_despite_duplicates(spark, small_source):
    events = read_raw(spark, small_source, FEATURE_EVENTS)
    rows = collect_rows(compute_weekly_adoption(events))
    dated_rows = [row for row in rows if row[0]]
    member_features = (
        events.filter("event_date IS NOT NULL").select("member_id", "feature").dropna()
    )

    assert all(unique == new + repeat for _, _, unique, new, repeat in dated_rows)
    assert sum(row[3] for row in dated_rows) == member_features.distinct().count()
    assert_same_rows(compute_weekly_adoption(events.union(events).repartition(5)), rows)


def test_funnel_requires_ordered_steps_within_conversion_window(spark):
    journeys_by_member = {
        1: {"open": 0, "start": 0, "complete": 6, "share": 6},
        2: {"open": 0, "start": 3, "complete": 2, "share": 4},
        3: {"open": 0, "start": 7},
        4: {"open": 0, "complete": 1},
        5: {"start": 0},
    }
    rows = [
        (member_id, day(offset), "goals", event_name)
        for member_id, steps in journeys_by_member.items()
        for event_name, offset in steps.items()
    ]
    assert_same_rows(
        journeys.compute_funnel(create_raw_df(spark, FEATURE_EVENTS, rows)),
        [
            ("goals", 1, "open", 4, None),
            ("goals", 2, "start", 2, 0.5),
            ("goals", 3, "complete", 1, 0.5),
            ("goals", 4, "share", 1, 1.0),
        ],
    )


def test_alerts_require_both_change_and_user_count_thresholds(spark):
    weekly_users = {
        "drop": [10, 10, 10, 10, 0],
        "exactly half": [10, 10, 10, 10, 5],
        "too small to drop": [9, 10, 10, 10, 0],
        "spike": [0, 0, 0, 19, 10],
        "exactly double": [5, 5, 5, 5, 10],
        "too small to spike": [0, 0, 0, 0, 9],
    }
    rows = [
        (member_id, day(7 * week), feature, "open")
        for feature, counts in weekly_users.items()
        for week, count in enumerate(counts)
        for member_id in range(count)
    ]
    alerts = trends.detect_trend_alerts(
        create_raw_df(spark, FEATURE_EVENTS, rows), day(0), day(35)
    )
    assert dict(collect_rows(alerts.select("feature", "alert"))) == {
        feature: feature if feature in ("drop", "spike") else "none"
        for feature in weekly_users
    }


def test_transitions_exclude_same_day_adoptions(spark):
    rows = [(1, day(0), "a"), (1, day(0), "b"), (1, day(4), "c"), (1, day(9), "a")]
    rows += [(2, day(0), "a"), (2, day(2), "c"), (3, day(0), "a"), (3, day(1), "b")]
    assert_same_rows(
        pairs.compute_adoption_transitions(create_raw_df(spark, FEATURE_EVENTS, rows)),
        [("a", "c", 2, 3.0, 2 / 3), ("a", "b", 1, 1.0, 1 / 3), ("b", "c", 1, 4.0, 1.0)],
    )


def test_plan_lookup_partition_count_scales_with_event_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("usagemill.parallel.ROWS_PER_TASK", 2, raising=False)
    cores = spark.sparkContext.defaultParallelism
    events = create_raw_df(
        spark, FEATURE_EVENTS, [(1, day(n), "a") for n in (0, 1, 2, 5, 6, 7)] * cores
    )
    subscriptions = create_raw_df(
        spark, SUBSCRIPTIONS, [(1, "pro", day(0), day(2)), (1, "free", day(1), day(1))]
    )
    plan_adoption = segments.compute_plan_adoption(events, subscriptions)
    plan_adoption.explain()

    first_week_rows = [
        (day(0), "a", plan, 1, int(plan == "pro")) for plan in ("pro", "free", None)
    ]
    assert_same_rows(plan_adoption, [*first_week_rows, (day(7), "a", None, 1, 0)])
    assert re.search(
        rf"hashpartitioning\(member_id#\d+L, {3 * cores}\)", capsys.readouterr().out
    )
