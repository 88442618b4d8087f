"""Test retention metrics against hand-computed results."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.tables import day, create_raw_df
from usagemill.retention import rollups
from usagemill.retention.cohorts import (
    sort_by_cohort_week,
    build_retention_cohorts,
    with_rounded_rates,
)
from usagemill.retention.curves import count_lifetimes, estimate_survival_curve
from usagemill.retention.factors import decompose_mix_shift
from usagemill.retention.windows import RetentionWindow
from usagemill.sources.schemas import DAILY_METRICS, MEMBERS

# Member ID, plan, channel, signup day, and active days as offsets from signup.
MEMBER_ACTIVITY_ROWS = [
    (1, "free", "organic", 0, [6, 6, 28, 92]),
    (1, "free", "organic", 0, []),
    (2, "free", "organic", 2, [5, 9, 32, 87, 93]),
    (3, "free", "organic", 6, []),
    (4, "pro", "paid", 7, [-1, 0, 27, 33, 88]),
    (5, "enterprise", "referral", 7, [8]),
    (6, "pro", "social", 1, [7, 30]),
    (7, None, "paid", 14, [7]),
    (None, "trial", "paid", 14, []),
]


@pytest.fixture
def members(spark):
    return create_raw_df(
        spark, MEMBERS, [(*row[:3], day(row[3])) for row in MEMBER_ACTIVITY_ROWS]
    )


@pytest.fixture
def activity(spark):
    rows = [
        (member, day(signup + n))
        for member, _, _, signup, days in MEMBER_ACTIVITY_ROWS
        for n in days
    ]
    return create_raw_df(spark, DAILY_METRICS, [*rows, (99, day(7))])


@pytest.fixture
def cohorts(members, activity):
    return build_retention_cohorts(members, activity)


def test_cohorts_have_rounded_rates_and_are_sorted_by_week(cohorts):
    assert collect_rows(sort_by_cohort_week(with_rounded_rates(cohorts))) == [
        ("free", "organic", day(0), 3, 1, 2, 1, 0.333, 0.667, 0.333),
        ("pro", "social", day(0), 1, 1, 1, 0, 1.0, 1.0, 0.0),
        ("enterprise", "referral", day(7), 1, 1, 0, 0, 1.0, 0.0, 0.0),
        ("pro", "paid", day(7), 1, 0, 0, 1, 0.0, 0.0, 1.0),
        ("trial", "paid", day(14), 0, 0, 0, 0, None, None, None),
        (None, "paid", day(14), 1, 1, 0, 0, 1.0, 0.0, 0.0),
    ]


def test_null_cohort_week_sorts_last(spark, activity):
    members_df = create_raw_df(
        spark, MEMBERS, [(1, "a", "a", None), (2, "b", "b", day(0))]
    )
    sorted_df = sort_by_cohort_week(build_retention_cohorts(members_df, activity))
    assert [row[2] for row in collect_rows(sorted_df)] == [day(0), None]


def test_pooled_rates_are_ratios_of_sums(cohorts):
    weekly_df = rollups.aggregate_cohorts(cohorts, "cohort_week").select(
        "cohort_week", "retention_d7"
    )
    assert dict(collect_rows(weekly_df))[day(0)] == 2 / 4
    assert collect_rows(rollups.aggregate_cohorts(cohorts)) == [
        (7, 4, 3, 2, 4 / 7, 3 / 7, 2 / 7)
    ]


def test_plan_curves_start_at_one_and_skip_missing_plans(cohorts):
    assert_same_rows(
        rollups.build_plan_curves(cohorts, ["pro", "gold"]),
        [("pro", horizon, "Pro", 0.5) for horizon in (7, 30, 90)]
        + [("pro", 0, "Pro", 1.0)],
    )


def test_heatmap_is_limited_to_earliest_weeks(cohorts):
    assert_same_rows(
        rollups.build_heatmap_cells(cohorts, n_weeks=1),
        [
            (day(0), 7, 0.5, "2024-01-01", "50%"),
            (day(0), 30, 0.75, "2024-01-01", "75%"),
            (day(0), 90, 0.25, "2024-01-01", "25%"),
        ],
    )


def test_windows_and_segments_are_configurable(members, activity):
    custom_window = RetentionWindow(100, first=33, last=365)
    cohorts_df = build_retention_cohorts(
        members, activity, segments=[], windows=[custom_window]
    )

    assert cohorts_df.columns == [
        "cohort_week",
        "cohort_size",
        "active_d100",
        "retention_d100",
    ]
    assert_same_rows(
        cohorts_df, [(day(0), 4, 2, 0.5), (day(7), 2, 1, 0.5), (day(14), 1, 0, 0.0)]
    )


def test_recently_active_members_are_censored_not_churned(spark):
    signups = {1: 0, 2: 0, 3: 0, 4: 95, 5: 101}
    activity_rows = [(2, day(69)), (3, day(70)), (3, day(101)), (4, day(99))]
    members_df = create_raw_df(
        spark, MEMBERS, [(m, "pro", "paid", day(n)) for m, n in signups.items()]
    )
    activity_df = create_raw_df(spark, DAILY_METRICS, activity_rows)
    assert_same_rows(
        estimate_survival_curve(
            count_lifetimes(members_df, activity_df, day(100), "plan_type"), "plan_type"
        ),
        [
            ("pro", 1, 4, 1, 0, 0.75),
            ("pro", 5, 3, 0, 1, 0.75),
            ("pro", 70, 2, 1, 0, 0.375),
            ("pro", 71, 1, 0, 1, 0.375),
        ],
    )


def test_retention_change_decomposes_into_mix_and_rate_effects(spark):
    # Maps (signup day, plan) to (members, retained members). Only the plan mix changes in the
    # second month, and only the per-plan retention rates change in the third.
    groups = {
        (0, "pro"): (2, 2),
        (0, "free"): (2, 0),
        (31, "pro"): (1, 1),
        (31, "free"): (3, 0),
    }
    groups |= {(60, "pro"): (1, 1), (60, "free"): (3, 3), (100, "pro"): (5, 0)}
    member_rows, activity_rows = [], []
    for (signup, plan), (n_members, n_retained) in groups.items():
        member_ids = range(len(member_rows), len(member_rows) + n_members)
        member_rows += [(member, plan, None, day(signup)) for member in member_ids]
        activity_rows += [
            (member, day(signup + 30)) for member in member_ids[:n_retained]
        ]

    assert_same_rows(
        decompose_mix_shift(
            create_raw_df(spark, MEMBERS, member_rows),
            create_raw_df(spark, DAILY_METRICS, activity_rows),
            day(131),
        ),
        [(day(31), 0.25, 0.5, -0.25, 0.0), (day(60), 1.0, 0.25, 0.0, 0.75)],
    )
