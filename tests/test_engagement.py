"""Test session and subscription logic against hand-computed results."""

from datetime import date, datetime

from tests.compare import assert_same_rows
from tests.tables import day, create_raw_df
from usagemill.engagement.sessions import (
    compute_daily_peak_concurrency,
    compute_daily_time_in_app,
)
from usagemill.sources.schemas import SESSIONS, SUBSCRIPTIONS
from usagemill.subscriptions.changes import detect_plan_changes
from usagemill.subscriptions.timeline import build_plan_timeline

SESSION_ROWS = [
    (1, "2024-01-01 10:00:00", "2024-01-01 12:00:00", "phone"),
    (1, "2024-01-01 10:30:00", "2024-01-01 11:00:00", "watch"),
    (1, "2024-01-01 12:00:00", "2024-01-01 12:00:00.5", "web"),
    (1, "2024-01-01 23:00:00", "2024-01-03 00:00:00", "web"),
    (2, "2024-01-01 09:00:00", "2024-01-01 10:00:00", "phone"),
    (2, "2024-01-01 23:30:00", "2024-01-02 00:30:00", None),
    (3, "2024-01-01 10:00:00", "2024-01-01 10:00:00", "phone"),
    (3, "2024-01-01 10:00:00", None, "phone"),
    (None, "2024-01-01 10:00:00", "2024-01-01 11:00:00", "phone"),
]


def test_time_in_app_merges_overlapping_sessions_and_splits_at_midnight(spark):
    assert_same_rows(
        compute_daily_time_in_app(create_raw_df(spark, SESSIONS, SESSION_ROWS)),
        [
            (1, day(0), 2, 3 * 3600 + 0.5),
            (1, day(1), 1, 86400.0),
            (2, day(0), 2, 5400.0),
            (2, day(1), 1, 1800.0),
        ],
    )


def test_peak_concurrency_treats_session_end_as_exclusive(spark):
    assert_same_rows(
        compute_daily_peak_concurrency(create_raw_df(spark, SESSIONS, SESSION_ROWS)),
        [(day(0), 2, datetime(2024, 1, 1, 23, 30)), (day(1), 2, datetime(2024, 1, 2))],
    )


def test_older_plan_resumes_when_newer_plan_ends(spark):
    rows = [
        (1, "free", day(0), None),
        (1, "pro", day(10), day(19)),
        (1, "pro", day(20), day(29)),
        (2, None, day(0), day(9)),
        (2, "pro", day(0), day(4)),
        (2, None, day(11), day(11)),
        (2, "pro", day(30), day(29)),
        (2, "pro", None, None),
        (3, "pro", day(0), date.max),
    ]
    assert_same_rows(
        build_plan_timeline(create_raw_df(spark, SUBSCRIPTIONS, rows)),
        [
            (1, day(0), day(9), "free"),
            (1, day(10), day(29), "pro"),
            (1, day(30), None, "free"),
            (2, day(0), day(4), "pro"),
            (2, day(5), day(9), None),
            (2, day(11), day(11), None),
            (3, day(0), date.max, "pro"),
        ],
    )


def test_only_last_period_can_be_a_cancellation(spark):
    rows = [
        (1, "free", day(0), day(9), False),
        (1, "free", day(20), None, True),
        (1, "enterprise", day(20), day(29), True),
        (1, "pro", day(30), day(39), True),
        (1, "pro", day(40), day(49), False),
        (1, "trial", day(50), None, True),
    ]
    assert_same_rows(
        detect_plan_changes(create_raw_df(spark, SUBSCRIPTIONS, rows)),
        [
            (1, day(0), "start", None, "free"),
            (1, day(20), "upgrade", "free", "enterprise"),
            (1, day(30), "downgrade", "enterprise", "pro"),
            (1, day(40), "renewal", "pro", "pro"),
            (1, day(49), "cancel", "pro", None),
        ],
    )
