"""Test the ML models against brute-force results, known answers and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.tables import day, create_raw_df, write_source
from usagemill.definitions import expand_includes
from usagemill.learning import queries
from usagemill.learning.bundles import find_frequent_itemsets
from usagemill.learning.churn_risk import predict_churn_risk
from usagemill.learning.forecast import backtest_forecast
from usagemill.learning.segments import cluster_members_by_usage
from usagemill.learning.suggestions import suggest_features
from usagemill.sources.raw import read_raw
from usagemill.sources.schemas import DAILY_METRICS, FEATURE_EVENTS, MEMBERS

NEW_YEAR = date(2025, 1, 1)


@pytest.fixture(params=["awkward_source", "medium_source"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        queries.feature_bundles,
        queries.member_lifetime_fit,
        queries.churn_risk_scores,
        queries.member_usage_segments,
        queries.next_feature_suggestions,
        queries.weekly_users_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, query):
    assert collect_rows(query(spark, empty_source)) == []


def test_frequent_itemsets_match_brute_force_counts(spark, awkward_source):
    baskets_sql = "SELECT list(feature) FROM ${first_feature_use} GROUP BY member_id"
    baskets = [
        sorted(features)
        for (features,) in fetch_sql_rows(awkward_source, expand_includes(baskets_sql))
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in combinations(basket, size)
    )
    expected = [
        (list(s), len(s), n, n / len(baskets)) for s, n in counts.items() if n >= 10
    ]

    assert_same_rows(queries.feature_bundles(spark, awkward_source), expected)
    events_df = read_raw(spark, awkward_source, FEATURE_EVENTS)
    assert_same_rows(find_frequent_itemsets(events_df, sets_per_pass=50), expected)


@pytest.mark.parametrize(
    ("n_members", "n_sharing", "is_bundle"),
    [(220, 11, True), (221, 11, False), (9, 9, False)],
)
def test_frequent_itemset_requires_min_support_and_ten_members(
    spark, n_members, n_sharing, is_bundle
):
    rows = [(member, None, "a") for member in range(n_members)]
    rows += [(member, None, "b") for member in range(n_sharing)]
    assert (
        find_frequent_itemsets(create_raw_df(spark, FEATURE_EVENTS, rows)).count()
        == is_bundle
    )


def test_always_co_occurring_features_yield_all_subsets(spark):
    rows = [(member, None, f"f{n}") for member in range(10) for n in range(18)]
    assert (
        find_frequent_itemsets(create_raw_df(spark, FEATURE_EVENTS, rows)).count()
        == 2**18 - 18 - 1
    )


def test_lifetime_fit_maximizes_likelihood_on_sample_data(spark, medium_source):
    assert_maximum_likelihood(spark, medium_source)


def test_lifetime_fit_requires_ten_distinct_lifetimes(spark, tmp_path):
    last_active_days = {member: member**2 for member in range(10)} | {10: 299, 11: 9000}
    member_rows = [(member, None, None, day(0)) for member in last_active_days] * 2
    member_rows += [(member, "nine lifetimes", None, None) for member in range(9)]
    member_rows += [(None, None, None, day(0)), (12, None, None, day(301))]
    activity_rows = [
        (member, day(n), None, None, day(300)) for member, n in last_active_days.items()
    ]

    source = write_source(tmp_path, members=member_rows, daily_metrics=activity_rows)
    assert [fit[:3] for fit in assert_maximum_likelihood(spark, source)] == [
        (None, 12, 11)
    ]


def assert_maximum_likelihood(spark, source: str) -> list[tuple]:
    lifetimes_sql = """
        SELECT plan_type, list([lifetime_days, is_gone::INT])
        FROM ${member_lifetimes}
        JOIN (SELECT DISTINCT member_id, plan_type FROM members) USING (member_id)
        GROUP BY plan_type
        HAVING count(DISTINCT lifetime_days) FILTER (is_gone) >= 10
    """
    by_plan = dict(fetch_sql_rows(source, expand_includes(lifetimes_sql)))
    fits = collect_rows(queries.member_lifetime_fit(spark, source))

    def log_likelihood(plan: str, shape: float, scale: float) -> float:
        days, is_churned = np.array(by_plan[plan]).T
        log_hazard = np.log(shape / scale) + (shape - 1) * np.log(days / scale)
        return (is_churned * log_hazard - (days / scale) ** shape).sum()

    assert {fit[0] for fit in fits} == by_plan.keys()
    for plan, n_members, n_churned, shape, scale, median in fits:
        assert (n_members, n_churned) == (
            len(by_plan[plan]),
            sum(churned for _, churned in by_plan[plan]),
        )
        assert math.exp(-((median / scale) ** shape)) == pytest.approx(0.5)
        for factor in (0.9999, 1.0001):
            assert log_likelihood(plan, shape, scale) > log_likelihood(
                plan, shape * factor, scale
            )
            assert log_likelihood(plan, shape, scale) > log_likelihood(
                plan, shape, scale * factor
            )
    return fits


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positives = is_positive.sum()
    rank_sum = scores.rank()[is_positive].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~is_positive).sum()
    )


def test_churn_risk_outperforms_active_days_baseline(spark, medium_source):
    scored = (
        assert_churn_outcomes(spark, medium_source).dropna().astype({"churned": bool})
    )
    baseline_auc = compute_roc_auc(-scored["early_days"], scored["churned"])

    assert compute_roc_auc(scored["risk"], scored["churned"]) >= baseline_auc
    assert scored["risk"].mean() == pytest.approx(scored["churned"].mean(), abs=0.07)


def test_churn_risk_handles_edge_case_rows(spark, awkward_source):
    assert_churn_outcomes(spark, awkward_source)


def assert_churn_outcomes(spark, source: str) -> pd.DataFrame:
    outcomes_sql = """
        SELECT member_id, signup_date,
               CASE WHEN signup_date + 32 <= ${today}
                    THEN count(*) FILTER (metric_date - signup_date BETWEEN 28 AND 32) = 0 END,
               count(*) FILTER (metric_date - signup_date BETWEEN 0 AND 13)
        FROM ${member_signups} LEFT JOIN ${active_days} USING (member_id)
        WHERE signup_date >= '2024-11-01'
        GROUP BY member_id, signup_date ORDER BY member_id
    """
    expected = fetch_sql_rows(source, expand_includes(outcomes_sql))
    scored = sorted(collect_rows(queries.churn_risk_scores(spark, source)))
    assert [row[:3] for row in scored] == [row[:3] for row in expected]
    assert all(0 <= row[3] <= 1 for row in scored)
    columns = ["churned", "risk", "early_days"]
    return pd.DataFrame(
        [(*s[2:], e[3]) for s, e in zip(scored, expected)], columns=columns
    )


def test_churn_risk_uses_only_first_two_weeks_of_activity(spark):
    member_rows = [
        (member, "pro", None, day(0 if member < 20 else 100)) for member in range(23)
    ]
    activity_rows = [(member, day(n)) for member in range(10) for n in (1, 12, 30)]
    activity_rows += [
        (21, day(99)),
        (21, day(114)),
        (21, day(130)),
        (22, day(101)),
        (22, day(113)),
    ]
    risk_df = predict_churn_risk(
        create_raw_df(spark, MEMBERS, member_rows),
        create_raw_df(spark, DAILY_METRICS, activity_rows),
        create_raw_df(spark, FEATURE_EVENTS, [(*row, "a") for row in activity_rows]),
        today=day(200),
        score_from=day(100),
    )
    risk_by_member = dict(collect_rows(risk_df.select("member_id", "risk")))
    assert risk_by_member[20] == risk_by_member[21] > 0.5 > risk_by_member[22]


def test_segments_are_comparable_to_reference_k_means(spark, source):
    usage_sql = "SELECT DISTINCT member_id, feature, event_date FROM ${dated_events}"
    member_ids, features, _ = zip(*fetch_sql_rows(source, expand_includes(usage_sql)))
    use_days = pd.crosstab(pd.Series(member_ids), pd.Series(features))
    use_days = use_days[use_days.sum(axis=1) >= 10]
    result = queries.member_usage_segments(spark, source).toArrow().sort_by("member_id")
    segments = result["segment"].to_numpy()
    profiles = use_days.div(use_days.sum(axis=1), axis=0).to_numpy()

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    def compute_reference_inertia(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(5, size=len(profiles))
        for _ in range(20):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        return (compute_centroid_distances(labels).min(axis=1) ** 2).sum()

    distances = compute_centroid_distances(segments)
    assigned_distances = distances[np.arange(len(profiles)), segments]
    assert result["member_id"].to_pylist() == list(use_days.index)
    assert result["use_days"].to_pylist() == list(use_days.sum(axis=1))
    assert set(segments) == set(range(5))
    assert result["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        min(map(compute_reference_inertia, range(20)))
        >= 0.75 * (assigned_distances**2).sum()
    )


@pytest.mark.parametrize("n_profiles", [1, 5])
def test_one_segment_per_profile_with_at_most_k_profiles(spark, n_profiles):
    member_ids = range(300)
    rows = [(m, day(n), "common") for m in member_ids for n in range(10)]
    rows += [(m, day(n), "rare") for m in range(n_profiles) for n in range(m)]
    segments = cluster_members_by_usage(
        create_raw_df(spark, FEATURE_EVENTS, rows)
    ).collect()

    assert len({row.segment for row in segments}) == n_profiles
    assert max(row.distance for row in segments) < 1e-9


def test_suggestions_are_ranked_and_exclude_used_features(spark, source):
    get_suggestions_and_history(spark, source)


def test_suggestions_outperform_popularity_baseline(spark, medium_source):
    suggested, used, adopted_later = get_suggestions_and_history(spark, medium_source)
    popularity = Counter(feature for features in used.values() for feature in features)
    by_popularity = sorted(
        popularity, key=lambda feature: (-popularity[feature], feature)
    )
    baseline = {m: [f for f in by_popularity if f not in used[m]][:3] for m in used}

    def count_hits(suggestions: dict[int, list[str]]) -> int:
        return sum(
            not adopted_later[m].isdisjoint(features)
            for m, features in suggestions.items()
        )

    assert count_hits(suggested) >= 1.2 * count_hits(baseline)


def get_suggestions_and_history(spark, source: str) -> tuple[dict, dict, dict]:
    used = defaultdict(set)
    adopted_later = defaultdict(set)
    ranked = defaultdict(list)
    for member, feature, first_day, _ in fetch_sql_rows(
        source, expand_includes("FROM ${first_feature_use}")
    ):
        if first_day:
            (used if first_day < NEW_YEAR else adopted_later)[member].add(feature)
    for member, *suggestion in sorted(
        collect_rows(queries.next_feature_suggestions(spark, source))
    ):
        ranked[member].append(suggestion)

    features = set().union(*used.values())
    assert ranked.keys() == {member for member in used if used[member] != features}
    for member, suggestions in ranked.items():
        ranks, names, scores = zip(*suggestions)
        candidates = features - used[member]
        assert ranks == (1, 2, 3)[: len(candidates)]
        assert len(candidates.intersection(names)) == len(names)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    return (
        {m: [name for _, name, _ in rows] for m, rows in ranked.items()},
        used,
        adopted_later,
    )


def test_suggestions_are_independent_of_tiling_and_post_cutoff_events(
    spark, small_source
):
    events_df = read_raw(spark, small_source, FEATURE_EVENTS)
    training_df = events_df.where(col("event_date") < NEW_YEAR)
    tiled_df = suggest_features(training_df, NEW_YEAR, max_cells=1000)
    assert_same_rows(tiled_df, collect_rows(suggest_features(events_df, NEW_YEAR)))


def test_forecast_outperforms_naive_last_week_baseline(spark, medium_source):
    counts = fetch_sql_rows(
        medium_source, expand_includes("FROM ${weekly_unique_users}")
    )
    users = Counter({(feature, week): n for week, feature, n in counts if week})
    forecasts = collect_rows(queries.weekly_users_forecast(spark, medium_source))
    weeks = [date(2025, 3, monday) for monday in (3, 10, 17, 24)]
    known_features = {feature for feature, week in users if week < weeks[0]}

    expected = [
        (feature, week, users[feature, week])
        for feature in known_features
        for week in weeks
    ]
    assert_same_rows([row[:3] for row in forecasts], expected)
    error = sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)
    assert error <= sum(
        abs(n - users[feature, day(-7, weeks[0])]) for feature, _, n in expected
    )


def test_forecast_does_not_leak_holdout_weeks(spark):
    rows = [
        (member, day(7 * week), "steady")
        for week in range(-60, 0)
        for member in range(3)
    ]
    rows += [(member, day(-21), "retired") for member in range(50)]
    rows += [
        (member, day(0), name)
        for member in range(20)
        for name in ("steady", "launched")
    ]
    rows += [(1, None, "undated"), (None, day(-7), "unattributed")]
    forecasts = backtest_forecast(
        create_raw_df(spark, FEATURE_EVENTS, rows), today=day(30)
    ).collect()

    steady_rows = sorted(row[1:] for row in forecasts if row.feature == "steady")
    assert steady_rows == [
        (day(0), 20, 3.0),
        (day(7), 0, 3.0),
        (day(14), 0, 3.0),
        (day(21), 0, 3.0),
    ]
    assert {row.feature for row in forecasts} == {"steady", "retired"}
    assert all(row.forecast_users >= 0 for row in forecasts)


def test_forecast_history_starts_at_first_week_of_feature(spark):
    rows = [(member, day(-7 * week), "young") for week in (1, 2) for member in range(8)]
    forecasts = backtest_forecast(
        create_raw_df(spark, FEATURE_EVENTS, rows), today=day(30)
    ).collect()
    assert [row.forecast_users for row in forecasts] == [8.0] * 4
