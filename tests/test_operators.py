"""Test the generic operators against brute force, with size limits low enough to take effect."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.compare import assert_same_rows, collect_rows
from tests.tables import day, create_raw_df
from usagemill.operators.as_of import with_value_as_of
from usagemill.operators.date_sets import (
    collect_member_dates,
    runs,
    explode_with_adjacent_days,
)
from usagemill.operators.gaps import fill_gaps
from usagemill.operators.pair_sums import compute_pair_sums
from usagemill.operators.quantiles import compute_exact_quantile
from usagemill.operators.skew import with_group_aggregates
from usagemill.sources.schemas import DAILY_METRICS


def test_date_sets_yield_adjacent_days_and_runs(spark):
    rows = [(1, day(n)) for n in (9, 0, 1, 1, 3)] + [
        (1, None),
        (None, day(2)),
        (2, None),
    ]
    date_sets_df = collect_member_dates(
        create_raw_df(spark, DAILY_METRICS, rows), "metric_date"
    )

    assert collect_rows(explode_with_adjacent_days(date_sets_df)) == [
        (1, day(0), None, day(1)),
        (1, day(1), day(0), day(3)),
        (1, day(3), day(1), day(9)),
        (1, day(9), day(3), None),
    ]
    assert collect_rows(runs(date_sets_df, max_step=2)) == [
        (1, day(0), day(3), 3, None),
        (1, day(9), day(9), 1, day(3)),
    ]


def test_fill_gaps_includes_series_outside_range(spark):
    rows = [("inside", 2, 5), ("inside", 6, 7), ("before", -4, 1), (None, 10, 1)]
    counts_df = spark.createDataFrame(rows, "series string, point int, n long")
    input_counts = {(series, point): n for series, point, n in rows}
    grid = product(["inside", "before", None], range(0, 9, 2))

    filled_df = fill_gaps(counts_df, ["series"], "point", lit(0), lit(8), step=2)
    assert_same_rows(filled_df, [(*key, input_counts.get(key, 0)) for key in grid])
    assert fill_gaps(counts_df, ["series"], "point", lit(4), lit(2), step=2).isEmpty()


@pytest.mark.parametrize("percent", [50, 95])
def test_exact_quantile_matches_nearest_rank(spark, percent):
    rng = random.Random(2)
    groups = {
        "one bucket": [1000 + rng.random() for _ in range(101)],
        "spread": [rng.lognormvariate(0, 5) for _ in range(200)],
        "ties": [0.0] * 10 + [3.0] * 10,
        None: [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    values_df = spark.createDataFrame(
        [*rows, ("unmeasured", None)], "name string, value double"
    )
    assert_same_rows(
        compute_exact_quantile(values_df, ["name"], "value", percent, "result"),
        [
            (name, sorted(v)[math.ceil(len(v) * percent / 100) - 1])
            for name, v in groups.items()
        ],
    )


def test_salted_join_is_correct_and_spreads_hot_key_across_partitions(
    spark, shuffled_joins
):
    key = when(col("id") % 10 < 9, 0).otherwise(col("id") % 500).alias("key")
    skewed_df = spark.range(0, 6400, numPartitions=32).select(key, "id")
    joined_df = with_group_aggregates(
        skewed_df, ["key"], F.max("id").alias("top"), rows_per_salt=100
    )

    expected_df = skewed_df.withColumn(
        "top", F.max("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(joined_df, collect_rows(expected_df))
    partition_sizes = Counter(
        row[-1] for row in collect_rows(joined_df.select("*", spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 6400 / 3


def test_as_of_lookup_respects_validity_bounds(spark):
    periods_df = spark.createDataFrame(
        [(1, day(1), day(2), "a"), (1, day(4), day(4), None), (1, day(5), None, "b")],
        "member_id long, valid_from date, valid_to date, plan string",
    )
    plans = [None, "a", "a", None, None, "b", "b"]
    expected = [(1, day(n), plan) for n, plan in enumerate(plans)]
    expected += [(1, None, None), (2, day(5), None), (None, day(5), None)]
    metrics_df = create_raw_df(spark, DAILY_METRICS, [row[:2] for row in expected])
    keys_df = metrics_df.select("member_id", "metric_date")
    result_df = with_value_as_of(
        keys_df, periods_df, "member_id", "metric_date", "plan"
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("max_cells", [1, 150, 1_000_000])
def test_pair_sums_are_independent_of_max_cells(spark, max_cells):
    rng = random.Random(3)
    items = [None, "", *"abcdefgh"]
    rows = [
        (rng.sample(items, rng.randrange(5)), rng.sample(items, 3), weight)
        for weight in range(1, 80)
    ]
    expected = Counter()
    for left, right, weight in rows:
        expected.update(dict.fromkeys(product(left, right), weight))

    baskets_df = spark.createDataFrame(
        rows, "a array<string>, b array<string>, w int"
    ).coalesce(2)
    sums_df = compute_pair_sums(baskets_df, {"total": col("w")}, "a", "b", max_cells)
    assert_same_rows(sums_df, [(*pair, total) for pair, total in expected.items()])
