"""Suggest features that a member has not tried yet.

A candidate's score is its momentum times the square of the member's affinity for it:

- Momentum is the number of members who recently discovered the feature. Features first used in a
  member's first week are excluded, since they reflect onboarding rather than choice.
- Affinity is the average lift from the member's features to the candidate, weighted by days of
  use. A lift above 1 means that two features share more members than expected by chance.
"""

from collections.abc import Iterator
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from usagemill.adoption.weekly import aggregate_feature_usage
from usagemill.functions.dates import date_literal
from usagemill.members import FIRST_WEEK_DAYS
from usagemill.operators.pair_sums import (
    MAX_MATRIX_CELLS,
    membership,
    compute_pair_sums,
)
from usagemill.parallel import broadcast
from usagemill.storage.workspace import materialize

N_SUGGESTIONS = 3
MOMENTUM_DAYS = 56

# Added to a pair's observed and expected member counts to shrink the lift of rare pairs toward 1.
LIFT_SMOOTHING = 10

_SUGGESTION_SCHEMA = "member_id long, suggestion_rank int, feature string, score double"


def suggest_features(
    events: DataFrame,
    cutoff_date: date,
    k: int = N_SUGGESTIONS,
    max_cells: int = MAX_MATRIX_CELLS,
) -> DataFrame:
    """Return each member's top `k` untried features, based on events before `cutoff_date`.

    Tasks score members against a broadcast lift matrix, so candidates outside the top `k` never
    become rows. If the matrix would exceed `max_cells`, the candidates are split into tiles. Tiles
    are collected, scored and materialized one at a time, then merged into an overall top `k`.
    """
    baskets = materialize(_build_baskets(events, cutoff_date), "baskets")
    features = materialize(_momentum(baskets), "features")
    lifts = materialize(_compute_lifts(baskets), "lifts")
    usage = baskets.select("member_id", "items.feature", "items.share")

    n_features = max(1, features.count())
    tile_width = max(1, max_cells // n_features)

    def score_tile(start: int) -> DataFrame:
        tile = features.filter(col("place").between(start, start + tile_width - 1))
        scorer = broadcast(events.sparkSession, _TileScorer(tile, lifts, k, max_cells))
        scored = usage.mapInArrow(
            lambda batches: scorer.value.score_partition(batches), _SUGGESTION_SCHEMA
        )
        try:
            return materialize(scored, "suggestions")
        finally:
            scorer.destroy()

    tile_results = [score_tile(start) for start in range(1, n_features + 1, tile_width)]
    if len(tile_results) == 1:
        return tile_results[0]
    rank_window = Window.partitionBy("member_id").orderBy(desc("score"), "feature")
    return (
        reduce(DataFrame.unionByName, tile_results)
        .withColumn("suggestion_rank", row_number().over(rank_window))
        .filter(col("suggestion_rank") <= k)
    )


def _build_baskets(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Collect each member's features with their usage `share` and `is_discovery` flag."""
    member_window = Window.partitionBy("member_id")
    adoption_date = col("first_event_date")
    is_recent = adoption_date >= date_literal(cutoff_date) - MOMENTUM_DAYS
    is_after_first_week = (
        adoption_date >= F.min(adoption_date).over(member_window) + FIRST_WEEK_DAYS
    )
    items = collect_list(struct("feature", "share", "is_discovery"))
    return (
        aggregate_feature_usage(
            events.filter(col("event_date") < date_literal(cutoff_date))
        )
        .withColumn("share", col("use_days") / F.sum("use_days").over(member_window))
        .withColumn("is_discovery", is_recent & is_after_first_week)
        .groupBy("member_id")
        .agg(items.alias("items"))
    )


def _momentum(baskets: DataFrame) -> DataFrame:
    return (
        baskets.select(inline("items"))
        .groupBy("feature")
        .agg((count_if("is_discovery") + 0.5).alias("momentum"))
        .withColumn("place", row_number().over(Window.orderBy("feature")))
    )


def _compute_lifts(baskets: DataFrame) -> DataFrame:
    observed = col("members").cast("double")
    pair_counts = compute_pair_sums(baskets, {"members": lit(1)}, "items.feature")
    pairs = materialize(
        pair_counts.filter(col("left_item") != col("right_item")), "pairs"
    )
    expected = (
        F.sum(observed).over(Window.partitionBy("left_item"))
        * F.sum(observed).over(Window.partitionBy("right_item"))
        / pairs.agg(F.sum(observed)).scalar()
    )
    return pairs.select(
        col("left_item").alias("used"),
        col("right_item").alias("feature"),
        ((observed + LIFT_SMOOTHING) / (expected + LIFT_SMOOTHING)).alias("lift"),
    )


class _TileScorer:
    """Scoring model for one tile of candidates. Pairs with no shared members have a lift of 1."""

    def __init__(self, tile: DataFrame, lifts: DataFrame, k: int, max_cells: int):
        candidates = tile.toArrow().sort_by("place")
        pairs = lifts.join(tile, "feature", "left_semi").toArrow().sort_by("used")
        self._candidates = candidates["feature"].combine_chunks()
        self._momentum = candidates["momentum"].to_numpy()
        self._sources = pc.unique(pairs["used"])
        self._excess_lift = np.zeros((len(self._sources), len(self._candidates)))
        source_idx = pc.index_in(pairs["used"], self._sources).to_numpy()
        candidate_idx = pc.index_in(pairs["feature"], self._candidates).to_numpy()
        self._excess_lift[source_idx, candidate_idx] = pairs["lift"].to_numpy() - 1
        self._k = k
        self._rows_at_once = max(1, max_cells // max(1, *self._excess_lift.shape))

    def score_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, self._rows_at_once):
                yield self._best(batch.slice(start, self._rows_at_once))

    def _best(self, baskets: pa.RecordBatch) -> pa.RecordBatch:
        used_features = baskets["feature"]
        shares = baskets["share"].flatten().to_numpy()
        affinity = (
            1 + membership(used_features, self._sources, shares) @ self._excess_lift
        )
        is_untried = membership(used_features, self._candidates) == 0
        scores = np.where(is_untried, self._momentum * affinity**2, -np.inf)
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, : self._k]
        member_idx, rank = np.nonzero(np.take_along_axis(is_untried, top_k, axis=1))
        candidate_idx = top_k[member_idx, rank]
        return pa.record_batch(
            {
                "member_id": baskets["member_id"].take(member_idx),
                "suggestion_rank": (rank + 1).astype(np.int32),
                "feature": self._candidates.take(candidate_idx),
                "score": scores[member_idx, candidate_idx],
            }
        )
