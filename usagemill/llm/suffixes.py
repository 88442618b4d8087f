"""Suffix array and LCP intervals over sequences of ids, built with DataFrame operations only.

An id that occurs only once cannot be part of a repeat. It is dropped and terminates the preceding
suffixes, just like the end of a sequence.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from usagemill.llm.documents import stored
from usagemill.llm.groups import (
    hash_chunk,
    index_chunk,
    with_group_aggregates,
    with_exclusive_prefix_sum,
)


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort the suffixes of `symbols` by prefix doubling.

    The input has `doc_id`, a contiguous `pos` and a hashed `symbol`. Rows with a repeated symbol
    are returned with their suffix's `length` and `rank`, the number of smaller suffixes.
    `parted_at` is the depth at which the suffix was distinguished from the previous rank. Each
    iteration doubles the depth and only refines suffixes that are still tied (Larsson and
    Sadakane, 2007). Tied suffixes are counted, never collected.
    """
    columns = [*symbols.columns, "rank", "parted_at"]
    state = _with_offset_ranks(_compute_initial_ranks(symbols), 1)
    depth = 1
    resolved_dfs = []
    n_suffixes = state.count()
    while True:
        depth *= 2
        # Retain a resolved suffix only while a tied suffix may still need to look up its rank.
        retained = state.filter("awaited AND NOT tied").select(
            *columns, "depth", "tied"
        )
        refined = _refine_ranks(state, depth, n_suffixes).select(retained.columns)
        state = _with_offset_ranks(refined.union(retained), depth)
        resolved_dfs.append(
            state.filter((col("depth") == depth) & ~col("tied")).select(columns)
        )
        if state.filter("tied").isEmpty():
            break

    island_id = col("pos") - row_number().over(
        Window.partitionBy("doc_id").orderBy("pos")
    )
    length = F.max("pos").over(Window.partitionBy("doc_id", "stretch")) - col("pos") + 1
    suffixes = reduce(DataFrame.union, resolved_dfs).withColumn("stretch", island_id)
    return stored(suffixes.select(*columns, length.alias("length")), "suffixes")


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Build the longest common prefix (LCP) array, with one row per `rank`.

    Each row has the suffix count (`size`), the `first` suffix and the `lcp` with the previous rank.
    """
    ranks = suffixes.groupBy("rank", "symbol", "length", "parted_at").agg(
        count("*").alias("size"), F.min(struct("doc_id", "pos")).alias("first")
    )
    ranks = stored(ranks, "ranks")
    previous_ranks = ranks.select(
        (col("rank") + col("size")).alias("rank"), col("first").alias("b")
    )
    adjacent_pairs = (
        ranks.filter("parted_at > 1")
        .join(previous_ranks, "rank")
        .selectExpr(
            "rank", "parted_at", "first.*", "b.doc_id other", "b.pos - first.pos shift"
        )
    )
    lcp = ranks.join(
        _compute_pair_lcp(adjacent_pairs, suffixes), "rank", "left"
    ).fillna({"lcp": 0})
    return stored(lcp.drop("parted_at"), "lcp")


def find_lcp_intervals(lcp: DataFrame, min_length: int) -> DataFrame:
    """Find maximal rank intervals of two or more suffixes sharing a prefix of `min_length` symbols.

    Each `rank` in an interval gets the common prefix length (`shared`), the number of occurrences
    of that prefix (`copies`) and its first occurrence (`earliest`).
    """
    is_interval_start = col("lcp") < min_length
    chunk = index_chunk("rank", lcp.agg(F.sum("size")).first()[0] or 0)
    labeled_ranks = with_exclusive_prefix_sum(
        lcp, "opened", is_interval_start, ["symbol"], chunk, ["rank"]
    )
    labeled_ranks = labeled_ranks.withColumn(
        "interval", col("opened") + is_interval_start.cast("long")
    )
    intervals = with_group_aggregates(
        stored(labeled_ranks, "intervals"),
        ["symbol", "interval"],
        F.min(when(is_interval_start, col("length")).otherwise(col("lcp"))).alias(
            "shared"
        ),
        F.sum("size").alias("copies"),
        F.min("first").alias("earliest"),
    )
    repeats = intervals.filter((col("copies") > 1) & (col("shared") >= min_length))
    return repeats.select("rank", "shared", "copies", "earliest")


def _compute_initial_ranks(symbols: DataFrame) -> DataFrame:
    symbols = stored(symbols, "symbols")
    repeated_symbols = symbols.groupBy("symbol").count().filter("count > 1")
    ranks = with_exclusive_prefix_sum(
        repeated_symbols, "rank", col("count"), [], hash_chunk("symbol"), ["symbol"]
    )
    initial_state = {"parted_at": lit(1), "depth": lit(1), "tied": lit(True)}
    return symbols.join(ranks.drop("count"), "symbol").withColumns(initial_state)


def _with_offset_ranks(state: DataFrame, depth: int) -> DataFrame:
    """Add the rank and tie flag at `pos + depth` and the tie flag at `pos - depth`; materialize."""
    position_window = Window.partitionBy("doc_id").orderBy("pos")
    lead_window, lag_window = (
        position_window.rangeBetween(offset, offset) for offset in (depth, -depth)
    )
    offset_columns = {
        "onward": coalesce(F.max("rank").over(lead_window), lit(-1)),
        "onward_tied": coalesce(F.max("tied").over(lead_window), lit(False)),
        "awaited": F.max("tied").over(lag_window),
    }
    return stored(state.withColumns(offset_columns), "doubling")


def _refine_ranks(state: DataFrame, depth: int, n_suffixes: int) -> DataFrame:
    """Split each group of tied suffixes by the rank of their second halves."""
    tied = state.filter("tied")
    subgroups = tied.groupBy("rank", "onward").count()
    subgroups = with_exclusive_prefix_sum(
        subgroups,
        "smaller",
        col("count"),
        ["rank"],
        index_chunk("onward", n_suffixes),
        ["onward"],
    )
    return tied.join(subgroups, ["rank", "onward"]).withColumns(
        {
            "rank": col("rank") + col("smaller"),
            "parted_at": when(col("smaller") > 0, depth).otherwise(col("parted_at")),
            "depth": lit(depth),
            "tied": (col("count") > 1) & col("onward_tied"),
        }
    )


def _compute_pair_lcp(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute the `lcp` of the suffixes at `pos` in `doc_id` and at `pos + shift` in `other`.

    Overlapping pairs on the same diagonal end at the same mismatch, so each pair only compares
    symbols up to the start of the next. This keeps the work near-linear even for very long repeats.
    """
    diagonal_keys = ["doc_id", "other", "shift"]
    descending_window = Window.partitionBy(*diagonal_keys).orderBy(desc("pos"))
    stop_pos = least(col("pos") + col("parted_at"), lag("pos").over(descending_window))
    symbols = suffixes.select("doc_id", "pos", "symbol")
    mismatch_pos = when(col("ours") == col("theirs"), None).otherwise(col("at"))
    return (
        pairs.withColumn("stop", stop_pos)
        .withColumn("at", explode(sequence("pos", col("stop") - 1)))
        .withColumn("other_at", col("at") + col("shift"))
        .join(symbols.toDF("doc_id", "at", "ours"), ["doc_id", "at"], "left")
        .join(
            symbols.toDF("other", "other_at", "theirs"), ["other", "other_at"], "left"
        )
        .groupBy(*diagonal_keys, "pos", "rank")
        .agg(F.min(mismatch_pos).alias("mismatch"))
        .select(
            "rank",
            (F.min("mismatch").over(descending_window) - col("pos")).alias("lcp"),
        )
    )
