"""Frequent itemset mining to find features that members adopt together.

As in Apriori, candidates are generated by extending frequent itemsets one feature at a time.
Baskets are packed once into bitmap blocks with one bit per member and feature. A task counts an
itemset with a bitwise AND of its features' bitmaps, so basket subsets are never enumerated and
task memory is independent of the number of members and itemsets.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from usagemill.adoption.weekly import filter_attributed_events
from usagemill.functions.ratios import ratio
from usagemill.operators.pair_sums import membership
from usagemill.storage.workspace import materialize

MIN_SUPPORT = Fraction(5, 100)
MIN_MEMBERS = 10

# Approximate number of itemsets and bitmap blocks that a task processes at a time.
ITEMSETS_PER_PASS = 20_000
_BLOCKS_PER_SHARD = 256


def find_frequent_itemsets(
    events: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_members: int = MIN_MEMBERS,
    sets_per_pass: int = ITEMSETS_PER_PASS,
) -> DataFrame:
    """Find all itemsets of two or more features that meet both `min_support` and `min_members`."""
    events_by_member = filter_attributed_events(events).groupBy("member_id")
    baskets = materialize(
        events_by_member.agg(collect_set("feature").alias("features")), "baskets"
    )
    n_baskets = baskets.count()
    is_frequent = col("members") >= max(min_members, math.ceil(min_support * n_baskets))

    frequent_items = materialize(
        baskets.select(explode("features").alias("feature"))
        .groupBy("feature")
        .agg(count("*").alias("members"))
        .filter(is_frequent)
        .select(array("feature").alias("features"), "members"),
        "bundles",
    )
    # Safe to collect: the row count is at most the mean basket size divided by `min_support`.
    features = sorted(row.features[0] for row in frequent_items.collect())
    blocks = materialize(_pack(baskets, features), "basket-bits")
    n_shards = blocks.count() // _BLOCKS_PER_SHARD + 1

    levels = [frequent_items]
    while n_itemsets := levels[-1].count():
        grid_shape = math.ceil(n_itemsets / sets_per_pass), n_shards
        candidates = _count_candidate_itemsets(
            levels[-1], blocks, features, *grid_shape
        )
        levels.append(materialize(candidates.filter(is_frequent), "bundles"))

    size = F.size("features")
    support = ratio("members", lit(n_baskets))
    bundles = reduce(DataFrame.union, levels).filter(size >= 2)
    return bundles.select(
        "features", size.alias("n_features"), "members", support.alias("support")
    )


def _pack(baskets: DataFrame, features: list[str]) -> DataFrame:
    """Pack baskets into `bits` blocks: one bitmap of 64-bit words per feature, in order."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_feature = (
                membership(batch["features"], pa.array(features, pa.string())).T != 0
            )
            padded = np.pad(has_feature, [(0, 0), (0, -batch.num_rows % 64)])
            yield pa.record_batch({"bits": [np.packbits(padded, axis=1).tobytes()]})

    return baskets.select("features").mapInArrow(pack_batches, "bits binary")


def _count_candidate_itemsets(
    itemsets: DataFrame,
    blocks: DataFrame,
    features: list[str],
    n_passes: int,
    n_shards: int,
) -> DataFrame:
    """Count `members` for every extension of an itemset by one feature that sorts after its own.

    Itemsets are hash-partitioned into passes and blocks into shards. Both sides are replicated so
    that every pass is cogrouped with every shard.
    """

    def count_tile(tile_itemsets: pa.Table, tile_blocks: pa.Table) -> pa.Table:
        feature_names = pa.array(features)
        feature_lists = tile_itemsets["features"].combine_chunks()
        size = len(feature_lists[0]) if len(feature_lists) else 1
        prefixes = (
            pc.index_in(feature_lists.flatten(), feature_names)
            .to_numpy()
            .reshape(-1, size)
        )
        member_counts = np.zeros((len(prefixes), len(features)), np.int64)
        for block in tile_blocks["bits"]:
            bitmaps = np.frombuffer(block.as_py(), np.uint64).reshape(len(features), -1)
            prefix_bitmaps = reduce(
                np.bitwise_and, (bitmaps[column] for column in prefixes.T)
            )
            for feature_index, feature_bitmap in enumerate(bitmaps):
                can_extend = prefixes[:, -1] < feature_index
                popcounts = np.bitwise_count(
                    prefix_bitmaps[can_extend] & feature_bitmap
                )
                member_counts[can_extend, feature_index] += popcounts.sum(
                    axis=1, dtype=np.int64
                )
        prefix_indices, feature_indices = np.nonzero(member_counts)
        candidates = feature_names.take(
            np.column_stack([prefixes[prefix_indices], feature_indices]).ravel()
        )
        candidates = pa.FixedSizeListArray.from_arrays(candidates, size + 1).cast(
            pa.list_(pa.string())
        )
        return pa.table(
            {
                "features": candidates,
                "members": member_counts[prefix_indices, feature_indices],
            }
        )

    def bucket_and_replicate(
        df: DataFrame, column: str, n_buckets: int, n_replicas: int
    ) -> DataFrame:
        replica_id = explode(sequence(lit(0), lit(n_replicas - 1)))
        return df.select(column, pmod(F.hash(column), lit(n_buckets)), replica_id)

    tile_key = ["pass", "share"]
    passes = bucket_and_replicate(itemsets, "features", n_passes, n_shards).toDF(
        "features", *tile_key
    )
    shards = bucket_and_replicate(blocks, "bits", n_shards, n_passes).toDF(
        "bits", *reversed(tile_key)
    )
    tiles = passes.groupBy(*tile_key).cogroup(shards.groupBy(*tile_key))
    partial_counts = tiles.applyInArrow(
        count_tile, "features array<string>, members long"
    )
    return partial_counts.groupBy("features").agg(F.sum("members").alias("members"))
