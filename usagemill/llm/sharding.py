"""Size-balanced sharding with longest-processing-time (LPT) scheduling (Graham, 1969).

Groups are assigned, largest first, to the least loaded shard. Groups of equal size are
interchangeable, so the scheduler only needs a histogram of group sizes. A corpus of B bytes has
fewer than sqrt(2 B) distinct sizes. These are streamed through the heap, while the groups
themselves stay distributed.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from usagemill.functions.columns import integer_divide
from usagemill.llm.documents import doc_id, stored, text_or_empty
from usagemill.llm.groups import hash_chunk, with_exclusive_prefix_sum

N_SHARDS = 24

# Per-row overhead in addition to the text: the size of the id.
ROW_BYTES = 8

# Maximum number of rows with the same id, group and size to number in a single task.
_MAX_REPEATS = 10_000


class ShardLoadHeap:
    """Min-heap of shards ordered by load, with ties broken by the lower shard number."""

    def __init__(self, n_shards: int):
        self._heap = [(0, shard) for shard in range(n_shards)]

    def deal(self, size: int, n_groups: int) -> Counter[int]:
        """Assign each group of `size` to the least loaded shard and return the count per shard."""
        shard_counts = (
            self._fill_up(size, n_groups) if n_groups > len(self._heap) else Counter()
        )
        for _ in range(n_groups - shard_counts.total()):
            load, shard = self._heap[0]
            heapq.heapreplace(self._heap, (load + size, shard))
            shard_counts[shard] += 1
        return shard_counts

    def _fill_up(self, size: int, n_groups: int) -> Counter[int]:
        """Bulk-assign groups by water-filling, up to the load that divisible groups would reach."""
        cumulative_loads = accumulate(load for load, _ in sorted(self._heap))
        target_load = min(
            (size * n_groups + load) // n for n, load in enumerate(cumulative_loads, 1)
        )
        shard_counts = +Counter(
            {shard: (target_load - load) // size for load, shard in self._heap}
        )
        self._heap = [
            (load + size * shard_counts[shard], shard) for load, shard in self._heap
        ]
        heapq.heapify(self._heap)
        return shard_counts


def assign_shards(
    docs: DataFrame, n_shards: int = N_SHARDS, group: Column | None = None
) -> DataFrame:
    """Add each row's `size` in bytes, `shard` and `slot` (contiguous from 0 within the shard).

    Rows with the same `group` value (the text by default) go to the same shard, so shard sizes
    differ by at most the largest group. Slots follow a deterministic pseudorandom order. A null
    text or group is treated as an empty string. Every row gets a unique slot, including duplicate
    rows and rows with a null id. Groups of equal size are assigned in hash order. Existing columns
    with the same names are overwritten, and empty input returns no rows.

    Rows with the same id, group and size get consecutive slots in arbitrary order. If there are too
    many for one task, their key is salted, which does not change the slots they or other rows use.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    group_key = (
        text_or_empty() if group is None else coalesce(group.cast("string"), lit(""))
    )
    passthrough_columns = docs.drop("size", "shard", "slot").columns
    rows = docs.select(
        struct(unhex(sha2(group_key, 256)).alias("group"), doc_id()).alias("entry"),
        (octet_length(text_or_empty()).cast("long") + ROW_BYTES).alias("size"),
        *(
            docs[f"`{name}`"].alias(f"other_{i}")
            for i, name in enumerate(passthrough_columns)
        ),
    )
    entry_counts = _count_entries(rows)
    sort_keys = ["draw", "entry.group", "entry.doc_id", "size"]
    if not entry_counts.filter(col("count") > _MAX_REPEATS).isEmpty():
        # Materialize the generated ids so that the salt stays stable under recomputation.
        rows = stored(rows.withColumn("place", monotonically_increasing_id()), "rows")
        salt = integer_divide("place", _MAX_REPEATS)
        rows = rows.withColumn("entry", col("entry").withField("part", salt))
        entry_counts = _count_entries(rows)
        sort_keys.append("entry.part")
    group_loads = entry_counts.groupBy("group").agg(
        F.sum(col("size") * col("count")).alias("load")
    )
    assignments = entry_counts.join(
        _assign_group_shards(stored(group_loads, "groups"), n_shards), "group"
    )
    sort_hash = xxhash64("entry.group", "entry.doc_id")
    assignments = stored(
        assignments.withColumn("draw", sort_hash).drop("group"), "placed"
    )
    slots = with_exclusive_prefix_sum(
        assignments, "slot", col("count"), ["shard"], hash_chunk("draw"), sort_keys
    )
    duplicate_index = (
        row_number().over(Window.partitionBy("entry", "size").orderBy("size")) - 1
    )
    return rows.join(slots, ["entry", "size"]).select(
        *(col(f"other_{i}").alias(name) for i, name in enumerate(passthrough_columns)),
        "size",
        "shard",
        (col("slot") + duplicate_index).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet files partitioned by shard, with rows sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _count_entries(rows: DataFrame) -> DataFrame:
    return stored(rows.groupBy("entry", "size").count(), "entries").select(
        "*", "entry.group"
    )


def _assign_group_shards(group_loads: DataFrame, n_shards: int) -> DataFrame:
    """Return the `shard` of each `group`. Groups with equal load are assigned in hash order."""
    histogram = (
        group_loads.groupBy("load")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("load"))
    )
    schedule = histogram.mapInArrow(
        partial(_schedule_groups, n_shards=n_shards),
        "load long, shards array<int>, ends array<long>",
    )
    hashed_groups = group_loads.withColumn("draw", xxhash64("group"))
    ranked_groups = with_exclusive_prefix_sum(
        hashed_groups, "turn", lit(1), ["load"], hash_chunk("draw"), ["draw", "group"]
    )
    shard_index = F.size(F.filter("ends", lambda end: end <= col("turn")))
    return ranked_groups.join(schedule, "load").select(
        "group", get("shards", shard_index).alias("shard")
    )


def _schedule_groups(
    histogram: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    load_heap = ShardLoadHeap(n_shards)
    for batch in histogram:
        shard_counts = list(
            map(load_heap.deal, batch["load"].to_pylist(), batch["count"].to_pylist())
        )
        shards = pa.array(
            [list(counts) for counts in shard_counts], pa.list_(pa.int32())
        )
        ends = pa.array([list(accumulate(counts.values())) for counts in shard_counts])
        yield pa.record_batch({"load": batch["load"], "shards": shards, "ends": ends})
