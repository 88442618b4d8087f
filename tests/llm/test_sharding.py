from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    create_dirty_documents,
)
from usagemill.llm import sharding
from usagemill.llm.sharding import ShardLoadHeap, assign_shards, write_shards


def compute_greedy_shard_loads(sizes: list[int], n_shards: int) -> list[int]:
    """Return shard loads after assigning each size, largest first, to the least loaded shard."""
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 900), st.integers(1, 60), max_size=8),
    st.integers(1, 9),
)
def test_batch_assignment_matches_sequential_assignment(histogram, n_shards):
    heap = ShardLoadHeap(n_shards)
    loads = [0] * n_shards
    for size in sorted(histogram, reverse=True):
        for shard, n_groups in heap.deal(size, histogram[size]).items():
            loads[shard] += size * n_groups

    assert loads == compute_greedy_shard_loads(
        list(Counter(histogram).elements()), n_shards
    )


def test_shard_loads_match_sequential_greedy_assignment(spark, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, rng.randrange(6)) for _ in range(600)),
        *["hot"] * 300,
    ]
    texts.append("long " * 200_000)

    rows = assign_shards(documents(spark, texts), n_shards=5).collect()

    group_sizes = Counter()
    loads = [0] * 5
    slots_by_shard = defaultdict(list)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 8
        group_sizes[row.text or ""] += row.size
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert len({(row.text or "", row.shard) for row in rows}) == len(group_sizes)
    assert loads == compute_greedy_shard_loads(list(group_sizes.values()), 5)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_dirty_rows_get_unique_slots_and_are_written_in_order(spark, tmp_path):
    docs = create_dirty_documents(spark, "text", "shard", "entry", "count")

    write_shards(
        assign_shards(docs, n_shards=3, group=col("source")), str(tmp_path / "shards")
    )

    written = pq.read_table(tmp_path / "shards").to_pydict()
    assert list(zip(written["shard"], written["slot"])) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 0),
    ]
    assert set(written["entry"] + written["count"] + written["odd.name"]) == {"mine"}


def test_slot_assignment_splits_hot_key_across_tasks(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(sharding, "_MAX_REPEATS", 20)
    docs = spark.range(900, numPartitions=2).selectExpr(
        "bigint(NULL) doc_id", "'same' text", "id"
    )

    rows = assign_shards(docs).withColumn("task", spark_partition_id()).collect()

    assert sorted((row.shard, row.slot) for row in rows) == [
        (0, slot) for slot in range(900)
    ]
    assert sorted(row.id for row in rows) == list(range(900))
    assert max(Counter(row.task for row in rows).values()) < 300


def test_splitting_hot_key_does_not_change_slots(spark, monkeypatch):
    # doc_id 60 has 200 duplicates of one text, with a longer text from the same group among them.
    text_expr = "CASE WHEN id < 60 THEN string(id) WHEN id = 150 THEN 'longer' ELSE 'same' END text"

    def collect_assignments(n_partitions: int) -> list[tuple]:
        docs = spark.range(261, numPartitions=n_partitions).selectExpr(
            "least(id, 60) doc_id", text_expr
        )
        return sorted(
            assign_shards(docs, n_shards=3, group=col("doc_id") % 7).collect()
        )

    unsplit_assignments = collect_assignments(2)
    monkeypatch.setattr(sharding, "_MAX_REPEATS", 20)

    assert collect_assignments(2) == collect_assignments(5) == unsplit_assignments


def test_empty_input_returns_no_rows(no_documents):
    assert assign_shards(no_documents).collect() == []
