from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_dirty_documents,
)
from usagemill.llm import mixing
from usagemill.llm.mixing import MixConfig, sample_documents, plan_mix
from usagemill.llm.queries import source_mix


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        words_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 2 * sizes[name]
            for name, w in weights.items()
            if words_per_weight * w > 2 * sizes[name]
        }
        if not capped:
            return targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def corpus(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, source string, text string"
    ).coalesce(2)


def test_sources_meet_targets_regardless_of_row_order(spark, rng):
    sources = ["b", "b", "b", "a", "Z", "é", "😀", "￮", None]
    rows = [(rng.choice(sources), "w " * rng.randrange(200)) for _ in range(300)]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS] + [
        ("blank", ""),
        ("b", "w " * 100_000),
    ]
    docs = corpus(spark, rows)
    config = MixConfig(block_words=64)

    usage = collect_sorted_by_id(plan_mix(docs, config).usage())
    repartitioned_usage = collect_sorted_by_id(
        plan_mix(docs.repartition(3), config).usage()
    )

    sizes, sampled_words = Counter(), Counter()
    for (source, text), row in zip(rows, usage, strict=True):
        assert (
            row.size == len((text or "").encode().split()) and row.taken <= 2 * row.size
        )
        sizes[source] += row.size
        sampled_words[source] += row.taken
    assert {row.source: row.source_size for row in usage} == sizes
    assert {row.source: row.target for row in usage} == pytest.approx(
        compute_expected_targets(sizes)
    )
    assert dict(sampled_words) == pytest.approx(
        compute_expected_targets(sizes), abs=0.5
    )
    assert [row.taken for row in repartitioned_usage] == [row.taken for row in usage]


def test_every_schedule_prefix_preserves_source_proportions(spark):
    weights = {"a": 0.6, "b": 0.3, None: 0.1}
    docs = corpus(spark, [(name, "w " * 25) for name in [*weights, "unlisted"] * 100])

    segments = plan_mix(
        docs, MixConfig(weights, budget=0.5, block_words=10)
    ).pieces.collect()

    slots = defaultdict(list)
    for segment in segments:
        slots[segment.slot, segment.source] += range(
            segment.offset, segment.offset + segment.n_words
        )
    assert len(slots) == len({slot for slot, _ in slots}) == 500
    assert all(sorted(offsets) == list(range(10)) for offsets in slots.values())
    slot_counts = Counter()
    for _, source in sorted(slots):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - weight * slot_counts.total()) < 4
            for name, weight in weights.items()
        )


def test_sampling_preserves_columns_and_includes_duplicate_and_null_ids(spark):
    docs = create_dirty_documents(
        spark, "three short words", "times", "fingerprint", "size"
    )

    sampled_df = sample_documents(docs, MixConfig(budget=2))

    assert sampled_df.columns == docs.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == {1: 4, 2: 2, None: 2}


def test_ranks_many_sources_and_redistributes_budget_across_partitions(
    spark, rng, shuffled_joins
):
    sizes = {f"host-{i}": int(2 ** rng.uniform(0, 9)) for i in range(600)} | {None: 40}
    docs = corpus(spark, [(name, "w " * size) for name, size in sizes.items()])

    usage = plan_mix(docs, MixConfig(block_words=64)).usage().collect()

    targets = compute_expected_targets(sizes)
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert {row.source: row.taken for row in usage} == pytest.approx(targets, abs=0.5)


def test_duplicate_rows_are_distributed_across_tasks(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(mixing, "_COPIES_PER_LOT", 70)
    docs = spark.range(900).selectExpr(
        "bigint(NULL) doc_id", "'web' source", "'two words' text"
    )

    plan = plan_mix(docs, MixConfig(budget=1, block_words=2))

    rows = plan.documents.join(plan.pieces, "row_id").orderBy("slot").collect()
    copy_indices = [row["copy"] for row in rows]
    assert sorted(copy_indices) == list(range(900)) != copy_indices
    rows_per_task = plan.documents.groupBy(shiftright("row_id", 33)).count()
    assert rows_per_task.agg(F.max("count")).first()[0] < 450


def test_distinguishes_null_source_from_null_text(spark):
    rows = [(None, None, "web"), (None, "web", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert sample_documents(docs, MixConfig(budget=9)).collect() == [rows[0]] * 2


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": {"a": 0}}, {"weights": (1, -1)}, {"block_words": 0}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)


def test_query_samples_150_percent_of_corpus_size(spark, small_source):
    usage = source_mix(spark, small_source).collect()
    budget = 1.5 * sum(row.size for row in usage)
    assert sum(row.taken for row in usage) == pytest.approx(budget, abs=10)


def test_empty_input_returns_no_rows(no_documents):
    assert plan_mix(no_documents).usage().collect() == []
