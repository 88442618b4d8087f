from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    create_dirty_documents,
)
from usagemill.llm import near_duplicates
from usagemill.llm.arrays import mix
from usagemill.llm.documents import read_table
from usagemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    weighted_minhash,
)
from usagemill.llm.queries import near_duplicate_classes
from usagemill.llm.shingles import inverse_document_frequency


def brute_force_clusters(texts: list[str | None], threshold: float = 0.8) -> list[int]:
    """Return the cluster ID of each text, using all-pairs weighted Jaccard similarity."""
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in ((text or "").lower().encode().split() for text in texts)
    ]
    doc_freq = Counter(shingle for shingles in shingle_counts for shingle in shingles)
    idf = {n: inverse_document_frequency(n, len(texts)) for n in set(doc_freq.values())}
    vectors = [
        {s: tf * idf[doc_freq[s]] for s, tf in shingles.items()}
        for shingles in shingle_counts
    ]
    totals, cluster_ids = [sum(vector.values()) for vector in vectors], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(vectors), 2):
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        if intersection >= (threshold - 1e-9) * (totals[i] + totals[j] - intersection):
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(rng, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_random_text(rng, 1)
    return " ".join(words)


def test_minhash_collision_rate_approximates_weighted_jaccard():
    shingles = mix(np.arange(600, dtype=np.uint64))
    a, b = np.random.default_rng(1).lognormal(0, 0.6, (2, 600))

    signature_a, signature_b = (
        weighted_minhash(shingles, weights, 4_000) for weights in (a, b)
    )
    collision_rate = np.mean(signature_a == signature_b)

    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
    )


@pytest.mark.parametrize("hot_count", [2_000, 10])
def test_clusters_match_brute_force(spark, rng, hot_count):
    base = generate_random_text(rng, 300)
    chain = [generate_random_text(rng, 200)]
    long_text = generate_random_text(rng, 80_000)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        base.upper(),
        long_text,
        apply_random_edits(rng, long_text, 50),
        *chain,
    ]
    texts += [base] * 20 + [
        apply_random_edits(rng, base, rng.randint(1, 9)) for _ in range(40)
    ]
    texts += [base[:900] + generate_random_text(rng, 100) for _ in range(10)]
    rng.shuffle(texts)

    result = collect_sorted_by_id(
        cluster_near_duplicates(documents(spark, texts), hot_count=hot_count)
    )

    expected = brute_force_clusters(texts)
    assert 20 < len(set(expected)) < 50
    assert [row.class_id for row in result] == expected
    assert [row.doc_id for row in result if row.kept] == sorted(set(expected))


def test_clusters_pairs_that_do_not_match_bucket_representative(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE_WEIGHT", 12_000)
    base = generate_random_text(rng, 3_000)
    variants = [apply_random_edits(rng, base, 5) for _ in range(6)]
    texts = [
        base,
        *(f"{text} end" for text in variants),
        *(f"start {text}" for text in variants),
    ]
    single_bucket_config = SimilarityConfig(
        threshold=0.995, bands=1, samples_per_band=1
    )

    result = collect_sorted_by_id(
        cluster_near_duplicates(documents(spark, texts), single_bucket_config)
    )

    assert [row.class_id for row in result] == [0, *range(1, 7), *range(1, 7)]


def test_query_matches_brute_force_on_sample_data(spark, small_source):
    texts = [row.text for row in collect_sorted_by_id(read_table(spark, small_source))]
    result = collect_sorted_by_id(near_duplicate_classes(spark, small_source))
    assert [row.class_id for row in result] == brute_force_clusters(texts)


def test_deduplicates_ids_and_keeps_null_id_rows(spark, rng):
    docs = create_dirty_documents(
        spark, generate_random_text(rng, 40), "class_id", "kept", "count", "row"
    )

    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    expected = [(None, "mine"), (1, "mine"), (3, "mine")]
    assert [
        (row.doc_id, row.class_id) for row in collect_sorted_by_id(deduped_df)
    ] == expected


def test_empty_input_returns_no_rows(no_documents):
    assert cluster_near_duplicates(no_documents).collect() == []
