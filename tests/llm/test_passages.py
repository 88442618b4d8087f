import hashlib
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    create_dirty_documents,
)
from usagemill.llm.arrays import TextBuffer
from usagemill.llm.bwt import (
    build_lcp_array,
    find_duplicate_windows,
    build_suffix_array,
)
from usagemill.llm.documents import read_table
from usagemill.llm.passages import remove_repeated_passages
from usagemill.llm.queries import without_repeated_passages


def brute_force_passage_dedup(
    texts: list[str | None], length: int
) -> list[tuple[bytes, int]]:
    """Return the deduplicated bytes and the number of removed spans for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(data[start : start + length])
        n_spans = np.count_nonzero(np.diff(removed_mask, prepend=False) & removed_mask)
        results.append(
            (np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), n_spans)
        )
    return results


def test_lcp_values_are_capped_at_limit():
    banana = np.array([2, 1, 3, 1, 3, 1, 0], np.uint16)
    suffix_array = build_suffix_array(banana)

    assert suffix_array.tolist() == [6, 5, 3, 1, 0, 4, 2]
    assert build_lcp_array(banana[suffix_array - 1], 9).tolist() == [
        0,
        0,
        1,
        3,
        0,
        0,
        2,
    ]
    assert build_lcp_array(banana[suffix_array - 1], 2).tolist() == [
        0,
        0,
        1,
        2,
        0,
        0,
        2,
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab\0", max_size=70), min_size=1, max_size=6), st.integers(1, 40)
)
def test_finds_all_duplicate_windows_except_first_occurrence(texts, length):
    seen, expected = set(), []
    for row_index, text in enumerate(texts + texts[:1]):
        for start in range(len(text) - length + 1):
            expected += [(row_index, start)] * (text[start : start + length] in seen)
            seen.add(text[start : start + length])

    assert (
        list(
            zip(
                *find_duplicate_windows(
                    TextBuffer.of(pa.array(texts + texts[:1])), length
                )
            )
        )
        == expected
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("abc", min_size=1, max_size=45), min_size=3, max_size=3),
    st.lists(st.lists(st.integers(0, 2), max_size=7), min_size=1, max_size=6),
)
def test_suffix_and_lcp_arrays_match_naive_sort_on_shared_passages(
    passages, passage_indices
):
    texts = ["".join(passages[i] * 2 for i in indices) for indices in passage_indices]
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    symbols = np.array([ord(suffix[:1] or "\0") for suffix in suffixes], np.uint16)

    suffix_array = build_suffix_array(symbols)

    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    expected_lcp = [
        min(len(commonprefix(pair)), 60) for pair in pairwise(sorted(suffixes))
    ]
    assert build_lcp_array(symbols[suffix_array - 1], 60).tolist() == [0, *expected_lcp]


def test_finds_long_duplicate_in_multi_megabyte_input():
    text = np.random.default_rng(0).bytes(1_200_000)
    row_indices, offsets = find_duplicate_windows(
        TextBuffer.of(pa.array([text, text[5:]])), 100
    )
    assert row_indices.all() and np.array_equal(offsets, np.arange(len(text) - 5 - 99))


@pytest.mark.parametrize(
    "length, hot_count", [(100, 2_000), (100, 3), (7, 2_000), (1, 2_000)]
)
def test_passage_dedup_matches_brute_force(spark, rng, length, hot_count):
    passage = generate_random_text(rng, 60, "abcdéf")
    long_text = generate_random_text(rng, 75_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[100_000:300_000],
        "é" * 49 + "x",
        *["é" * 50] * 2,
    ]
    for _ in range(60):
        start = rng.randrange(150)
        excerpt = passage[start : start + rng.randrange(70, 200)]
        texts.append(
            generate_random_text(rng, rng.randrange(20))
            + excerpt * rng.randint(1, 2)
            + generate_random_text(rng, 2)
        )

    result = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), length, hot_count)
    )

    assert [
        (row.kept_bytes, len(row.removed)) for row in result
    ] == brute_force_passage_dedup(texts, length)


def test_query_matches_brute_force_on_sample_data(spark, small_source):
    texts = [row.text for row in collect_sorted_by_id(read_table(spark, small_source))]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (kept_bytes, n_spans) in zip(
            texts, brute_force_passage_dedup(texts, 100)
        )
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(without_repeated_passages(spark, small_source))
    ] == expected


def test_deduplicates_ids_and_leaves_null_id_rows_unchanged(spark, rng):
    text = generate_random_text(rng, 40)
    docs = create_dirty_documents(spark, text, "removed", "ranges", "result")

    result = collect_sorted_by_id(remove_repeated_passages(docs))

    actual = [(row.doc_id, row.kept_bytes.decode()) for row in result]
    assert actual == [(None, text), (1, text), (2, ""), (3, "")]
    assert (
        {row.result for row in result}
        == {row["odd.name"] for row in result}
        == {"mine"}
    )


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
