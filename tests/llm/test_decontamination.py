import re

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
from usagemill.llm.decontamination import drop_contaminated, find_contamination
from usagemill.llm.wu_manber import PatternSet


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(deadline=None, database=None)
@given(
    st.text("ab", max_size=400),
    st.lists(st.tuples(st.integers(0, 99), st.integers(1, 90))),
)
def test_pattern_search_finds_all_occurrences(text, ranges):
    patterns = [
        (text * 2 + "abba" * 50)[start : start + length] for start, length in ranges
    ]
    buffer = TextBuffer.of(pa.array(patterns, pa.string()))

    pattern_set = PatternSet(buffer, buffer.offsets[:-1], buffer.offsets[1:])
    pattern_ids, starts, _ = pattern_set.find(TextBuffer.of(pa.array([text * 4])))

    assert sorted(zip(pattern_ids, starts)) == [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(4 * len(text))
        if (text * 4).startswith(pattern, start)
    ]


@pytest.mark.parametrize("max_part_bytes", [1 << 20, 400])
def test_contamination_matches_brute_force(spark, rng, max_part_bytes):
    first = generate_random_text(rng, 30, "abcÉé")
    second = generate_random_text(rng, 13)
    items = [
        (9, first),
        (10, first[40:]),
        (2, second),
        (2, second),
        (3, "Ab, AB"),
        (4, "x"),
    ]
    items += [(None, "12 345"), (5, None), (6, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        first,
        first.swapcase(),
        f"z{second}",
        f"{second}z",
        "ab",
        "ab",
    ]
    texts += [second.upper().replace(" ", "_\n"), f"{second} {first[:160]}"]
    texts += [
        f"{generate_random_text(rng, n_words)} {second}"
        for n_words in (247, 248, 90_000)
    ]

    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), max_part_bytes=max_part_bytes
    )

    actual = [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in collect_sorted_by_id(result_df)
    ]
    assert actual == [brute_force_contamination(text, items) for text in texts]
    assert [row[3] for row in actual[-3:]] == [True, False, False]


def test_decontamination_depends_only_on_text_column(spark):
    docs = create_dirty_documents(
        spark, "a quoted item", "contaminated", "hits", "document"
    )

    clean_df = drop_contaminated(docs, benchmark(spark, [(1, "Quoted item")]))

    assert clean_df.collect() == docs.filter("doc_id = 3").collect()
    assert collect_sorted_by_id(
        drop_contaminated(docs, benchmark(spark, []))
    ) == collect_sorted_by_id(docs)


def test_empty_input_returns_no_rows(spark, no_documents):
    assert (
        find_contamination(no_documents, benchmark(spark, [(1, "x")])).collect() == []
    )
