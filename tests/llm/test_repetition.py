from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    create_dirty_documents,
)
from usagemill.llm.repetition import with_repetition_metrics, measure_repetition


def tokenize(text: str) -> list[str]:
    return [word.decode() for word in text.encode().split()]


def find_repeated_ngram_words(
    words: list[str], n: int, with_first: bool = False
) -> list[str]:
    starts_by_ngram = defaultdict(list)
    for i in range(len(words) - n + 1):
        starts_by_ngram[tuple(words[i : i + n])].append(i)
    duplicate_starts = (
        starts if with_first else starts[1:]
        for starts in starts_by_ngram.values()
        if len(starts) > 1
    )
    return [
        words[position]
        for position in {
            i + j for starts in duplicate_starts for i in starts for j in range(n)
        }
    ]


def brute_force_repetition_counts(text: str) -> dict:
    words = tokenize(text)
    n_chars = len("".join(words))
    lines = [line for line in text.split("\n") if tokenize(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_ngram_words(words, 3, with_first=True)),
        "dup_line_coverage": len("".join(tokenize(" ".join(duplicate_lines))))
        / max(n_chars, 1),
        **{
            f"dup_{n}gram_coverage": len("".join(find_repeated_ngram_words(words, n)))
            / max(n_chars, 1)
            for n in (2, 5)
        },
    }


TEXT_FRAGMENTS = st.sampled_from(["a ", "a ", "é<", " ", "\n", "\r", "a-long-word 😀 "])


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=4)
)
@example(EDGE_CASE_TEXTS)
def test_repetition_metrics_match_brute_force(texts):
    metrics = measure_repetition(pa.array(texts), [2, 5]).to_pylist()
    assert metrics == [
        pytest.approx(brute_force_repetition_counts(text or "")) for text in texts
    ]


def test_keeps_clean_texts_and_rejects_rule_violations(spark, rng):
    phrase = generate_random_text(rng, 12)
    line = generate_random_text(rng, 2)
    texts = [
        generate_random_text(rng, 50),
        generate_random_text(rng, 100_000),
        generate_random_text(rng, 49),
        f"{phrase} " * 10,
        f"{phrase} {generate_random_text(rng, 50)} {phrase}",
        f"\n{line}\n".join(generate_random_text(rng, 4) for _ in range(20)),
    ]

    rows = collect_sorted_by_id(with_repetition_metrics(documents(spark, texts)))

    assert [row.kept for row in rows] == [True, True, False, False, False, False]
    assert [row.base_failed for row in rows] == [False, False, True, True, False, False]
    assert "dup_10gram_coverage" in rows[4].broken_rules
    assert rows[5].broken_rules == ["dup_line_coverage"]


def test_evaluates_every_row_and_overwrites_conflicting_columns(spark, rng):
    rows = collect_sorted_by_id(
        with_repetition_metrics(
            create_dirty_documents(
                spark, generate_random_text(rng, 60), "kept", "N_WORDS"
            )
        )
    )
    assert [(row.n_words, row.kept) for row in rows] == [(60, True)] * 4 + [(0, False)]


def test_empty_input_returns_no_rows(no_documents):
    assert with_repetition_metrics(no_documents).collect() == []
