from collections import Counter
from os.path import commonprefix

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    create_dirty_documents,
)
from usagemill.llm.line_runs import remove_repeated_lines
from usagemill.llm.queries import without_repeated_lines
from usagemill.llm.suffixes import build_lcp_array, build_suffix_array


def brute_force_line_dedup(texts: list[str | None], min_lines: int) -> list[str | None]:
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [
            line_no for line_no, line in enumerate(lines) if line.encode().strip()
        ]
        for start in range(len(non_blank_indices) - min_lines + 1):
            run = tuple(
                lines[line_no]
                for line_no in non_blank_indices[start : start + min_lines]
            )
            removed.update(
                non_blank_indices[start : start + min_lines] if run in seen else []
            )
            seen.add(run)
        results.append(
            text and "\n".join(x for i, x in enumerate(lines) if i not in removed)
        )
    return results


def test_suffix_and_lcp_arrays_match_naive_sort(spark, rng):
    sequences = [
        rng.choices([-5, 0, 2**60], k=rng.randint(1, 7)) for _ in range(40)
    ] + [[0] * 7]
    rows = [
        (i, pos, x)
        for i, sequence in enumerate(sequences)
        for pos, x in enumerate(sequence)
    ]
    suffixes = {(i, pos): tuple(sequences[i][pos:]) for i, pos, _ in rows}
    sorted_suffixes = sorted(suffixes.values())

    suffix_array_df = build_suffix_array(
        spark.createDataFrame(rows, "doc_id long, pos int, symbol long")
    )

    assert {
        (row.doc_id, row.pos): (row.rank, row.length)
        for row in suffix_array_df.collect()
    } == {
        start: (sorted_suffixes.index(suffix), len(suffix))
        for start, suffix in suffixes.items()
    }
    assert {
        row.rank: (row.size, row.lcp)
        for row in build_lcp_array(suffix_array_df).collect()
    } == {
        (rank := sorted_suffixes.index(suffix)): (
            count,
            len(commonprefix([suffix, sorted_suffixes[rank - 1]])),
        )
        for suffix, count in Counter(sorted_suffixes).items()
    }


@pytest.mark.parametrize("min_lines", [1, 3])
def test_line_dedup_matches_brute_force(spark, rng, min_lines):
    line_pool = ["alpha", "beta", "gamma", "gamma ", "", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(generate_random_text(rng, 3) for _ in range(20_000)),
        "x\n" * 13,
    ]
    for _ in range(80):
        texts.append(
            "\n".join(
                rng.choices(
                    [*line_pool, generate_random_text(rng, 2)], k=rng.randrange(14)
                )
            )
        )

    result = collect_sorted_by_id(
        remove_repeated_lines(documents(spark, texts), min_lines=min_lines)
    )

    assert (
        [row.text for row in result]
        == brute_force_line_dedup(texts, min_lines)
        != texts
    )


def test_removes_single_duplicate_line_regardless_of_length(spark, rng, tmp_path):
    # The footer and passage are synthetic test data.
    footer = "Subscribe to our newsletter"
    passage = generate_random_text(rng, 60)
    texts = [
        f"a\n{footer}\nb\n{passage}",
        f"c\n{footer}\nd",
        f"e\n{passage}\nf\ne",
        footer,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    result = collect_sorted_by_id(without_repeated_lines(spark, str(tmp_path)))

    assert [row.text for row in result] == [texts[0], "c\nd", "e\nf", ""]
    assert [row.removed_lines for row in result] == [[], [1], [1, 3], [0]]
    assert result[2].repeated_runs == [(1, 1, 2, 0), (3, 1, 2, 2)]


def test_single_line_duplicates_do_not_split_longer_run(spark):
    texts = ["one\na\ntwo", "one\ntwo\nthree", "one\ntwo\nthree"]

    result = collect_sorted_by_id(remove_repeated_lines(documents(spark, texts)))

    assert [row.text for row in result] == [texts[0], "three", ""]
    assert result[1].repeated_runs == [(0, 1, 3, 0), (1, 1, 3, 0)]
    assert result[2].repeated_runs == [(0, 3, 2, 1)]


def test_reports_maximal_runs_and_handles_nulls_and_duplicate_ids(spark):
    text = "one\n\ntwo\nthree"
    docs = create_dirty_documents(spark, text, "lines", "document", "removed_lines")

    result = collect_sorted_by_id(remove_repeated_lines(docs))

    assert [row.doc_id for row in result] == [None, 1, 2, 3]
    assert [row.text for row in result] == [text, text, "", None]
    assert [row.removed_lines for row in result] == [[], [], [0, 2, 3], []]
    (run,) = result[2].repeated_runs
    assert run.asDict() == {"first_line": 0, "n_lines": 3, "copies": 2, "kept_in": 1}
    assert {row.lines for row in result} == {row.document for row in result} == {"mine"}


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_lines(no_documents).collect() == []
