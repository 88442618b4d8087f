"""Repetition quality filters based on the fraction of text in duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from usagemill.llm import arrays
from usagemill.llm.arrays import Spans, TextBuffer
from usagemill.llm.documents import with_text_metrics

# Characters that are common in markup and code but rare in prose.
SYMBOLS = b"#*$%&|<>"

# Maximum fraction of characters in duplicate n-grams, keyed by n, from Rae et al. (2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_REPEAT_NGRAM_SIZE = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a document must meet to pass the repetition filter."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_dup_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def with_repetition_metrics(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Add repetition metrics to each row and flag whether it meets `thresholds`.

    Words are split on ASCII whitespace, and characters are counted as code points within words.

    - `n_words`, `word_chars` and `n_symbols` count words, their characters and `SYMBOLS`.
    - `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `dup_line_coverage`
      is the fraction of characters in those lines.
    - `n_repeat_words` counts the words in repeated 3-grams, including the first occurrence.
    - `dup_<n>gram_coverage` is the fraction of characters in n-grams that duplicate an earlier one.
    - `base_failed` is true if there are too few words or too many repeated words. `broken_rules`
      lists the coverage metrics over their threshold. `kept` is true if both checks pass.

    Null or blank text gets metrics of 0 and fails. Each row is evaluated on its text alone, and
    n-grams and lines are compared by 64-bit hash. Task memory scales with the longest text.
    Existing columns with the same names are overwritten, and empty input returns no rows.
    """
    ngram_sizes = sorted(thresholds.max_ngram_coverage)
    coverage_limits = {
        "dup_line_coverage": thresholds.max_dup_line_coverage,
        **{
            f"dup_{n}gram_coverage": thresholds.max_ngram_coverage[n]
            for n in ngram_sizes
        },
    }
    schema_fields = [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in coverage_limits),
    ]
    compute_metrics = partial(map, partial(measure_repetition, ngram_sizes=ngram_sizes))
    n_words = col("n_words")
    too_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_word_percent * n_words
    )
    violations = (
        when(col(name) > limit, name) for name, limit in coverage_limits.items()
    )
    return (
        with_text_metrics(docs, compute_metrics, ", ".join(schema_fields))
        .withColumn("base_failed", (n_words < thresholds.min_words) | too_repetitive)
        .withColumn("broken_rules", array_compact(array(*violations)))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
    )


def measure_repetition(column: pa.Array, ngram_sizes: Sequence[int]) -> pa.StructArray:
    """Compute the count and coverage metrics of `with_repetition_metrics` for a slice of texts."""
    texts = TextBuffer.of(column, b"\n")
    words = texts.runs(~texts.is_any_of(arrays.WHITESPACE))
    continuation_byte_words = np.searchsorted(
        words.ends, np.flatnonzero(texts.data & 0xC0 == 0x80)
    )
    word_lengths = (
        words.ends
        - words.starts
        - arrays.sum_by_row(continuation_byte_words, len(words.rows))
    )
    word_chars = arrays.sum_by_row(words.rows, len(texts), word_lengths)

    def count_by_row(rows: np.ndarray) -> np.ndarray:
        return arrays.sum_by_row(rows, len(texts))

    def compute_coverage(selected_words: np.ndarray) -> np.ndarray:
        covered_chars = arrays.sum_by_row(
            words.rows[selected_words], len(texts), word_lengths[selected_words]
        )
        return covered_chars / np.maximum(word_chars, 1)

    def get_covered_words(starts: np.ndarray, n: int) -> np.ndarray:
        ngram_indices, word_offsets = arrays.expand_counts(
            np.minimum(np.diff(starts, append=len(word_lengths)), n)
        )
        return starts[ngram_indices] + word_offsets

    def compute_ngram_coverage(n: int) -> np.ndarray:
        starts, hashes = repeated_ngrams[n]
        return compute_coverage(get_covered_words(starts[_flag_duplicates(hashes)], n))

    first_word_indices, words_per_line, is_duplicate_line = _compute_line_stats(
        texts, words
    )
    repeated_ngrams = dict(
        _find_repeated_ngrams(texts, words, {_REPEAT_NGRAM_SIZE, *ngram_sizes})
    )
    return arrays.build_struct_array(
        n_words=count_by_row(words.rows),
        word_chars=word_chars,
        n_symbols=count_by_row(texts.rows_at(np.flatnonzero(texts.is_any_of(SYMBOLS)))),
        n_dup_lines=count_by_row(words.rows[first_word_indices[is_duplicate_line]]),
        n_repeat_words=count_by_row(
            words.rows[
                get_covered_words(
                    repeated_ngrams[_REPEAT_NGRAM_SIZE][0], _REPEAT_NGRAM_SIZE
                )
            ]
        ),
        dup_line_coverage=compute_coverage(
            np.repeat(is_duplicate_line, words_per_line)
        ),
        **{f"dup_{n}gram_coverage": compute_ngram_coverage(n) for n in ngram_sizes},
    )


def _compute_line_stats(
    texts: TextBuffer, words: Spans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, word count and duplicate flag of each non-blank line."""
    lines = texts.runs(texts.data != ord("\n"))
    first_word_indices = np.searchsorted(words.starts, lines.starts)
    n_words = np.diff(first_word_indices, append=len(words.starts))
    starts, ends, rows = (values[n_words > 0] for values in lines)
    is_duplicate = _flag_duplicates(texts.hashes(starts, ends) + rows.astype(np.uint64))
    return first_word_indices[n_words > 0], n_words[n_words > 0], is_duplicate


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.unique(values, return_index=True)[1]] = False
    return is_duplicate


def _find_repeated_ngrams(
    texts: TextBuffer, words: Spans, ngram_sizes: set[int]
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield, for each size, the start indices and hashes of n-grams that repeat within a text.

    Each n-gram's rolling hash extends the hash of its first n - 1 words. An n-gram can only
    repeat if that prefix does, so candidate positions are pruned as n grows.
    """
    word_hashes = texts.hashes(words.starts, words.ends)
    starts = np.arange(len(word_hashes))
    remaining_words = (
        np.cumsum(arrays.sum_by_row(words.rows, len(texts)))[words.rows] - starts
    )
    rolling_hashes = words.rows.astype(np.uint64)
    for n in range(1, max(ngram_sizes) + 1):
        rolling_hashes = rolling_hashes * arrays.HASH_BASE + word_hashes.take(
            starts + n - 1, mode="clip"
        )
        if n in ngram_sizes:
            candidates = np.flatnonzero(remaining_words[starts] >= n)
            candidates = candidates[
                arrays.count_occurrences(rolling_hashes[candidates]) > 1
            ]
            starts = starts[candidates]
            rolling_hashes = rolling_hashes[candidates]
            yield n, (starts, rolling_hashes)
