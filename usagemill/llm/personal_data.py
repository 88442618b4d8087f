"""Detect personal data (PII) using weak supervision.

Detectors propose candidate spans and labeling functions vote on them. Expectation-maximisation
estimates each function's reliability from their agreement across the corpus (Dawid and Skene,
1979). The resulting soft labels train a span classifier, which also uses the entity type and
surface features of each span.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from usagemill.llm import arrays
from usagemill.llm.documents import with_text_metrics
from usagemill.llm.labelers import (
    ENTITY_TYPES,
    LABELING_FUNCTIONS,
    PREFILTER_PATTERN,
    Candidate,
    candidates,
)

# Prior probability that a span is personal data when every labeling function abstains.
PRIOR = 0.3

# Pseudo-counts: each labeling function starts with 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RELIABILITY_RANGE = (0.55, 0.98)

# Cardinality of the three categorical features: length, character classes and preceding context.
_VALUES_PER_FEATURE = 8
_N_FEATURES = 3

_SPAN_COLUMN = "spans array<struct<kind: string, start: long, end: long, score: double, base: boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "base": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A code point range [`start`, `end`). A `base` span is a validated pattern match."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression on span votes and features, with labeling function reliabilities."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    trait_weights: np.ndarray

    def scores(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the probability that each span is personal data."""
        logits = votes @ self.vote_weights + self.trait_weights[features].sum(axis=-1)
        return _sigmoid(_logit(PRIOR) + logits)

    def find(self, column: pa.Array) -> list[list[Span]]:
        """Return the spans in each text, sorted in `ENTITY_TYPES` order and then by start."""
        matches = list(_find_candidates(column))
        scores = self.scores(
            *_featurize_candidates([candidate for _, _, candidate in matches])
        )
        spans = [[] for _ in range(len(column))]
        for (row, start, candidate), score in zip(matches, scores.tolist()):
            if (is_base := candidate.is_certain) or score > 0.5:
                end = start + len(candidate.value)
                spans[row].append(
                    Span(candidate.detector.kind, start, end, score, is_base)
                )
        return [row_spans and _drop_nested_spans(row_spans) for row_spans in spans]


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy from vote patterns and their span counts."""
    # Ignore spans with a single vote, which carry no information about agreement.
    counts = np.where(np.count_nonzero(votes, axis=1) > 1, counts, 0)
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    class_prior = 0.5
    for _ in range(200):
        posterior = _sigmoid(_logit(class_prior) + votes @ _logit(reliabilities))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        estimates = (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        reliabilities = np.clip(estimates, *_RELIABILITY_RANGE)
        class_prior = (counts @ posterior + 1) / (counts.sum() + 2)
    return reliabilities


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train a classifier on all candidate spans in `docs`, without ground-truth labels.

    Spark counts the spans per combination of votes and features. Only these counts are collected
    to the driver, and there are fewer than 300,000 combinations regardless of corpus size.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_byte_slices(batch["text"]):
                candidate_spans = [
                    candidate
                    for _, _, candidate in _find_candidates(batch["text"][row_slice])
                ]
                rows = np.hstack(_featurize_candidates(candidate_spans)).astype(
                    np.int16
                )
                yield pa.record_batch(
                    {"row": pa.array(map(np.ndarray.tobytes, rows), pa.binary())}
                )

    texts = docs.select(col("text").cast("string"))
    table = (
        texts.mapInArrow(featurize_batches, "row binary")
        .groupBy("row")
        .count()
        .toArrow()
        .sort_by("row")
    )
    rows = np.frombuffer(b"".join(table["row"].to_pylist()), np.int16)
    votes, features = np.hsplit(
        rows.reshape(-1, len(LABELING_FUNCTIONS) + _N_FEATURES),
        [len(LABELING_FUNCTIONS)],
    )
    return fit_span_classifier(votes, features, table["count"].to_numpy())


def fit_span_classifier(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> SpanClassifier:
    """Fit the classifier to the soft labels of the spans that have votes, by gradient descent.

    L2 regularization shrinks vote weights towards those of the label model and feature weights
    towards 0. Votes are masked for 10% of the sample weight, so the model learns to predict from
    features alone.
    """
    reliabilities = estimate_reliabilities(votes, counts)
    labels = _sigmoid(_logit(PRIOR) + votes @ _logit(reliabilities))
    sample_weights = np.where(votes.any(axis=1), counts, 0) / (
        counts.sum() + _PRIOR_VOTES
    )
    votes = np.vstack([votes, 0 * votes])
    sample_weights = np.concatenate([0.9 * sample_weights, 0.1 * sample_weights])
    features = np.vstack([features, features])
    labels = np.concatenate([labels, labels])

    n_feature_weights = len(ENTITY_TYPES) * _N_FEATURES * _VALUES_PER_FEATURE
    l2_penalty = 0.02
    model = SpanClassifier(
        reliabilities, _logit(reliabilities), np.zeros(n_feature_weights)
    )
    for _ in range(300):
        errors = sample_weights * (model.scores(votes, features) - labels)
        vote_grad = errors @ votes + l2_penalty * (
            model.vote_weights - _logit(reliabilities)
        )
        feature_grad = np.bincount(
            features.ravel(), np.repeat(errors, _N_FEATURES), n_feature_weights
        )
        feature_grad = feature_grad + l2_penalty * model.trait_weights
        model = SpanClassifier(
            reliabilities,
            model.vote_weights - vote_grad / 2,
            model.trait_weights - feature_grad / 2,
        )
    return model


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a `spans` column listing the personal data in each row's full text (see `Span`).

    Email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone
    numbers are `base` spans and are always included. The classifier adds other spans unless they
    are nested in an existing one. Null text has no spans, and each row's result depends only on
    its own text. An existing `spans` column is overwritten, and empty input returns no rows.
    """

    def detect_spans(slices: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for column in slices:
            spans = pa.array(classifier.find(column), pa.list_(_SPAN_TYPE))
            yield arrays.build_struct_array(spans=spans)

    return with_text_metrics(docs, detect_spans, _SPAN_COLUMN)


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with `[KIND]`, merging overlapping spans. Null text stays null."""

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redact(text, spans)


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return text and "".join([*parts, text[cursor:]])


def _find_candidates(column: pa.Array) -> Iterator[tuple[int, int, Candidate]]:
    """Yield (row index, start offset, candidate) tuples. Candidates never span a newline."""
    lines_by_row = pc.split_pattern(column.fill_null(""), "\n")
    lines = lines_by_row.flatten()
    rows = pc.list_parent_indices(lines_by_row).to_numpy()
    line_starts = arrays.sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    line_starts = line_starts[:-1] - line_starts[lines_by_row.offsets.to_numpy()[rows]]
    for line_index in pc.indices_nonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN)
    ).to_pylist():
        for candidate in candidates(lines[line_index].as_py()):
            yield int(rows[line_index]), int(
                line_starts[line_index]
            ) + candidate.start, candidate


def _featurize_candidates(
    candidate_spans: Sequence[Candidate],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vote matrix and the feature index matrix, with one row per candidate."""
    votes = np.array(
        [
            [label_fn(candidate) for label_fn in LABELING_FUNCTIONS]
            for candidate in candidate_spans
        ],
        int,
    )
    features = np.array(list(map(_extract_features, candidate_spans)), int)
    return votes.reshape(-1, len(LABELING_FUNCTIONS)), features.reshape(-1, _N_FEATURES)


def _extract_features(candidate: Candidate) -> list[int]:
    value = candidate.value
    prefix = candidate.before.rstrip(" \"'")
    length_bin = min(len(value) // 6, _VALUES_PER_FEATURE - 1)
    char_classes = ("[0-9]", "[A-Z]", "[ -]")
    char_mask = sum(
        bool(re.search(pattern, value)) << i for i, pattern in enumerate(char_classes)
    )
    prefix_type = 0 if not prefix else 1 if prefix[-1] in ":=" else 2
    offset = ENTITY_TYPES.index(candidate.detector.kind) * _N_FEATURES
    return [
        i * _VALUES_PER_FEATURE + x
        for i, x in enumerate([length_bin, char_mask, prefix_type], offset)
    ]


def _drop_nested_spans(spans: list[Span]) -> list[Span]:
    retained, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end, not span.base)):
        if span.base or span.end > max_end:
            retained.append(span)
        max_end = max(max_end, span.end)
    return sorted(
        retained, key=lambda span: (ENTITY_TYPES.index(span.kind), span.start, span.end)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
