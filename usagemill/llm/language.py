"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier over hashed
byte n-grams. Loss-weighted decoding (Escalera et al., 2010) selects the nearest codeword, weighting
each classifier by its training accuracy on that language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from usagemill.llm import arrays
from usagemill.llm.arrays import TextBuffer
from usagemill.llm.documents import stored, with_text_metrics
from usagemill.parallel import broadcast

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 1_600
MIN_MARGIN = 0.1

_LETTER = r"\p{L}"
_NGRAM_BYTES = (2, 3, 4)
_FEATURE_BITS = 14
_FEATURE_BATCH_SIZE = 64

# Augment the training data with excerpts of these lengths to improve accuracy on short texts.
_EXCERPT_CHARS = (12, 30, 100)
_EPOCHS = 4
_LEARNING_RATE = 0.5

# Translation table that maps non-letter ASCII bytes to spaces.
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)

_Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language -1/1 `codewords`, classifier `weights` and decoding weights (`trust`)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def beliefs(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to language probabilities; the nearest codeword is highest."""
        positive_loss, negative_loss = np.logaddexp(0, [-margins, margins])
        distances = (
            positive_loss @ (self.trust * (self.codewords > 0)).T
            + negative_loss @ (self.trust * (self.codewords < 0)).T
        )
        # Scale by 2: two codewords differ in about half their bits, and only those discriminate.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(
        self, texts: pa.Array, min_margin: float = MIN_MARGIN
    ) -> pa.StructArray:
        """Compute the output columns of `identify_languages` for a batch of texts."""
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        probs = np.zeros((len(texts), len(self.languages) + 2))
        if is_scorable.any():
            margins = np.vstack(
                [
                    batch @ self.weights
                    for batch in _extract_features(texts.filter(is_scorable))
                ]
            )
            probs[is_scorable, 2:] = self.beliefs(margins.astype(float))
        second_score, top_score = np.sort(probs, axis=1)[:, -2:].T.copy()
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        return arrays.build_struct_array(
            lang_pred=labels.take(probs.argmax(axis=1)),
            score=top_score,
            ambiguous=is_scorable & (top_score - second_score < min_margin),
        )


def codewords(n_languages: int) -> np.ndarray:
    """Build one codeword per language: an exhaustive code for up to six, else a Hadamard code."""
    language_ids = np.arange(n_languages)[:, None]
    if n_languages <= 6:
        bits = np.arange(1, 1 << max(n_languages - 1, 0)) >> language_ids
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & language_ids
        )
    return np.where(bits & 1, 1, -1)


def train_language_model(
    labeled_df: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> LanguageModel:
    """Train a model using only rows with a non-null `lang` and at least one letter in `text`.

    Up to `max_rows` distinct texts are sampled, with an equal quota per language. If there are more
    than `max_rows` languages, those with the most texts get one sample each. Sampling is by text
    hash, so the model is independent of row order and row ids.
    """
    examples_df = _sample_training_texts(labeled_df, max_rows).mapInArrow(
        _build_training_examples,
        "lang string, draw long, excerpt int, features binary, values binary",
    )
    rows = sorted(
        examples_df.collect(), key=lambda row: (row.draw, row.lang, row.excerpt)
    )
    languages = sorted({row.lang for row in rows})
    labels = np.array([languages.index(row.lang) for row in rows], int)
    examples = [
        (np.frombuffer(r.features, "u2"), np.frombuffer(r["values"], "f4"))
        for r in rows
    ]

    codebook = codewords(len(languages))
    weights = _fit_classifiers(examples, codebook[labels])
    margins = np.array([values @ weights[indices] for indices, values in examples])
    n_correct = np.ones(codebook.shape)
    np.add.at(
        n_correct,
        labels,
        margins.reshape(codebook[labels].shape) * codebook[labels] > 0,
    )
    return LanguageModel(
        languages, codebook, weights, n_correct / n_correct.sum(axis=1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add the predicted language of each row's full text as `lang_pred`, with a `score` in [0, 1].

    A row is `ambiguous` if the second-best score is within `min_margin` of the top score. Ties go
    to the first language by name. Null texts and texts without letters get `und` with score 0, as
    do all texts if the model has no languages. Predictions depend only on the row's own text.
    Existing columns with the same names are overwritten, and empty input returns no rows. The
    broadcast model takes under 128 kB per language when there are more than six languages.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        return (broadcast_model.value.predict(texts, min_margin) for texts in batches)

    return with_text_metrics(
        docs, predict, "lang_pred string, score double, ambiguous boolean"
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Keep rows with an unambiguous language, or all rows with a letter if the model is empty."""
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    scored_df = identify_languages(
        docs.select("text", struct("*").alias("document")), model
    )
    return scored_df.filter((col("score") > 0) & ~col("ambiguous")).select("document.*")


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of feature vectors: square roots of the hashed n-gram relative frequencies."""
    for batch_start in range(0, len(texts), _FEATURE_BATCH_SIZE):
        batch = TextBuffer.of(
            pc.utf8_lower(texts[batch_start : batch_start + _FEATURE_BATCH_SIZE]),
            b" " * 3,
        )
        # Each window is a byte plus the three before it. Padding keeps it from spanning two texts.
        normalized = (b" " * 3 + batch.data.tobytes()).translate(_LETTERS_ONLY)
        windows = np.ndarray(len(batch.data), "<u4", normalized, strides=(1,))
        row_offsets = np.arange(len(batch), dtype=np.uint32) << _FEATURE_BITS
        base_indices = np.repeat(row_offsets, np.diff(batch.offsets))
        counts = np.zeros(len(batch) << _FEATURE_BITS, np.float32)
        for chunk_start in range(0, len(base_indices), arrays.SLICE_BYTES):
            chunk = slice(chunk_start, chunk_start + arrays.SLICE_BYTES)
            chunk_windows = windows[chunk].copy()
            indices = np.concatenate(
                [
                    base_indices[chunk] + _hash_ngrams(chunk_windows, n)
                    for n in _NGRAM_BYTES
                ]
            )
            counts += np.bincount(indices, minlength=len(counts))
        counts = counts.reshape(len(batch), -1)
        counts[
            :, [_hash_ngrams(np.frombuffer(b"    ", "<u4"), n)[0] for n in _NGRAM_BYTES]
        ] = 0
        counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
        yield np.sqrt(counts, out=counts)


def _hash_ngrams(windows: np.ndarray, n: int) -> np.ndarray:
    return (windows & np.uint32((1 << 8 * n) - 1)) * np.uint32(
        0x9E3779B1
    ) >> 32 - _FEATURE_BITS


def _sample_training_texts(labeled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample each language's distinct texts by lowest hash. `max_rows` bounds the broadcast size."""
    texts_df = labeled_df.select(col("lang").cast("string"), col("text").cast("string"))
    texts_df = texts_df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    texts_df = texts_df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    hashes_df = stored(texts_df.select("lang", "draw").distinct(), "draws")
    lang_counts_df = (
        hashes_df.groupBy("lang").count().orderBy(desc("count"), "lang").limit(max_rows)
    )
    rows_per_lang = max_rows // max(lang_counts_df.count(), 1)
    # Hashes are uniform, so only the lowest few per language need ranking, regardless of its size.
    is_below_cutoff = col("draw") / 2.0**63 * col("count") < 1.5 * rows_per_lang + 20
    sampled_keys_df = (
        hashes_df.join(F.broadcast(lang_counts_df), "lang")
        .filter(is_below_cutoff)
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= rows_per_lang)
    )
    return texts_df.join(
        F.broadcast(sampled_keys_df), ["lang", "draw"], "left_semi"
    ).distinct()


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sparse feature vectors for each text and its excerpts."""
    for batch in batches:
        for excerpt_id, n_chars in enumerate([None, *_EXCERPT_CHARS]):
            texts = batch["text"]
            if n_chars:
                rows = zip(texts.to_pylist(), batch["draw"].to_pylist())
                texts = pa.array(
                    [
                        _sample_excerpt(text, text_hash, n_chars)
                        for text, text_hash in rows
                    ]
                )
            indices, values = [], []
            for vector in (
                vector for matrix in _extract_features(texts) for vector in matrix
            ):
                nonzero = np.flatnonzero(vector > 0)
                indices.append(nonzero.astype(np.uint16).tobytes())
                values.append(vector[nonzero].tobytes())
            columns = [
                batch["lang"],
                batch["draw"],
                np.full(len(batch), excerpt_id, np.int32),
            ]
            column_names = ["lang", "draw", "excerpt", "features", "values"]
            yield pa.record_batch([*columns, indices, values], column_names)


def _sample_excerpt(text: str, text_hash: int, n_chars: int) -> str:
    start = text_hash // n_chars % max(len(text) - n_chars, 1)
    return text[start : start + n_chars]


def _fit_classifiers(examples: Sequence[_Example], bits: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per column of `bits` using mini-batch AdaGrad."""
    weights = np.zeros((1 << _FEATURE_BITS, bits.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-2)
    shuffle = np.random.default_rng(0).permutation
    for order in (shuffle(len(examples)) for _ in range(_EPOCHS)):
        for start in range(0, len(order), _FEATURE_BATCH_SIZE):
            gradient = np.zeros_like(weights)
            for i in order[start : start + _FEATURE_BATCH_SIZE]:
                indices, values = examples[i]
                errors = (np.tanh(values @ weights[indices] / 2) - bits[i]) / 2
                gradient[indices] += np.outer(values, errors.astype(np.float32))
            squared_grad_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights
