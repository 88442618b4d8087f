import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    create_dirty_documents,
)
from usagemill.llm.documents import read_table
from usagemill.llm.language import (
    LanguageModel,
    codewords,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from usagemill.llm.queries import document_languages

ALPHABETS = "abcdef defghi ghijkl mnopqr stuvwx абвгде αβγδεζ 東京大阪語 äöüßéa".split()


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 16, 40])
def test_codeword_hamming_distance_is_at_least_half_the_length(n_languages):
    codebook = codewords(n_languages)
    assert (
        min(np.sum(a != b) for a, b in combinations(codebook, 2))
        >= codebook.shape[1] / 2
    )


def test_decoding_corrects_single_bit_error_and_detects_tie():
    codebook = codewords(4)
    model = LanguageModel(
        list("abcd"), codebook, np.empty(0), np.full(codebook.shape, 1 / 7)
    )
    corrupted_codeword = codebook[2] * np.array([-1, 1, 1, 1, 1, 1, 1])

    corrected_probs, tied_probs = model.beliefs(
        5.0 * np.array([corrupted_codeword, codebook[0] + codebook[1]])
    )

    assert corrected_probs.argmax() == 2
    assert tied_probs[0] == pytest.approx(tied_probs[1]) == pytest.approx(0.5, abs=0.01)


def test_identifies_languages_of_held_out_documents(spark, medium_source):
    labels = [
        row.lang
        for row in collect_sorted_by_id(read_table(spark, medium_source).drop("text"))
    ]

    rows = collect_sorted_by_id(document_languages(spark, medium_source))

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == lang for row, lang in zip(rows, labels) if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.ambiguous for row in rows]) < 0.01


def test_learns_many_languages_from_bounded_sample(spark, rng):
    rows = [
        (alphabet, generate_random_text(rng, 30, alphabet))
        for alphabet in ALPHABETS * 30
    ]
    rows += [rows[0]] * 200 + [
        (None, "no label"),
        ("no letter", "123"),
        ("no text", None),
    ]
    train_df = spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    unseen_texts = [
        generate_random_text(rng, 8, alphabet).upper() for alphabet in ALPHABETS[:-1]
    ]
    misleading_prefix_text = generate_random_text(
        rng, 300, ALPHABETS[0]
    ) + generate_random_text(rng, 90_000, ALPHABETS[-1])

    model = train_language_model(train_df, max_rows=180)
    predictions = collect_sorted_by_id(
        identify_languages(
            documents(spark, [*unseen_texts, misleading_prefix_text, *EDGE_CASE_TEXTS]),
            model,
        )
    )

    assert model.languages == sorted(ALPHABETS)
    assert [row.lang_pred for row in predictions[:9]] == ALPHABETS
    assert [row.lang_pred == "und" for row in predictions[9:14]] == [
        True,
        True,
        True,
        False,
        True,
    ]
    assert all(0 <= row.score <= 1 for row in predictions)
    mixed_texts = pa.array(
        [f"{unseen_texts[3] * n} {unseen_texts[4] * (40 - n)}" for n in range(41)]
    )
    ambiguous_flags = model.predict(mixed_texts).field("ambiguous").to_pylist()
    assert any(ambiguous_flags) and not ambiguous_flags[0] and not ambiguous_flags[-1]


def test_training_sample_respects_max_rows_with_many_rare_labels(spark, rng):
    labels = ["zz"] * 3 + [f"stray {i:02}" for i in range(40)]
    rows = [(label, generate_random_text(rng, 10)) for label in labels]
    train_df = spark.createDataFrame(rows, "lang string, text string").coalesce(2)

    model = train_language_model(train_df, max_rows=3)

    assert model.languages == ["stray 00", "stray 01", "zz"]


@pytest.mark.parametrize("labelled", ["true", "false"])
def test_model_with_at_most_one_language_drops_only_texts_without_letters(
    spark, labelled
):
    docs = create_dirty_documents(spark, "some words", "score", "draw", "document")
    identified_df = drop_unidentified(docs, train_language_model(docs.filter(labelled)))
    assert collect_sorted_by_id(identified_df) == collect_sorted_by_id(docs)[:-1]


def test_empty_input_returns_no_rows(no_documents):
    assert (
        identify_languages(no_documents, train_language_model(no_documents)).collect()
        == []
    )


def test_predictions_are_independent_of_batching(rng):
    weights = np.random.default_rng(0).normal(size=(1 << 14, 1))
    model = LanguageModel(["aa", "bb"], codewords(2), weights, np.ones((2, 1)))
    texts = [
        "x",
        "é",
        *(generate_random_text(rng, rng.randint(1, 3)) for _ in range(150)),
    ]

    batch_scores = model.predict(pa.array(texts)).field("score").to_pylist()

    single_row_scores = [
        model.predict(pa.array([text])).field("score")[0].as_py() for text in texts
    ]
    np.testing.assert_allclose(batch_scores, single_row_scores)
