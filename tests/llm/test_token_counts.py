import json
from dataclasses import replace

import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    create_dirty_documents,
)
from usagemill.llm import token_counts
from usagemill.llm.queries import TOKENIZER_FILE
from usagemill.llm.token_counts import (
    TokenCounter,
    Vocabulary,
    count_tokens,
    detect_safe_gap,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    " ",
    "　",
    "\u0085",
    "́",
    "'s",
    "ΟΣ",
    "7",
    ".",
    "word",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<s>", "é", "😀", "\x1c", "▁"]


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_encoding(rng, monkeypatch, name):
    monkeypatch.setattr(token_counts, "_MAX_KNOWN_BYTES", 20_000)
    vocabulary = Vocabulary.read(name)
    counter = TokenCounter(vocabulary)
    encode = vocabulary.encoder()
    assert detect_safe_gap(vocabulary) is not None

    for n_texts in (600, 600, 600, 0):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(n_texts)
        ]
        texts += EDGE_CASE_TEXTS if n_texts else [None]
        expected = [len(ids) for ids in encode([text or "" for text in texts])]
        assert counter.count(pa.array(texts, pa.string())).tolist() == expected


def test_falls_back_to_full_text_when_splitting_on_spaces_is_unsafe():
    base_vocabulary = Vocabulary.read("byte_bpe_50k.json")
    config = json.loads(base_vocabulary.content) | {
        "normalizer": {"type": "Prepend", "prepend": "#"}
    }
    vocabulary = replace(base_vocabulary, content=json.dumps(config).encode())

    assert TokenCounter(vocabulary).count(pa.array(["one two three"])).tolist() == [4]


@pytest.mark.parametrize(
    "token", [AddedToken("ice cream"), AddedToken("<turn>", rstrip=True)]
)
def test_added_tokens_spanning_whitespace_match_full_text_encoding(token):
    base_vocabulary = Vocabulary.read("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_buffer(base_vocabulary.content)
    tokenizer.add_tokens([token])
    vocabulary = replace(base_vocabulary, content=tokenizer.to_str().encode())
    text = "some ice cream <turn>   please"

    counts = TokenCounter(vocabulary).count(pa.array([text]))

    assert counts.tolist() == [len(tokenizer.encode(text, add_special_tokens=False))]


def test_long_texts_are_counted_without_truncation(spark, rng):
    vocabulary = Vocabulary.read(TOKENIZER_FILE)
    texts = [
        "a " * 2_048,
        "a " * 2_049,
        "é " * 1_500_000,
        generate_random_text(rng, 300),
    ]

    rows = collect_sorted_by_id(
        count_tokens(documents(spark, texts), vocabulary).drop("text")
    )

    assert [row[1:] for row in rows] == [
        (4_096, 2_048, False),
        (4_098, 2_049, True),
        (4_500_000, 1_500_000, True),
        (len(texts[3]), len(vocabulary.encoder()(texts[3:])[0]), False),
    ]


def test_counts_every_row_and_overwrites_conflicting_columns(spark, no_documents):
    docs = create_dirty_documents(spark, "two words", "n_tokens", "n_bytes")
    vocabulary = Vocabulary.read(TOKENIZER_FILE)

    rows = collect_sorted_by_id(count_tokens(docs, vocabulary))

    assert [(row.n_bytes, row.n_tokens) for row in rows] == [(9, 2)] * 4 + [(0, 0)]
    assert count_tokens(no_documents, vocabulary).collect() == []
