"""Count tokens per text with a public tokenizer, without retaining the token ids.

Texts are split at spaces that no token can span. Most of the resulting pieces are words the task
has already cached, so only cache misses are encoded, in batches of roughly equal byte size.
"""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from usagemill.llm import arrays
from usagemill.llm.arrays import TextBuffer
from usagemill.llm.documents import text_or_empty, with_text_metrics
from usagemill.parallel import broadcast

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CONTEXT_TOKENS = 2048

_SLICE_BYTES = 4 << 20
_ENCODE_BYTES = 1 << 16
_MAX_KNOWN_BYTES = 24 << 20

# Possible last bytes of a UTF-8 whitespace character. A space after one is not a split point.
_WHITESPACE_END_BYTES = bytes(
    [*range(0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)

_PROBE_TEXT = (
    "It's one of the  tests, in the end: 12 345 (a b) .\n \tNew York über 東京 ! x "
)

# Matches a space after a non-space character, in the three space encodings that vocabularies use.
_INNER_SPACE = re.compile("[^ ▁Ġ][ ▁Ġ]")

_EncodeFn = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a tokenizer file: `.json` for tokenizers, `.model` for sentencepiece."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Self:
        """Read a tokenizer file from the local directory `folder` (default: `$TOKENIZER_DIR`)."""
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model file")
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> _EncodeFn:
        """Return a function that encodes texts without special tokens, truncation or padding."""
        if self.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: model.encode(texts, num_threads=1)
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def probes(self) -> list[str]:
        """Return probe texts for checking whether it is safe to split at spaces.

        They cover every token that could span a split point: vocabulary entries with an inner
        space, and added tokens, which may consume the surrounding spaces.
        """
        if self.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            token_to_id, added_tokens = {
                model.id_to_piece(i): i for i in range(len(model))
            }, []
        else:
            model = tokenizers.Tokenizer.from_buffer(self.content)
            token_to_id = model.get_vocab(with_added_tokens=False)
            added_tokens = [
                token.content for token in model.get_added_tokens_decoder().values()
            ]
        spanning_tokens = [
            model.decode([i])
            for token, i in token_to_id.items()
            if _INNER_SPACE.search(token)
        ]
        return [
            _PROBE_TEXT,
            *(f"a {token} b" for token in (*spanning_tokens, *added_tokens)),
        ]


class TokenCounter:
    """Token counter with a bounded cache of token counts per text piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._encode: _EncodeFn | None = None
        self._gap = detect_safe_gap(vocabulary)
        self._forget()

    def count(self, column: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._encode is None:
            self._encode = self._vocabulary.encoder()
        if self._known.nbytes > _MAX_KNOWN_BYTES:
            self._forget()
        pieces, rows = split_texts(column, self._gap)
        pieces = pieces.dictionary_encode()
        cache_indices = (
            pc.index_in(pieces.dictionary, self._known).fill_null(-1).to_numpy().copy()
        )
        cache_misses = pieces.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        batches = (
            cache_misses[batch_slice].to_pylist()
            for batch_slice in arrays.iter_byte_slices(cache_misses, _ENCODE_BYTES)
        )
        token_counts = [
            np.fromiter(map(len, self._encode(batch)), np.int32) for batch in batches
        ]
        self._known, self._lengths = (
            pa.concat_arrays([self._known, cache_misses]),
            np.concatenate([self._lengths, *token_counts]),
        )
        return arrays.sum_by_row(
            rows, len(column), self._lengths[cache_indices][pieces.indices.to_numpy()]
        )

    def _forget(self) -> None:
        self._known, self._lengths = pa.array([], pa.large_string()), np.empty(
            0, np.int32
        )


def detect_safe_gap(vocabulary: Vocabulary) -> int | None:
    """Return the `gap` for `split_texts` that preserves the token ids of all probes, or None.

    Tokenizers either attach a space to the next word or prepend their own.
    """
    probes = vocabulary.probes()
    encode = vocabulary.encoder()
    expected_ids = list(chain.from_iterable(encode(probes)))

    def preserves_ids(gap: int) -> bool:
        pieces, _ = split_texts(pa.array(probes), gap)
        return list(chain.from_iterable(encode(pieces.to_pylist()))) == expected_ids

    return next(filter(preserves_ids, (0, 1)), None)


def split_texts(column: pa.Array, gap: int | None) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the first space after a word and return the pieces and their row indices.

    A `gap` of 0 keeps that space, 1 drops it, and None disables splitting.
    """
    texts = TextBuffer.of(column)
    is_split_point = np.zeros(len(texts.data) + 1, bool)
    if gap is not None:
        is_split_point[1:-1] = (texts.data[1:] == ord(" ")) & ~texts.is_any_of(
            _WHITESPACE_END_BYTES
        )[:-1]
    is_split_point[texts.offsets] = is_split_point[texts.offsets - 1] = False
    data = texts.data[~is_split_point[:-1]] if gap else texts.data
    is_start = is_split_point.copy()
    is_start[texts.offsets] = True
    starts = np.flatnonzero(is_start)
    offsets = (
        starts - arrays.sizes_to_offsets(is_split_point[starts])[:-1] if gap else starts
    )
    return arrays.build_binary_array(data, offsets).view(
        pa.large_string()
    ), texts.rows_at(starts[:-1])


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_tokens: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and an `over_limit` flag for each row's text.

    The count matches encoding the whole text, with the tokenizer's default handling of any special
    tokens in it. If splitting a probe at spaces changes its token ids, texts are encoded unsplit.
    Null text is treated as empty, and each row, including duplicates, is counted on its text alone.
    Existing columns with the same names are overwritten, and empty input returns no rows.
    """
    # Python workers reuse broadcast values, so the counter's cache persists across tasks.
    counter_broadcast = broadcast(docs.sparkSession, TokenCounter(vocabulary))

    def count_partition(slices: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        return (
            arrays.build_struct_array(n_tokens=counter_broadcast.value.count(column))
            for column in slices
        )

    docs_with_bytes = docs.withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("long")
    )
    docs_with_counts = with_text_metrics(
        docs_with_bytes, count_partition, "n_tokens long", _SLICE_BYTES
    )
    return docs_with_counts.withColumn("over_limit", col("n_tokens") > max_tokens)
