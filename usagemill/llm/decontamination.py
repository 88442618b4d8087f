"""Find documents that quote benchmark items, using multi-pattern search over the full text."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    xxhash64,
)

from usagemill.llm import arrays
from usagemill.llm.arrays import TextBuffer
from usagemill.llm.documents import stored, text_or_empty, with_text_metrics
from usagemill.llm.groups import hash_chunk, with_exclusive_prefix_sum
from usagemill.llm.wu_manber import PatternSet
from usagemill.parallel import broadcast

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Maximum benchmark text per broadcast, excluding its last item. The index takes about 60 MB.
MAX_PART_BYTES = 4 << 20

_HIT_SCHEMA = (
    "n_words long, hits array<struct<start: long, end: long>>, item_ids array<string>"
)
_SPACE, _ROW_END = b" \n"

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with a space.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


class BenchmarkIndex:
    """Inverted index from distinct word windows to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window_words: int):
        words, word_ends = _normalise_texts(items["text"].combine_chunks())
        row_bounds = np.searchsorted(word_ends, words.offsets, side="right")
        word_counts = np.diff(row_bounds)
        rows, word_idx = arrays.expand_counts(
            np.maximum(word_counts - window_words + 1, word_counts > 0)
        )
        starts = np.where(
            word_idx == 0,
            words.offsets[rows],
            word_ends[row_bounds[rows] + word_idx - 1],
        )
        ends = word_ends[
            row_bounds[rows]
            + word_idx
            + np.minimum(word_counts[rows], window_words)
            - 1
        ]

        window_ids = words.cut(starts, ends).dictionary_encode().indices.to_numpy()
        order = np.argsort(window_ids)
        self._first_holder, self._n_holders = arrays.find_equal_runs(window_ids[order])
        self._holders = rows[order]
        self._item_ids = items["item_id"].combine_chunks()
        distinct_idx = order[self._first_holder]
        self._patterns = PatternSet(words, starts[distinct_idx], ends[distinct_idx])

    def search(self, column: pa.Array) -> pa.StructArray:
        """Return each text's word count, matched word ranges and matching benchmark item ids."""
        words, word_ends = _normalise_texts(column)
        window_ids, starts, ends = self._patterns.find(words)
        is_word_start = words.data[starts - 1] <= _SPACE
        window_ids = window_ids[is_word_start]
        starts = starts[is_word_start]
        ends = ends[is_word_start]
        row_bounds = np.searchsorted(word_ends, words.offsets, side="right")
        item_ids = self._items(
            np.searchsorted(words.offsets, ends) - 1, window_ids, len(words)
        )

        starts, ends = arrays.merge_ranges(starts, ends)
        rows = words.rows_at(starts)
        starts, ends = (
            np.searchsorted(word_ends, [starts, ends], side="right") - row_bounds[rows]
        )
        hits = arrays.build_list_array(
            rows, len(words), arrays.build_struct_array(start=starts, end=ends)
        )
        return arrays.build_struct_array(
            n_words=np.diff(row_bounds), hits=hits, item_ids=item_ids
        )

    def _items(self, rows: np.ndarray, window_ids: np.ndarray, n_rows: int) -> pa.Array:
        rows, window_ids = np.divmod(np.unique(rows << 32 | window_ids), 1 << 32)
        match_idx, posting_offsets = arrays.expand_counts(self._n_holders[window_ids])
        item_idx = self._holders[
            self._first_holder[window_ids][match_idx] + posting_offsets
        ]
        rows, item_idx = np.divmod(np.unique(rows[match_idx] << 32 | item_idx), 1 << 32)
        return arrays.build_list_array(rows, n_rows, self._item_ids.take(item_idx))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Add columns describing each text's overlap with the benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter. The new
    columns are `n_words`; `hits`, the word ranges covered by matching windows; the sorted
    `item_ids` of those windows; `n_hit`, the number of words in the ranges; and `contaminated`,
    true if `n_hit` is positive and at least `min_hit_percent` percent of `n_words`.

    A benchmark of up to `max_part_bytes` is broadcast and needs no shuffle. A larger one is
    searched part by part, and the hits are joined back. Null texts have no words, and a null
    `item_id` is treated as an empty string. Each row, including duplicates, is evaluated
    independently on its full text. The new columns replace existing ones of the same name. An
    empty table produces no rows, and an empty benchmark produces no hits.
    """
    parts, n_parts = _split_benchmark(benchmark, max_part_bytes)
    indexes = (BenchmarkIndex(part, window_words) for part in parts)
    if n_parts == 1:
        docs_with_hits = _search_index(docs, next(indexes))
    else:
        docs_with_hits = _search_indexes_sequentially(docs, indexes)
    meets_threshold = 100 * col("n_hit") >= col("n_words") * min_hit_percent
    return (
        docs_with_hits.withColumn("item_ids", array_sort(array_distinct("item_ids")))
        .withColumn("n_hit", _range_union_size(col("hits")))
        .withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, keeping only the input columns."""
    flagged = find_contamination(
        docs.select("text", struct("*").alias("document")), benchmark
    )
    return flagged.filter(~col("contaminated")).select("document.*")


def _normalise_texts(column: pa.Array) -> tuple[TextBuffer, np.ndarray]:
    """Return the texts as words each followed by one space, and the end offsets of those spaces."""
    texts = TextBuffer.of(column, b"  ")
    normalised = np.frombuffer(
        texts.data.tobytes().translate(_NORMALISATION_TABLE), np.uint8
    ).copy()
    keep_mask = normalised != _SPACE
    keep_mask[1:] |= normalised[:-1] != _SPACE
    normalised[texts.offsets[1:] - 1] = _ROW_END
    keep_mask[texts.offsets[1:] - 1] = True
    data = normalised[keep_mask]
    offsets = np.concatenate([[0], np.flatnonzero(data == _ROW_END) + 1])
    return TextBuffer(data, offsets), np.flatnonzero(data == _SPACE) + 1


def _split_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> tuple[Iterator[pa.Table], int]:
    """Return an iterator that collects size-bounded parts one at a time, and the part count."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, text_or_empty().alias("text"))
    item_bytes = octet_length("text") + octet_length("item_id") + 1
    n_parts = (items.agg(F.sum(item_bytes)).first()[0] or 0) // max_bytes + 1
    if n_parts == 1:
        return iter([items.toArrow()]), 1
    hashed = items.withColumn("draw", xxhash64("item_id", "text"))
    with_offsets = with_exclusive_prefix_sum(
        hashed, "before", item_bytes, [], hash_chunk("draw"), ["draw"]
    )
    with_offsets = stored(
        with_offsets.withColumn("part", floor(col("before") / max_bytes)), "benchmark"
    )
    return (
        with_offsets.filter(col("part") == part).toArrow() for part in range(n_parts)
    ), n_parts


def _search_index(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = broadcast(docs.sparkSession, index)
    return with_text_metrics(
        docs, lambda slices: map(broadcast_index.value.search, slices), _HIT_SCHEMA
    )


def _search_indexes_sequentially(
    docs: DataFrame, indexes: Iterator[BenchmarkIndex]
) -> DataFrame:
    """Materialize the hits of each later part and merge them into the first part's by text hash."""
    base_docs = docs.drop("n_words", "hits", "item_ids")
    keyed_docs = base_docs.select(
        "text", sha2("text", 256).alias("digest"), struct("*").alias("row")
    )
    first_pass = _search_index(keyed_docs, next(indexes)).drop("text")
    later_passes = (
        _search_index(keyed_docs, index).filter(size("hits") > 0) for index in indexes
    )
    hit_cols = ("hits", "item_ids")
    part_hits = [
        stored(hits.select("digest", *hit_cols).distinct(), "hits")
        for hits in later_passes
    ]
    agg_exprs = (flatten(collect_list(name)).alias(f"more_{name}") for name in hit_cols)
    extra_hits = stored(
        reduce(DataFrame.union, part_hits).groupBy("digest").agg(*agg_exprs), "hits"
    )
    merged_cols = (
        array_sort(concat(name, coalesce(f"more_{name}", array()))).alias(name)
        for name in hit_cols
    )
    return first_pass.join(extra_hits, "digest", "left").select(
        "row.*", "n_words", *merged_cols
    )


def _range_union_size(ranges: Column) -> Column:
    """Return the size of the union of `ranges`, which must be sorted by start."""

    def make_state(total: Column, end: Column) -> Column:
        return struct(total.cast("long").alias("total"), end.cast("long").alias("end"))

    def add_range(acc: Column, hit: Column) -> Column:
        end = greatest(acc["end"], hit["end"])
        return make_state(acc["total"] + end - greatest(acc["end"], hit["start"]), end)

    return aggregate(ranges, make_state(lit(0), lit(0)), add_range)["total"]
