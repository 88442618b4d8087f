"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from usagemill.llm import arrays
from usagemill.llm.arrays import TextBuffer
from usagemill.llm.documents import iter_text_slices
from usagemill.llm.packing import (
    BLOCK_COLUMNS,
    Batches,
    HashPartitioner,
    compute_bucket_bits,
    find_hot_keys,
)

VECTOR_COLUMNS = (
    "doc_id long, shingles binary, weights binary, shared double, private double"
)

# `tf` is the shingle's term frequency and `df` its document frequency (0 until computed).
_POSTING_DTYPE = np.dtype(
    [("shingle", "u8"), ("doc_id", "i8"), ("tf", "u4"), ("df", "f4")]
)

# Sentinel `df` for the one posting per document whose `tf` is the document's total shingle count.
_DOC_TOTAL_MARKER = -1


def inverse_document_frequency(
    doc_freq: np.ndarray | int, n_documents: int
) -> np.ndarray:
    """Return `1 + log(N / doc_freq)` in base N, which ranges from 1 to 2 for any corpus size.

    A steeper scale would miss large clusters of near-duplicates: the larger the cluster, the lower
    the weight of the text its documents share.
    """
    return 1 + np.log(n_documents / doc_freq) / np.log(max(n_documents, 2))


def build_tf_idf_vectors(
    texts: DataFrame, shingle_size: int, min_shared: float, hot_key_threshold: int
) -> DataFrame:
    """Build vectors for documents with at least `min_shared` of their weight in shared shingles.

    `shingles` holds the sorted 64-bit hashes of shingles that also occur in another document,
    `weights` their weights as doubles, and `shared` the sum of those weights. The remaining
    shingles cannot match, so only their total weight is stored, as `private`. To avoid skew,
    shingles in more than `hot_key_threshold` documents are counted up front, so their postings
    are never shuffled to a single task.
    """
    spark = texts.sparkSession
    n_documents, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    bucket_bits = compute_bucket_bits(spark, (n_bytes or 0) / 5 + 2 * n_documents)
    shingle_partitioner = HashPartitioner(
        _POSTING_DTYPE, _shingle_partition_hash, bucket_bits
    )
    document_partitioner = HashPartitioner(
        _POSTING_DTYPE, _document_partition_hash, bucket_bits
    )
    hot_counts_broadcast = spark.sparkContext.broadcast(
        _count_hot_shingles(texts, shingle_size, hot_key_threshold)
    )

    def emit_postings(batches: Batches) -> Batches:
        slices = iter_text_slices(batches)
        return shingle_partitioner.pack(
            _annotate_postings(
                _build_postings(*s, shingle_size), *hot_counts_broadcast.value
            )
            for s in slices
        )

    def emit_shared_postings(buckets: Iterator[np.ndarray]) -> Batches:
        return document_partitioner.pack(map(_filter_shared_postings, buckets))

    def emit_vectors(buckets: Iterator[np.ndarray]) -> Batches:
        return map(
            partial(_build_vectors, n_documents=n_documents, min_shared=min_shared),
            buckets,
        )

    shared_postings = shingle_partitioner.process(
        texts.mapInArrow(emit_postings, BLOCK_COLUMNS),
        emit_shared_postings,
        BLOCK_COLUMNS,
    )
    return document_partitioner.process(shared_postings, emit_vectors, VECTOR_COLUMNS)


def _build_postings(
    doc_ids: np.ndarray, column: pa.Array, shingle_size: int
) -> np.ndarray:
    """Return one posting per distinct shingle of each text, in document order.

    A text with fewer than `shingle_size` words produces a single shingle.
    """
    texts = TextBuffer.of(pc.utf8_lower(column), b" ")
    words = texts.runs(~texts.is_any_of(arrays.WHITESPACE))
    padded_hashes = np.zeros(len(words.rows) + shingle_size * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.rows)) + shingle_size * words.rows] = (
        texts.hashes(*words[:2])
    )
    rolling_hashes = np.ones(len(padded_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= arrays.HASH_BASE
        rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
    word_counts = arrays.sum_by_row(words.rows, len(texts))
    rows, word_offsets = arrays.expand_counts(
        np.maximum(word_counts - shingle_size + 1, 1)
    )
    shingles = arrays.mix(
        rolling_hashes[
            arrays.sizes_to_offsets(word_counts + shingle_size)[rows] + word_offsets
        ]
    )

    row_shingle_keys = shingles + rows.astype(np.uint64)
    sort_order = np.argsort(row_shingle_keys)
    run_starts, run_lengths = arrays.find_equal_runs(row_shingle_keys[sort_order])
    term_freqs = np.zeros(len(shingles), np.uint32)
    term_freqs[sort_order[run_starts]] = run_lengths
    distinct_indices = np.flatnonzero(term_freqs)
    postings = np.zeros(len(distinct_indices), _POSTING_DTYPE)
    postings["shingle"], postings["tf"] = (
        shingles[distinct_indices],
        term_freqs[distinct_indices],
    )
    postings["doc_id"] = doc_ids[rows[distinct_indices]]
    return postings


def _count_hot_shingles(
    texts: DataFrame, shingle_size: int, hot_key_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bounded, sorted array of hot shingles and the document frequency of each."""

    def build_shingle_doc_pairs(doc_ids: np.ndarray, column: pa.Array) -> np.ndarray:
        postings = _build_postings(doc_ids, column, shingle_size)
        return np.stack([postings["shingle"], postings["doc_id"].astype(np.uint64)])

    hot_shingles = find_hot_keys(texts, build_shingle_doc_pairs, hot_key_threshold)
    doc_freqs = np.zeros(len(hot_shingles))
    if not len(hot_shingles):
        return hot_shingles, doc_freqs
    hot_shingles_broadcast = texts.sparkSession.sparkContext.broadcast(hot_shingles)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(len(hot_shingles_broadcast.value), np.int64)
        for text_slice in iter_text_slices(batches):
            indices = arrays.find_sorted_indices(
                hot_shingles_broadcast.value,
                _build_postings(*text_slice, shingle_size)["shingle"],
            )
            np.add.at(counts, indices[indices >= 0], 1)
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "df": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_partition, "place long, df long")
    totals = partial_counts.groupBy("place").agg(F.sum("df").alias("df")).toArrow()
    doc_freqs[totals["place"].to_numpy()] = totals["df"].to_numpy()
    return hot_shingles, doc_freqs


def _annotate_postings(
    postings: np.ndarray, hot_shingles: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Fill in `df` for hot shingles and append a posting with each document's shingle total."""
    hot_indices = arrays.find_sorted_indices(hot_shingles, postings["shingle"])
    postings["df"][hot_indices >= 0] = doc_freqs[hot_indices[hot_indices >= 0]]
    doc_starts, _ = arrays.find_equal_runs(postings["doc_id"])
    doc_totals = postings[doc_starts]
    doc_totals["shingle"], doc_totals["df"] = 0, _DOC_TOTAL_MARKER
    doc_totals["tf"] = np.add.reduceat(postings["tf"], doc_starts)
    return np.concatenate([postings, doc_totals])


def _document_partition_hash(postings: np.ndarray) -> np.ndarray:
    return arrays.mix(postings["doc_id"].astype(np.uint64))


def _shingle_partition_hash(postings: np.ndarray) -> np.ndarray:
    partition_hashes = postings["shingle"].copy()
    precounted_indices = np.flatnonzero(postings["df"] != 0)
    partition_hashes[precounted_indices] = _document_partition_hash(
        postings.take(precounted_indices)
    )
    return partition_hashes


def _filter_shared_postings(postings: np.ndarray) -> np.ndarray:
    counts = arrays.count_occurrences(postings["shingle"].copy())
    postings["df"] = np.where(postings["df"] == 0, counts, postings["df"])
    return postings.compress(postings["df"] != 1)


def _build_vectors(
    postings: np.ndarray, n_documents: int, min_shared: float
) -> pa.RecordBatch:
    doc_totals = postings.compress(postings["df"] == _DOC_TOTAL_MARKER)
    doc_totals = doc_totals.take(np.argsort(doc_totals["doc_id"]))
    postings = postings.compress(postings["df"] != _DOC_TOTAL_MARKER)
    postings = postings.take(np.lexsort([postings["shingle"], postings["doc_id"]]))
    rows = np.searchsorted(doc_totals["doc_id"], postings["doc_id"])

    weights = postings["tf"] * inverse_document_frequency(
        postings["df"].astype(float), n_documents
    )
    shared_weight = np.bincount(rows, weights, len(doc_totals)).astype(float)
    n_private = doc_totals["tf"] - arrays.sum_by_row(
        rows, len(doc_totals), postings["tf"]
    )
    private_weight = n_private * inverse_document_frequency(1, n_documents)
    byte_offsets = 8 * arrays.sizes_to_offsets(arrays.sum_by_row(rows, len(doc_totals)))

    def pack_by_document(values: np.ndarray) -> pa.Array:
        return arrays.build_binary_array(
            values.copy().view(np.uint8), byte_offsets
        ).cast(pa.binary())

    vectors = {
        "doc_id": doc_totals["doc_id"].copy(),
        "shingles": pack_by_document(postings["shingle"]),
        "weights": pack_by_document(weights),
        "shared": shared_weight,
        "private": private_weight,
    }
    return pa.record_batch(vectors).filter(
        shared_weight >= min_shared * (shared_weight + private_weight)
    )
