"""Remove passages that occur earlier in the corpus, using a sharded Burrows-Wheeler index.

A whole corpus cannot be indexed on one machine, so the index is partitioned by content. Every
window of `min_bytes` has an anchor (its minimizer, the short substring with the smallest hash), and
consecutive windows with the same anchor form a segment. Identical windows have identical anchors,
so a segment with a unique anchor contains no duplicates. All other segments are sharded by the
position of their anchor's first occurrence. This co-locates a passage with its copies, whose
adjacent segments are then merged again.

A passage that occurs in a third of all documents would badly skew its shard. So among identical
segments, matched by 64-bit hashes of content and anchor, only the first few are indexed and the
rest are removed directly.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, octet_length, struct

from usagemill.llm import arrays
from usagemill.llm.arrays import TextBuffer
from usagemill.llm.bwt import find_duplicate_windows
from usagemill.llm.documents import (
    select_texts_with_id,
    deduplicate_by_id,
    stored,
    iter_text_slices,
)
from usagemill.llm.packing import (
    BLOCK_COLUMNS,
    Batches,
    HashPartitioner,
    compute_bucket_bits,
    coalesce_chunks,
    find_hot_keys,
)

MIN_BYTES = 100
MAX_INDEXED_COPIES = 8

# Bytes of first occurrences per shard, and the target size of an index shared by small shards.
_SHARD_BYTES = 512
_INDEX_BYTES = 1 << 17

_WINDOW_BATCH_SIZE = 1 << 17

_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("content", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("size", "i4"),
        ("is_surplus", "?"),
    ]
)
_RANGE_COLUMNS = "doc_id long, start long, end long"
_EXCERPT_COLUMNS = "shard long, doc_id long, start long, bytes binary"
_RESULT_COLUMNS = "removed array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, hot_count: int = 2_000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same one.
    Matches may overlap, never span documents, and are computed on the original input. Returns
    `docs` with `removed`, the merged UTF-8 byte ranges that were removed, and `kept_bytes`, which
    may contain partial characters. To limit skew, an anchor with more than `hot_count` distinct
    segments is split into individual windows.

    Null text is treated as empty. Rows are deduplicated by id, and rows with a null id are returned
    intact and never matched. Task memory scales with the longest text. The new columns overwrite
    any of the same name, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    ranges_by_doc = _group_ranges_by_document(
        find_repeated_ranges(select_texts_with_id(docs), min_bytes, hot_count)
    )
    result_col = arrow_udf(_remove_ranges, _RESULT_COLUMNS)(
        col("text").cast("string"), "removed"
    )
    base_docs = docs.drop("removed", "kept_bytes")
    return (
        base_docs.join(ranges_by_doc.toDF("doc_id", "removed"), "doc_id", "left")
        .select(struct(base_docs["*"]).alias("document"), result_col.alias("result"))
        .select("document.*", "result.*")
    )


def find_repeated_ranges(texts: DataFrame, min_bytes: int, hot_count: int) -> DataFrame:
    """Return byte ranges (`doc_id`, `start`, `end`) that exactly cover the later occurrences."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    segments = stored(_find_shared_segments(texts, min_bytes, hot_count), "segments")
    ranges_to_index = _group_ranges_by_document(segments.filter("shard IS NOT NULL"))
    matches = (
        texts.join(ranges_to_index, "doc_id")
        .mapInArrow(partial(_extract_excerpts, min_bytes=min_bytes), _EXCERPT_COLUMNS)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_find_repeats_in_shards, min_bytes=min_bytes), _RANGE_COLUMNS
        )
    )
    return stored(matches, "matches").union(
        segments.filter("shard IS NULL").drop("shard")
    )


def _group_ranges_by_document(ranges: DataFrame) -> DataFrame:
    range_struct = struct(*ranges.drop("doc_id").columns)
    return ranges.groupBy("doc_id").agg(collect_list(range_struct).alias("ranges"))


def _find_shared_segments(
    texts: DataFrame, min_bytes: int, hot_count: int
) -> DataFrame:
    """Return the segments to index with their `shard`, and excess copies with a null `shard`."""
    spark = texts.sparkSession
    no_hot_anchors = np.empty(0, np.uint64)

    def extract_anchor_content_pairs(ids: np.ndarray, column: pa.Array) -> np.ndarray:
        segments = np.concatenate(
            [*_split_into_segments(ids, column, min_bytes, no_hot_anchors)]
        )
        return np.stack([segments["anchor"], segments["content"]])

    hot_anchors = spark.sparkContext.broadcast(
        find_hot_keys(texts, extract_anchor_content_pairs, hot_count)
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    partitioner = HashPartitioner(
        _SEGMENT_DTYPE,
        _segment_partition_hash,
        compute_bucket_bits(spark, 4 * n_bytes / min_bytes),
    )

    def pack_segments(batches: Batches) -> Batches:
        chunks = (
            _split_into_segments(*text_slice, min_bytes, hot_anchors.value)
            for text_slice in iter_text_slices(batches)
        )
        return partitioner.pack(
            map(_flag_excess_copies, coalesce_chunks(chain.from_iterable(chunks)))
        )

    # Sort so that a retried task flags and partitions its segments deterministically.
    blocks = texts.sortWithinPartitions("doc_id").mapInArrow(
        pack_segments, BLOCK_COLUMNS
    )
    return partitioner.process(blocks, _assign_shards, f"{_RANGE_COLUMNS}, shard long")


def _split_into_segments(
    ids: np.ndarray, column: pa.Array, min_bytes: int, hot_anchors: np.ndarray
) -> Iterator[np.ndarray]:
    """Split texts into segments. A window with a hot anchor uses its own hash as the anchor."""
    texts = TextBuffer.of(column)
    anchor_bytes = 1 << max(min_bytes.bit_length() - 2, 0)
    for chunk_start in range(0, len(texts.data) + 1, _WINDOW_BATCH_SIZE):
        chunk = texts.data[
            chunk_start : chunk_start + _WINDOW_BATCH_SIZE + min_bytes - 1
        ]
        anchor_positions = chunk_start + _find_anchor_positions(
            chunk, anchor_bytes, min_bytes
        )
        row_boundaries = np.clip(
            texts.offsets, chunk_start, chunk_start + len(anchor_positions)
        )
        boundaries = np.union1d(
            chunk_start + arrays.find_equal_runs(anchor_positions)[0], row_boundaries
        )
        starts = boundaries[:-1]
        rows = texts.rows_at(boundaries[:-1])
        ends = np.minimum(boundaries[1:] + min_bytes - 1, texts.offsets[rows + 1])
        has_full_window = ends - starts >= min_bytes
        starts = starts[has_full_window]
        ends = ends[has_full_window]
        rows = rows[has_full_window]

        segments = np.zeros(len(starts), _SEGMENT_DTYPE)
        anchor_starts = anchor_positions[starts - chunk_start]
        segments["anchor"] = texts.hashes(anchor_starts, anchor_starts + anchor_bytes)
        segments["content"] = texts.hashes(starts, ends)
        segments["doc_id"], segments["start"] = ids[rows], starts - texts.offsets[rows]
        segments["size"] = ends - starts
        is_hot = arrays.find_sorted_indices(hot_anchors, segments["anchor"]) >= 0
        yield segments.compress(~is_hot)

        segment_indices, offsets = arrays.expand_counts(
            np.where(is_hot, ends - starts - min_bytes + 1, 0)
        )
        windows = segments.take(segment_indices)
        window_starts = starts[segment_indices] + offsets
        windows["anchor"] = windows["content"] = texts.hashes(
            window_starts, window_starts + min_bytes
        )
        windows["start"] += offsets
        windows["size"] = min_bytes
        yield windows


def _find_anchor_positions(
    data: np.ndarray, anchor_bytes: int, min_bytes: int
) -> np.ndarray:
    """Return the offset of each window's leftmost minimum-hash substring of `anchor_bytes`."""
    hashes, width = data.astype(np.uint32), 1
    while width < anchor_bytes:
        hashes = hashes[:-width] * np.uint32(0x9E3779B1) + hashes[width:]
        hashes ^= hashes >> 15
        width *= 2
    min_keys = (hashes * np.uint32(0x85EBCA6B)).astype(np.int64) << 31
    min_keys |= np.arange(len(min_keys))
    while width < min_bytes:
        step = min(width - anchor_bytes + 1, min_bytes - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    return min_keys & (1 << 31) - 1


def _find_frequent_segment_indices(
    segments: np.ndarray, keys: np.ndarray, threshold: int
) -> np.ndarray:
    """Return indices of segments whose key count exceeds `threshold`, by key and then position."""
    indices = np.flatnonzero(arrays.count_occurrences(keys) > threshold)
    return indices[
        np.lexsort(
            [segments["start"][indices], segments["doc_id"][indices], keys[indices]]
        )
    ]


def _flag_excess_copies(segments: np.ndarray) -> np.ndarray:
    """Set `is_surplus` in place on segments with at least `MAX_INDEXED_COPIES` earlier copies."""
    indices = _find_frequent_segment_indices(
        segments, segments["content"].copy(), MAX_INDEXED_COPIES
    )
    _, n_copies = arrays.find_equal_runs(segments[["anchor", "content"]][indices])
    segments["is_surplus"][
        indices[arrays.expand_counts(n_copies)[1] >= MAX_INDEXED_COPIES]
    ] = True
    return segments


def _segment_partition_hash(segments: np.ndarray) -> np.ndarray:
    """Partition by anchor, or by document for known excess copies, which need no co-location."""
    doc_hashes = arrays.mix(segments["doc_id"].astype(np.uint64))
    return np.where(segments["is_surplus"], doc_hashes, segments["anchor"])


def _assign_shards(buckets: Iterator[np.ndarray]) -> Batches:
    def to_record_batch(
        segments: np.ndarray, shards: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        starts = segments["start"].astype(np.int64)
        columns = [segments["doc_id"].copy(), starts, starts + segments["size"], shards]
        return pa.record_batch(columns, ["doc_id", "start", "end", "shard"])

    for bucket in buckets:
        candidates = _flag_excess_copies(bucket.compress(~bucket["is_surplus"]))
        excess_copies = np.concatenate(
            [part.compress(part["is_surplus"]) for part in (bucket, candidates)]
        )
        yield to_record_batch(excess_copies, pa.nulls(len(excess_copies), pa.int64()))

        candidates = candidates.compress(~candidates["is_surplus"])
        shared = candidates.take(
            _find_frequent_segment_indices(candidates, candidates["anchor"].copy(), 1)
        )
        first_occurrences = shared.take(
            np.repeat(*arrays.find_equal_runs(shared["anchor"]))
        )
        doc_hashes = arrays.mix(first_occurrences["doc_id"].astype(np.uint64)).view(
            np.int64
        )
        yield to_record_batch(
            shared, doc_hashes + first_occurrences["start"] // _SHARD_BYTES
        )


def _flatten_ranges(texts: TextBuffer, ranges: pa.ListArray) -> arrays.Spans:
    """Convert per-row ranges to absolute offsets in the `texts` buffer."""
    rows = pc.list_parent_indices(ranges).to_numpy()
    flat = ranges.flatten()
    starts, ends = (
        flat.field(name).to_numpy() + texts.offsets[rows] for name in ("start", "end")
    )
    return arrays.Spans(starts, ends, rows)


def _extract_excerpts(batches: Batches, min_bytes: int) -> Batches:
    """Extract the bytes of each segment, merging consecutive segments in the same shard."""
    for batch in batches:
        for row_slice in arrays.iter_byte_slices(batch["text"]):
            texts = TextBuffer.of(batch["text"][row_slice])
            ranges = batch["ranges"][row_slice]
            segments = np.stack(
                [*_flatten_ranges(texts, ranges), ranges.flatten().field("shard")]
            )
            starts, ends, rows, shards = segments[:, np.argsort(segments[0])]
            is_consecutive = (starts[1:] == ends[:-1] - min_bytes + 1) & (
                rows[1:] == rows[:-1]
            )
            is_boundary = np.pad(
                ~is_consecutive | (shards[1:] != shards[:-1]), 1, constant_values=True
            )
            starts = starts[is_boundary[:-1]]
            rows = rows[is_boundary[:-1]]
            ends = ends[is_boundary[1:]]
            yield pa.record_batch(
                {
                    "shard": shards[is_boundary[:-1]],
                    "doc_id": batch["doc_id"][row_slice].take(rows),
                    "start": starts - texts.offsets[rows],
                    "bytes": texts.cut(starts, ends),
                }
            )


def _rebatch_by_shard(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch excerpts that are sorted by shard so that no shard is split across tables."""
    pending = []
    for batch in batches:
        excerpts = pa.Table.from_batches([*pending, batch])
        byte_offsets = arrays.sizes_to_offsets(
            pc.binary_length(excerpts["bytes"]).to_numpy()
        )
        shard_starts, _ = arrays.find_equal_runs(excerpts["shard"].to_numpy())
        split_points = shard_starts[
            arrays.find_equal_runs(byte_offsets[shard_starts] // _INDEX_BYTES)[0]
        ]
        yield from (excerpts[start:stop] for start, stop in pairwise(split_points))
        pending = excerpts[split_points[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_repeats_in_shards(batches: Batches, min_bytes: int) -> Batches:
    for excerpts in _rebatch_by_shard(batches):
        excerpts = excerpts.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        rows, offsets = find_duplicate_windows(
            TextBuffer.of(excerpts["bytes"].combine_chunks()), min_bytes
        )
        run_starts, n_windows = arrays.find_equal_runs(
            (rows << 32) + offsets - np.arange(len(rows))
        )
        starts = excerpts["start"].to_numpy()[rows[run_starts]] + offsets[run_starts]
        yield pa.record_batch(
            {
                "doc_id": excerpts["doc_id"].to_numpy()[rows[run_starts]],
                "start": starts,
                "end": starts + n_windows - 1 + min_bytes,
            }
        )


def _remove_ranges(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for column, ranges in batches:
        for row_slice in arrays.iter_byte_slices(column):
            # Append a separator byte to each text so ranges in adjacent rows are not merged.
            texts = TextBuffer.of(column[row_slice], b"\n")
            starts, ends = arrays.merge_ranges(
                *_flatten_ranges(texts, ranges[row_slice])[:2]
            )
            rows = texts.rows_at(starts)
            boundaries = np.concatenate(
                [[0], np.stack([starts, ends], 1).ravel(), texts.offsets[-1:]]
            )
            keep_mask = np.repeat(
                np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
            )
            keep_mask[texts.offsets[1:] - 1] = False
            sizes = (
                np.diff(texts.offsets)
                - 1
                - arrays.sum_by_row(rows, len(texts), ends - starts)
            )
            kept_bytes = arrays.build_binary_array(
                texts.data[keep_mask], arrays.sizes_to_offsets(sizes)
            )
            row_offsets = texts.offsets[rows]
            removed_ranges = arrays.build_struct_array(
                start=starts - row_offsets, end=ends - row_offsets
            )
            removed = arrays.build_list_array(rows, len(texts), removed_ranges)
            yield arrays.build_struct_array(
                removed=removed, kept_bytes=kept_bytes.cast(pa.binary())
            )
