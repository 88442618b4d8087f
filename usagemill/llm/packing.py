"""Shuffle small records in compressed blocks.

A corpus has about as many shingles as words. As Spark rows they would take several times the
space of the texts, so tasks partition them into buckets and Spark shuffles one block per bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, spark_partition_id

from usagemill.llm.arrays import find_equal_runs
from usagemill.llm.documents import iter_text_slices

BLOCK_COLUMNS = "bucket long, block binary"

# Approximate number of records a task holds in memory while packing or processing a bucket.
MAX_RECORDS_IN_MEMORY = 1_000_000

# Caps the hot key broadcast at 2 MB. Any key beyond the cap has under 4 in a million records.
MAX_HOT_KEYS = 250_000

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class HashPartitioner:
    """Partitions records of one NumPy dtype by the top `bits` of the 64-bit hash from `route`.

    Each shuffle stage partitions on at most `bits_per_shuffle` additional bits, which keeps blocks
    large regardless of the number of buckets.
    """

    record: np.dtype
    route: Callable[[np.ndarray], np.ndarray]
    bits: int
    bits_per_shuffle: int = 12

    def pack(self, chunks: Iterable[np.ndarray]) -> Batches:
        """Serialize a task's records into compressed blocks with the `BLOCK_COLUMNS` schema."""
        return self._pack(chunks, self.bits_per_shuffle)

    def process(
        self,
        blocks: DataFrame,
        process_fn: Callable[[Iterator[np.ndarray]], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed records and pass each task's buckets to `process_fn`, one at a time."""
        for resolved_bits in range(
            self.bits_per_shuffle, self.bits, self.bits_per_shuffle
        ):
            # Salt by partition id, which is stable across task retries, unlike block boundaries.
            blocks = blocks.withColumn(
                "salt", spark_partition_id() % (1 << self.bits - resolved_bits)
            )
            repack_fn = partial(
                self._repack, bits=resolved_bits + self.bits_per_shuffle
            )
            shuffled = blocks.repartition("bucket", "salt").sortWithinPartitions(
                "bucket"
            )
            blocks = shuffled.mapInArrow(repack_fn, BLOCK_COLUMNS)

        def process_partition(batches: Batches) -> Batches:
            buckets = groupby(self._unpack(batches), itemgetter(0))
            yield from process_fn(
                self._records([block for _, block in group]) for _, group in buckets
            )

        shuffled = blocks.repartition("bucket").sortWithinPartitions("bucket")
        return shuffled.mapInArrow(process_partition, schema)

    def _pack(self, chunks: Iterable[np.ndarray], bits: int) -> Batches:
        bits = min(bits, self.bits)
        compressor = zstandard.ZstdCompressor(level=1)
        for records in coalesce_chunks(chunks):
            buckets = (self.route(records) >> (64 - bits)).astype(
                np.min_scalar_type(1 << bits)
            )
            order = np.argsort(buckets, kind="stable")
            starts, sizes = find_equal_runs(buckets[order])
            # Transpose into byte planes (the same byte of every record) for better compression.
            byte_planes = records.take(order).view(np.uint8).reshape(len(records), -1).T
            blocks = [
                compressor.compress(byte_planes[:, start : start + size].tobytes())
                for start, size in zip(starts, sizes)
            ]
            bucket_ids = buckets[order[starts]].astype(np.int64)
            yield pa.record_batch(
                {"bucket": bucket_ids, "block": pa.array(blocks, pa.binary())}
            )

    def _repack(self, batches: Batches, bits: int) -> Batches:
        return self._pack(
            (self._records([block]) for _, block in self._unpack(batches)), bits
        )

    def _unpack(self, batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for bucket, block in zip(batch["bucket"].to_pylist(), batch["block"]):
                byte_planes = np.frombuffer(
                    decompressor.decompress(block.as_py()), np.uint8
                )
                yield bucket, byte_planes.reshape(self.record.itemsize, -1)

    def _records(self, blocks: list[np.ndarray]) -> np.ndarray:
        rows = np.empty(
            (sum(block.shape[1] for block in blocks), self.record.itemsize), np.uint8
        )
        return (
            np.concatenate([block.T for block in blocks], out=rows)
            .view(self.record)
            .ravel()
        )


def compute_bucket_bits(spark: SparkSession, n_records: float) -> int:
    """Return enough hash bits for buckets to fit in memory and cover all shuffle partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return math.ceil(
        math.log2(max(n_records / MAX_RECORDS_IN_MEMORY, 4 * n_partitions))
    )


def coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into chunks of about `MAX_RECORDS_IN_MEMORY` records."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= MAX_RECORDS_IN_MEMORY:
            merged = np.concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield merged
    if n_buffered:
        yield np.concatenate(buffer)


def find_hot_keys(
    texts: DataFrame,
    key_value_fn: Callable[[np.ndarray, pa.Array], np.ndarray],
    hot_count: int,
) -> np.ndarray:
    """Return the sorted 64-bit keys that have more than about `hot_count` distinct values.

    `key_value_fn` returns a row of keys and a row of values for a slice of ids and texts. Counts
    are estimated from a sample in which a key at the threshold is expected to appear 16 times. The
    estimates only affect where records are processed, never the results.
    """
    fraction = min(1.0, 16 / hot_count)

    def extract_pairs(batches: Batches) -> Batches:
        for ids, column in iter_text_slices(batches):
            yield pa.record_batch(
                list(key_value_fn(ids, column).view(np.int64)), ["key", "value"]
            )

    sampled_pairs = (
        texts.sample(fraction, seed=0)
        .mapInArrow(extract_pairs, "key long, value long")
        .distinct()
    )
    hot_keys = (
        sampled_pairs.groupBy("key")
        .count()
        .filter(col("count") >= hot_count * fraction)
    )
    top_keys = hot_keys.orderBy(desc("count"), "key").limit(MAX_HOT_KEYS)
    return np.sort(top_keys.toArrow()["key"].to_numpy().view(np.uint64))
