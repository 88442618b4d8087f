import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, floor

from usagemill.llm import arrays
from usagemill.llm.components import find_connected_components
from usagemill.llm.groups import with_exclusive_prefix_sum
from usagemill.llm.packing import BLOCK_COLUMNS, HashPartitioner


def test_slices_are_balanced_by_bytes():
    texts = pa.array(["a" * 60, "é" * 20, None, "a" * 500, "a" * 90, ""])
    assert [
        (s.start, s.stop) for s in arrays.iter_byte_slices(texts, 100, least=1)
    ] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]


def test_hashes_depend_only_on_byte_content():
    values = [
        "",
        "\0",
        "\0\0",
        "abcdefgh12345678",
        "12345678abcdefgh",
        "abcdefgh1",
        "x" * 99,
    ]
    buffer = arrays.TextBuffer.of(pa.array(values * 2))

    hashes = buffer.hashes(buffer.offsets[:-1], buffer.offsets[1:]).tolist()

    assert hashes[:7] == hashes[7:] and len(set(hashes)) == 7


def test_partitioner_colocates_keys_across_multiple_shuffles(spark):
    record_dtype = np.dtype([("key", "u8"), ("value", "i2")])
    partitioner = HashPartitioner(
        record_dtype, lambda records: arrays.mix(records["key"]), 5, bits_per_shuffle=2
    )

    def pack_records(batches):
        id_batches = (batch["id"].to_numpy() for batch in batches)
        return partitioner.pack(
            np.array([(i % 300, i // 300) for i in ids], record_dtype)
            for ids in id_batches
        )

    def sum_by_key(partitions):
        for records in partitions:
            keys, key_indices = np.unique(
                records["key"].astype(np.int64), return_inverse=True
            )
            yield pa.record_batch(
                {"key": keys, "total": np.bincount(key_indices, records["value"])}
            )

    blocks = spark.range(3_000, numPartitions=3).mapInArrow(pack_records, BLOCK_COLUMNS)
    totals = partitioner.process(blocks, sum_by_key, "key long, total double").collect()

    assert sorted(totals) == [(key, 45) for key in range(300)]


def test_prefix_sum_accumulates_across_chunks(spark):
    df = spark.range(100).withColumn("parity", col("id") % 2)
    chunk = floor(col("id") / 7)

    totals = with_exclusive_prefix_sum(
        df, "total", col("id"), ["parity"], chunk, ["id"]
    ).collect()

    assert {row.id: row.total for row in totals} == {
        i: sum(range(i % 2, i, 2)) for i in range(100)
    }


def test_finds_connected_components_of_chain_and_star_graphs(spark, rng):
    chain = rng.sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (7, 7),
        (50, 50),
    ]

    roots = find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()

    expected = [(node, 0) for node in range(1, 20)] + [
        (n, 100) for n in (*range(101, 400), 900)
    ]
    assert sorted(roots) == expected
