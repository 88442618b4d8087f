"""Near-duplicate detection with weighted MinHash and locality-sensitive hashing (LSH).

Documents are represented as TF-IDF vectors of word shingles. Improved consistent weighted sampling
(Ioffe, 2010) draws samples on which two vectors agree with a probability equal to their weighted
Jaccard similarity. Documents that agree on a whole band of samples share an LSH bucket, and these
candidate pairs are then verified by computing their exact similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from usagemill.llm import arrays
from usagemill.llm.arrays import TextBuffer
from usagemill.llm.components import find_connected_components
from usagemill.llm.documents import (
    doc_id,
    select_texts_with_id,
    hint_shuffle_hash,
    deduplicate_by_id,
    stored,
)
from usagemill.llm.groups import with_group_aggregates
from usagemill.llm.packing import Batches
from usagemill.llm.shingles import VECTOR_COLUMNS, build_tf_idf_vectors

_SHINGLE_BATCH_SIZE = 128

# Target total vector weight per side of a tile, and a per-row overhead so short vectors count too.
_TILE_WEIGHT = 400_000
_ROW_WEIGHT = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate for a pair exactly at the threshold is 1 in 14,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def floor(self) -> float:
        """The threshold minus a small tolerance for floating-point rounding error."""
        return self.threshold * (1 - 1e-9)


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    hot_count: int = 2_000,
) -> DataFrame:
    """Return each document's `doc_id`, its cluster (`class_id`) and whether it is `kept`.

    A cluster is a connected component of similar pairs. Its id is its smallest `doc_id`, and only
    that document is kept. Texts are split on whitespace and lowercased. A text shorter than one
    shingle is treated as a single shingle, so null and blank texts form one cluster.

    Rows with the same id count as one document. Rows with a null id are never compared; they are
    kept and have no cluster. Task memory scales with the longest text. Other columns are ignored,
    and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    duplicates = _find_duplicates(select_texts_with_id(docs), config, hot_count)
    return (
        docs.select(doc_id())
        .join(duplicates, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            col("class_id").isNull().alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    hot_count: int = 2_000,
) -> DataFrame:
    """Return the rows of `docs` that `cluster_near_duplicates` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicates = _find_duplicates(select_texts_with_id(docs), config, hot_count)
    return docs.join(
        hint_shuffle_hash(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a signature of `n_samples` hashes, each of a sampled shingle and quantized weight."""
    # Each 64-bit shingle hash yields four uniform values, and each sample needs five.
    salts = arrays.mix(np.arange(1, 5 * n_samples // 4 + 2, dtype=np.uint64))
    sample_indices = np.arange(n_samples)
    min_cost = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(start, start + _SHINGLE_BATCH_SIZE)
        draws = arrays.mix(shingles[batch_slice, None] + salts).view(np.uint16)[
            :, : 5 * n_samples
        ]
        uniform = (draws.astype(np.float32) + 0.5) * np.float32(2**-16)
        u1, u2, u3, u4, beta = np.split(uniform, 5, axis=1)
        step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(
            np.log(weights[batch_slice, None]).astype(np.float32) / step + beta
        )
        cost = np.log(scale) - step * (level - beta + 1)
        best = cost.argmin(axis=0)
        best_levels = level[best, sample_indices].astype(np.int64).view(np.uint64)
        sample_hashes = arrays.mix(
            shingles[batch_slice][best] + best_levels * arrays.HASH_BASE
        )
        signature = np.where(
            cost[best, sample_indices] < min_cost, sample_hashes, signature
        )
        min_cost = np.minimum(min_cost, cost[best, sample_indices])
    return signature


def _find_duplicates(
    texts: DataFrame, config: SimilarityConfig, hot_count: int
) -> DataFrame:
    """Return `doc_id` and `class_id` for every document except the first of each cluster."""
    vectors = build_tf_idf_vectors(texts, config.shingle_words, config.floor, hot_count)
    # Deduplicate identical vectors so each is hashed and compared once. A vector with `private`
    # weight has shingles that no other document has, so it is always unique.
    unique_doc_id = when(col("private") > 0, col("doc_id"))
    dedup_key = struct(sha2(concat("shingles", "weights"), 256), unique_doc_id)
    vectors = stored(vectors.withColumn("identity", dedup_key), "vectors")
    doc_to_node = with_group_aggregates(
        vectors.select("identity", "doc_id"),
        ["identity"],
        F.min("doc_id").alias("node"),
    )
    doc_to_node = stored(doc_to_node.select("doc_id", "node"), "twins")
    distinct_vectors = vectors.drop("identity").join(
        doc_to_node.filter("doc_id = node"), "doc_id", "left_semi"
    )
    roots = _cluster_bucket_members(
        stored(_with_lsh_buckets(distinct_vectors, config), "samples"), config
    )
    clusters = doc_to_node.join(roots, "node", "left").select(
        "doc_id", coalesce("root", "node").alias("class_id")
    )
    return clusters.filter("doc_id != class_id")


def _with_lsh_buckets(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_shape = (config.bands, config.samples_per_band)
    sample_indices = np.arange(np.prod(band_shape), dtype=np.uint64)

    def compute_band_hashes(vector: dict) -> np.ndarray:
        shingles, weights = _unpack_vector(vector)
        if vector["private"]:
            # One synthetic shingle represents all shingles that are unique to this document.
            synthetic_shingle = arrays.mix(
                np.array([vector["doc_id"]]).view(np.uint64) ^ arrays.HASH_BASE
            )
            shingles = np.append(shingles, synthetic_shingle)
            weights = np.append(weights, vector["private"])
        signature = weighted_minhash(shingles, weights, len(sample_indices))
        return (
            arrays.mix(signature + sample_indices)
            .reshape(band_shape)
            .sum(axis=1)
            .view(np.int64)
        )

    def append_buckets(batches: Batches) -> Batches:
        for batch in batches:
            bucket_keys = pa.array(
                map(compute_band_hashes, _iter_rows(batch)), pa.list_(pa.int64())
            )
            yield batch.append_column("buckets", bucket_keys)

    return vectors.mapInArrow(append_buckets, f"{VECTOR_COLUMNS}, buckets array<long>")


def _cluster_bucket_members(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find connected components of similar documents without enumerating all pairs in a bucket.

    Each document is first compared with the hub of each of its buckets, the member with the least
    `private` weight, which connects a duplicate group of any size. A second pass searches bucket
    members that are still in different clusters, so no edge that could merge two clusters is lost.
    """
    members = vectors.select(
        explode("buckets").alias("bucket"), "doc_id", "shared", "private"
    )
    hub = min_by("doc_id", struct("private", "doc_id")).alias("hub")
    hub_pairs = stored(
        with_group_aggregates(members, ["bucket"], hub).filter("doc_id != hub"),
        "spokes",
    )
    roots = find_connected_components(
        _verify_candidate_pairs(hub_pairs.select("doc_id", "hub"), vectors, config)
    )
    unresolved = stored(
        _build_neighbourhoods(hub_pairs, roots, config).join(vectors, "doc_id"), "open"
    )
    cross_edges = stored(_find_cross_cluster_edges(unresolved, config), "links")
    return (
        roots
        if cross_edges.isEmpty()
        else find_connected_components(roots.union(cross_edges))
    )


def _build_neighbourhoods(
    hub_pairs: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-cluster buckets, keyed by each bucket's `largest` cluster.

    With this key, a duplicate group appears once instead of once per band. A member is pruned if
    `private` weight alone rules out a match with any other member of the bucket.
    """
    members = hub_pairs.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "bucket",
        "doc_id",
        "shared",
        "private",
        coalesce("root", "doc_id").alias("root"),
    )
    cluster_stats = members.groupBy("bucket", "root").agg(
        count("*").alias("size"), F.min("private").alias("private")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        count("*").alias("n_classes"),
        max_by("root", struct("size", "root")).alias("largest"),
        F.min("private").alias("least_private"),
    )
    return (
        members.join(stored(bucket_stats.filter("n_classes > 1"), "buckets"), "bucket")
        .filter(
            col("shared") >= config.floor * expr("shared + private + least_private")
        )
        .select("largest", "doc_id", "root")
        .distinct()
    )


def _find_cross_cluster_edges(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs of clusters that have similar members within a neighbourhood.

    Only members outside the largest cluster are used to probe an inverted index of all members.
    Both sides are split into tiles of bounded size, and a probe emits one edge per matched cluster.
    """

    def search_tile(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        edges = (
            set(_find_matching_clusters(probes, candidates, config.floor))
            if len(candidates)
            else ()
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a_id", "b_id"]
        )

    def count_tiles(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("shared") + _ROW_WEIGHT)) / _TILE_WEIGHT)

    def group_by_tile(df: DataFrame, hash_axis: str, replica_axis: str) -> GroupedData:
        columns = ["largest", "root", "shingles", "weights", "shared", "private"]
        tile_index = pmod(xxhash64("doc_id"), f"n_{hash_axis}s")
        replica_index = explode(sequence(lit(0), col(f"n_{replica_axis}s") - 1))
        replicated = df.select(*columns, tile_index, replica_index).toDF(
            *columns, hash_axis, replica_axis
        )
        return replicated.groupBy("largest", "row", "column")

    is_probe = col("root") != col("largest")
    tile_counts = count_tiles(is_probe).alias("n_rows"), count_tiles(lit(True)).alias(
        "n_columns"
    )
    members = with_group_aggregates(members, ["largest"], *tile_counts).filter(
        "n_rows > 0"
    )
    probes = group_by_tile(members.filter(is_probe), "row", "column")
    tiles = probes.cogroup(group_by_tile(members, "column", "row"))
    return tiles.applyInArrow(search_tile, "a_id long, b_id long")


def _find_matching_clusters(
    probes: pa.Table, candidates: pa.Table, threshold: float
) -> Iterator[tuple[int, int]]:
    shingle_buffer = TextBuffer.of(candidates["shingles"].combine_chunks())
    candidate_rows, _ = arrays.expand_counts(np.diff(shingle_buffer.offsets) // 8)
    order = np.argsort(shingle_buffer.data.view(np.uint64))
    shingles = shingle_buffer.data.view(np.uint64)[order]
    candidate_rows = candidate_rows[order]
    weights = TextBuffer.of(candidates["weights"].combine_chunks()).data.view(float)[
        order
    ]
    total_weights = candidates["shared"].to_numpy() + candidates["private"].to_numpy()
    roots = candidates["root"].to_numpy()
    for probe in _iter_rows(probes):
        probe_shingles, probe_weights = _unpack_vector(probe)
        posting_starts = np.searchsorted(shingles, probe_shingles)
        probe_indices, offsets = arrays.expand_counts(
            np.searchsorted(shingles, probe_shingles, "right") - posting_starts
        )
        match_indices = posting_starts[probe_indices] + offsets
        overlaps = np.minimum(probe_weights[probe_indices], weights[match_indices])
        intersection = np.bincount(
            candidate_rows[match_indices], overlaps, len(candidates)
        )
        union = total_weights + probe["shared"] + probe["private"] - intersection
        yield from (
            (probe["root"], root)
            for root in np.unique(roots[intersection >= threshold * union])
        )


def _verify_candidate_pairs(
    pairs: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the id pairs whose weighted Jaccard similarity meets the threshold."""

    def filter_similar_pairs(batches: Batches) -> Batches:
        for batch in batches:
            scores = np.array(
                [_weighted_jaccard(row["a"], row["b"]) for row in _iter_rows(batch)]
            )
            yield batch.select(["a_id", "b_id"]).filter(scores >= config.floor)

    vectors_by_id = vectors.select(
        "doc_id", struct("shingles", "weights", "shared", "private")
    )
    return (
        pairs.toDF("a_id", "b_id")
        .distinct()
        .join(vectors_by_id.toDF("a_id", "a"), "a_id")
        .join(vectors_by_id.toDF("b_id", "b"), "b_id")
        .mapInArrow(filter_similar_pairs, "a_id long, b_id long")
    )


def _weighted_jaccard(a: dict, b: dict) -> float:
    (a_shingles, a_weights), (b_shingles, b_weights) = _unpack_vector(
        a
    ), _unpack_vector(b)
    b_indices = arrays.find_sorted_indices(b_shingles, a_shingles)
    intersection = np.minimum(a_weights, b_weights[b_indices])[b_indices >= 0].sum()
    return intersection / (
        a["shared"] + a["private"] + b["shared"] + b["private"] - intersection
    )


def _unpack_vector(vector: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(vector["shingles"], np.uint64), np.frombuffer(
        vector["weights"]
    )


def _iter_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    for start in range(0, len(batch), 64):
        yield from batch.slice(start, 64).to_pylist()
