"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The mix is a
sequence of slots. Each slot is assigned to the source whose cumulative weight interval contains the
slot's van der Corput point, and a source's k-th slot receives its k-th block. As a result, any
contiguous range of the mix closely matches the target proportions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from usagemill.llm.documents import (
    WORD_PATTERN,
    doc_id,
    hint_shuffle_hash,
    stored,
    text_or_empty,
)
from usagemill.llm.groups import hash_chunk, index_chunk, with_exclusive_prefix_sum

_POINTS_PER_CELL = 256

# Duplicate rows are numbered in batches of this size, which are spread across tasks to avoid skew.
_COPIES_PER_LOT = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. Sizes are in words.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order, nulls last. The total target size is
    `budget` times the corpus size. Each source is capped at `max_epochs` epochs, and any excess is
    redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: float = 2
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not all(
            0 <= value < math.inf for value in (*weights, self.budget, self.max_epochs)
        ):
            raise ValueError(
                "Weights, budget and max_epochs must be finite and not negative"
            )
        if not any(weights):
            raise ValueError("Some weight must be above 0")
        if self.block_words < 1:
            raise ValueError("A block must hold at least one word")


@dataclass(frozen=True)
class MixPlan:
    """The schedule for a data mix.

    `documents` has one row per input row, keyed by `row_id`. `pieces` lists the document segments
    in each `slot`, positioned by `offset`. Each segment spans `n_words` words starting at
    `first_word`. Slot numbers are not contiguous.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with the number of words sampled as `taken`, including repeats."""
        sampled_words_df = self.pieces.groupBy("row_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_words_df, "row_id", "left").fillna(
            {"taken": 0}
        )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Build a schedule in which each `source` contributes its target size, rounded to whole words.

    A null source is treated as a regular source. Null or blank texts have size 0 and are never
    sampled. Every row counts as a document, even if its id is null or duplicated. The plan is
    deterministic for the given rows and config. No single task has to process an entire source, all
    duplicates of a row or all sources. Other columns are ignored, and empty input returns an empty
    mix.
    """
    # Materialize so the generated row ids stay stable under recomputation.
    sizes_df = stored(
        _compute_document_sizes(docs).withColumn(
            "row_id", monotonically_increasing_id()
        ),
        "sizes",
    )
    sources_df = stored(
        _compute_source_targets(sizes_df, config), "targets"
    ).withColumnRenamed("source", "name")
    documents_df = sizes_df.join(sources_df, col("source").eqNullSafe(col("name")))
    segments_df = _blocks(documents_df, config).join(
        _assign_slots(sources_df), ["source_no", "block"]
    )
    return MixPlan(
        documents_df.select(*sizes_df.columns, "source_size", "target"),
        segments_df.drop("source_no", "block"),
    )


def sample_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row of `docs` once for every time the mix samples it.

    The document truncated at a source's target is included if at least half of it is sampled.
    Sampled words are split evenly across duplicate rows.
    """
    usage_df = plan_mix(docs, config).usage().filter("size > 0")
    repeat_count = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")
    counts_df = stored(
        usage_df.groupBy("fingerprint").agg(repeat_count).filter("times > 0"), "mix"
    )
    return (
        docs.select(
            struct("*").alias("document"), _row_fingerprint(docs).alias("fingerprint")
        )
        .join(hint_shuffle_hash(counts_df), "fingerprint")
        .select(inline(array_repeat("document", "times")))
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the bit-reversed `index`: its base-2 van der Corput point scaled by `2 ** bits`."""
    return conv(reverse(lpad(F.bin(index), bits, "0")), 2, 10).cast("long")


def _row_fingerprint(docs: DataFrame) -> Column:
    # xxhash64 skips nulls, so add a null flag to keep (x, null) and (null, x) from colliding.
    content_hash = xxhash64(docs["source"].isNull(), docs["source"], docs["text"])
    return struct(doc_id(), content_hash.alias("content"))


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute each row's `size`. Duplicates get distinct `copy` indices to shuffle independently."""
    sizes_df = docs.select(
        doc_id(),
        col("source").cast("string"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        _row_fingerprint(docs).alias("fingerprint"),
    )
    batch_starts = sequence(lit(0), col("count") - 1, lit(_COPIES_PER_LOT))
    copy_indices = sequence("lot", least(col("lot") + _COPIES_PER_LOT, "count") - 1)
    return (
        sizes_df.groupBy(*sizes_df.columns)
        .count()
        .withColumn("lot", explode(batch_starts))
        .repartition("fingerprint", "lot")
        .select(*sizes_df.columns, explode(copy_indices).alias("copy"))
    )


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in config.weights.items()
        )
        return coalesce(*cases, lit(0.0))
    weights_array = lit([float(weight) for weight in config.weights])
    return get(weights_array, (col("source_no") % len(config.weights)).cast("int"))


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target` and its range of `n_blocks` points from `first_point`."""
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sort_cols = ["unnamed", "source"]
    partition_id = col("name_range")
    partitioned_df = totals_df.withColumn(
        "unnamed", col("source").isNull()
    ).repartitionByRange(*sort_cols)
    partitioned_df = stored(
        partitioned_df.withColumn("name_range", spark_partition_id()), "sources"
    )
    sources_df = with_exclusive_prefix_sum(
        partitioned_df, "source_no", lit(1), [], partition_id, sort_cols
    )
    sources_df = stored(
        sources_df.withColumn("weight", _source_weight(config)), "weights"
    )

    uncapped_target = col("weight") * _solve_words_per_weight(sources_df, config)
    targets_df = (
        sources_df.withColumn(
            "target", least(_max_source_words(config), uncapped_target)
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("n_blocks", ceil(col("quota") / config.block_words))
    )
    offsets_df = with_exclusive_prefix_sum(
        targets_df, "first_point", col("n_blocks"), [], partition_id, sort_cols
    )
    return offsets_df.drop("unnamed", "name_range")


def _max_source_words(config: MixConfig) -> Column:
    return col("source_size") * float(config.max_epochs)


def _solve_words_per_weight(sources_df: DataFrame, config: MixConfig) -> float:
    """Find the words per unit weight by water-filling, redistributing capped sources' excess.

    Each iteration collects at most two rows per distinct weight, regardless of the source count.
    """
    words_per_weight = 0.0
    while True:
        is_capped = (
            col("weight") * words_per_weight >= _max_source_words(config)
        ).alias("is_full")
        agg_exprs = count("*").alias("n_sources"), F.sum("source_size").alias("words")
        groups = sources_df.groupBy("weight", is_capped).agg(*agg_exprs).collect()
        capped_words = config.max_epochs * sum(
            group.words for group in groups if group.is_full
        )
        remaining_words = (
            config.budget * sum(group.words for group in groups) - capped_words
        )
        remaining_weight = math.fsum(
            group.weight * group.n_sources for group in groups if not group.is_full
        )
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight


def _assign_slots(sources_df: DataFrame) -> DataFrame:
    """Assign each `slot` a `source_no` and a `block`, its rank among that source's slots."""
    n_points = sources_df.agg(F.sum("n_blocks")).first()[0] or 0
    bits = max(n_points - 1, 1).bit_length()
    # A full period visits every point once, so each source gets exactly one slot per block.
    slots_df = sources_df.sparkSession.range(1 << bits).select(
        col("id").alias("slot"), van_der_corput(col("id"), bits).alias("point")
    )
    last_point = col("first_point") + col("n_blocks") - 1
    source_bins_df = sources_df.filter("n_blocks > 0").withColumn(
        "cell",
        explode(sequence(_cell_index(col("first_point")), _cell_index(last_point))),
    )
    assigned_df = (
        slots_df.withColumn("cell", _cell_index(col("point")))
        .join(source_bins_df, "cell")
        .filter(col("point").between(col("first_point"), last_point))
        .select("slot", "source_no")
    )
    chunk = index_chunk("slot", 1 << bits)
    return with_exclusive_prefix_sum(
        assigned_df, "block", lit(1), ["source_no"], chunk, ["slot"]
    )


def _cell_index(point: Column) -> Column:
    return floor(point / _POINTS_PER_CELL)


def _blocks(documents_df: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's documents into segments by `block`, reshuffling on every epoch."""
    n_epochs = ceil(col("quota") / col("source_size"))
    doc_epochs_df = (
        documents_df.filter("size > 0 AND quota > 0")
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .withColumn("draw", xxhash64(lit(config.seed), "epoch", "fingerprint", "copy"))
    )
    sort_cols = ["draw", "fingerprint", "copy"]
    doc_epochs_df = with_exclusive_prefix_sum(
        doc_epochs_df,
        "before",
        col("size"),
        ["source_no", "epoch"],
        hash_chunk("draw"),
        sort_cols,
    )
    doc_start = col("epoch") * col("source_size") + col("before")
    doc_end = least(doc_start + col("size"), "quota")
    block_size = config.block_words
    block_ids = sequence(
        floor(doc_start / block_size), floor((doc_end - 1) / block_size)
    )
    block_start = col("block") * block_size
    segment_start = greatest(doc_start, block_start)
    return (
        doc_epochs_df.filter(doc_start < col("quota"))
        .withColumn("block", explode(block_ids))
        .select(
            *("source_no", "block", "source", "row_id", "doc_id", "epoch"),
            (segment_start - block_start).alias("offset"),
            (segment_start - doc_start).alias("first_word"),
            (least(doc_end, block_start + block_size) - segment_start).alias("n_words"),
        )
    )
