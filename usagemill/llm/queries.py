"""Queries that run each corpus operator with production settings on a `documents` table.

Some large outputs are reported as SHA-256 digests, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from usagemill.llm.decontamination import find_contamination
from usagemill.llm.documents import read_table, text_or_empty
from usagemill.llm.language import identify_languages, train_language_model
from usagemill.llm.line_runs import remove_repeated_lines
from usagemill.llm.mixing import plan_mix
from usagemill.llm.near_duplicates import cluster_near_duplicates
from usagemill.llm.passages import remove_repeated_passages
from usagemill.llm.personal_data import find_personal_data, train_span_classifier
from usagemill.llm.repetition import with_repetition_metrics
from usagemill.llm.sharding import assign_shards
from usagemill.llm.token_counts import Vocabulary, count_tokens

TOKENIZER_FILE = "word_bpe_49k.json"


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document adds to the training mix and its source's target."""
    usage = plan_mix(read_table(spark, source)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination = find_contamination(
        _read_texts(spark, source), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repetition_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    metrics = with_repetition_metrics(_read_texts(spark, source)).drop("text")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return metrics.select(*leading_columns, *metrics.drop(*leading_columns).columns)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, source).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    return count_tokens(
        _read_texts(spark, source), Vocabulary.read(TOKENIZER_FILE)
    ).drop("text")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(_read_texts(spark, source))


def without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    return remove_repeated_lines(_read_texts(spark, source))


def without_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document after removing passages that occur earlier in the corpus."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_passages(_read_texts(spark, source)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        _array_length("removed").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return the personal data spans in each document. Counts include only `base` spans."""
    docs = _read_texts(spark, source)
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(entity_type: str) -> Column:
        return _array_length(
            F.filter(base_spans, lambda span: span["kind"] == entity_type)
        ).alias(f"n_{entity_type}")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(docs, train_span_classifier(docs)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    docs = _read_texts(spark, source).withColumn("text_crc32", crc32(text_or_empty()))
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source).select("doc_id", "text")


def _array_length(column: Column | str) -> Column:
    return size(column).cast("long")
