"""Shared corpus helpers for reading documents, computing text metrics and materializing steps."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
)
from pyspark.sql.types import StructType

from usagemill.llm.arrays import SLICE_BYTES, iter_byte_slices
from usagemill.storage.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small batches keep Python worker and Arrow buffer memory low relative to the JVM heap.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each `doc_id`, and all rows with a null id.

    The ids are checked first, so texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_text_row = max_by(struct("*"), struct(col("text").cast("string"))).alias("row")
    docs_without_id = docs.filter(col("doc_id").isNull())
    return (
        docs_with_id.groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
        .union(docs_without_id)
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for documents with an id. Null texts become empty strings."""
    return docs.filter(col("doc_id").isNotNull()).select(
        doc_id(), text_or_empty().alias("text")
    )


def iter_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield size-bounded slices of ids and texts from batches of `select_texts_with_id` output."""
    for batch in batches:
        for row_slice in iter_byte_slices(batch["text"]):
            yield batch["doc_id"][row_slice].to_numpy(), batch["text"][row_slice]


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[Iterator[pa.Array]], Iterator[pa.StructArray]],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl`, computed from each text by `metrics_fn`, without a shuffle.

    `metrics_fn` runs once per task. It receives the texts in slices of about `max_bytes` and
    yields one struct per text. Only the `text` column leaves the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)

    @arrow_udf(schema)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from metrics_fn(
            texts[row_slice]
            for texts in batches
            for row_slice in iter_byte_slices(texts, max_bytes)
        )

    # Wrap the UDF in a generator so a later filter on its output cannot make Spark run it twice.
    metric_cols = inline(array(compute_metrics(col("text").cast("string"))))
    return docs.drop(*schema.names).select("*", metric_cols)


def hint_shuffle_hash(doc_results: DataFrame) -> DataFrame:
    """Hint a shuffled hash join for per-document results, which avoids sorting the texts.

    These results grow with the corpus and compress so well that Spark underestimates their size.
    """
    return doc_results.hint("shuffle_hash")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a step's result in the shared directory and let Spark free its shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _STEP_SPARK_CONF}
    try:
        for key, value in _STEP_SPARK_CONF.items():
            conf.set(key, value)
        return materialize(df, label)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)
