"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345",
    "Ünï çödé 東京 😀 İ ́a\x00b\x0b\x1fc",
    "same line\nsame line\n\n\nsame line\r\nsame line",
    "a" * 3_000,
    "ab " * 700,
]


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate `n_words` random words. Repeated phrases are extremely unlikely."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def create_dirty_documents(
    spark: SparkSession, text: str, *conflicting_columns: str
) -> DataFrame:
    """Create documents with duplicate IDs, nulls and conflicting column names.

    IDs 1 (twice), 2 and null all contain `text`; ID 3 has a null text, language and source.
    """
    rows = [(i, text, "en", "web") for i in (1, 1, 2, None)] + [(3, None, None, None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    return docs.coalesce(1).withColumns(
        {name: lit("mine") for name in ("odd.name", *conflicting_columns)}
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by `doc_id`, nulls first."""
    return sorted(
        df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )
