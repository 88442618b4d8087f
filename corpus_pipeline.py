"""From raw documents to training shards: identify, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, and empty input produces empty output.

Run it with `spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from usagemill.llm.decontamination import drop_contaminated
from usagemill.llm.documents import read_table, stored
from usagemill.llm.language import drop_unidentified, train_language_model
from usagemill.llm.mixing import sample_documents
from usagemill.llm.near_duplicates import drop_near_duplicates
from usagemill.llm.sharding import assign_shards, write_shards
from usagemill.session import create_session


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on `lang`, then drop null, letterless or ambiguous texts."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (the lowest ID), plus all rows with a null ID."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document IDs."""
    return sample_documents(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite `size`, `shard` and `slot`. Duplicates share a shard but not a slot."""
    return assign_shards(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(create_session("corpus-pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
