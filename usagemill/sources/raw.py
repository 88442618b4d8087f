"""Resolve and read raw tables from a source location.

A source is one of:

- a folder containing `<table>.parquet` for each table,
- `catalog:<schema>`, for tables in Spark's catalog,
- `warehouse:<location>`, for published tables such as the staging tables,
- a `jdbc:` URL, for tables in the `raw` schema of a relational database.
"""

import os
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemill.sources.database import read_database_table
from usagemill.sources.landing import landing_reader
from usagemill.sources.schemas import RawTable
from usagemill.storage.warehouse import Warehouse

SOURCE_ENV_VAR = "USAGEMILL_SOURCE"
DEFAULT_SOURCE = "catalog:raw"


class LoadDateRange(NamedTuple):
    """A table's earliest and latest `loaded_at` dates. Both are None if the table is empty."""

    first: date | None
    last: date | None


def resolve_source(source: str | None = None) -> str:
    """Return the given source, falling back to the environment variable, then the default."""
    return source or os.environ.get(SOURCE_ENV_VAR) or DEFAULT_SOURCE


def parquet_path(source: str | None, table: RawTable) -> str:
    """Return the path of a table's Parquet data in a source folder."""
    folder = resolve_source(source)
    if folder.startswith(("jdbc:", "catalog:", "warehouse:")):
        raise ValueError(
            f"This job reads {table.name} from files, so its source must be a folder"
        )
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_raw(spark: SparkSession, source: str | None, table: RawTable) -> DataFrame:
    """Read a raw table, cast to its declared types. Raises if a required column is missing."""
    source = resolve_source(source)
    if source.startswith("jdbc:"):
        return read_database_table(spark, source, table)
    if source.startswith("catalog:"):
        return table.conform(
            spark.table(f"{source.removeprefix('catalog:')}.{table.name}")
        )
    if source.startswith("warehouse:"):
        return table.conform(
            Warehouse(spark, source.removeprefix("warehouse:")).read(table.name)
        )
    return table.conform(spark.read.parquet(parquet_path(source, table)))


def read_raw_stream(
    spark: SparkSession, folder: str, table: RawTable, max_files: int | None = None
) -> DataFrame:
    """Stream a raw table's Parquet files as they land in `folder`, oldest first."""
    return landing_reader(spark, max_files).schema(table.ddl).parquet(folder)


def get_load_date_range(df: DataFrame) -> LoadDateRange:
    """Return the first and last load dates of a raw table."""
    bounds_df = df.agg(F.min("loaded_at").cast("date"), F.max("loaded_at").cast("date"))
    return LoadDateRange(*bounds_df.first())


def get_last_load_date(df: DataFrame) -> date | None:
    """Return the latest load date. Jobs use it as the as-of date so reruns are deterministic."""
    return get_load_date_range(df).last
