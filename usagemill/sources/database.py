"""Partitioned, parallel reads from a relational database over JDBC."""

import os
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    percentile,
    transform,
    unix_date,
)

from usagemill.sources.schemas import RawTable

DATABASE_URL_ENV_VAR = "USAGEMILL_DATABASE_URL"
DEFAULT_URL = "jdbc:postgresql://localhost:5432/usagemill"
RAW_SCHEMA = "raw"
DEFAULT_NUM_CONNECTIONS = 8

# Without a fetch size, some JDBC drivers load the entire result set at once.
_JDBC_PROPERTIES = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


def resolve_url(url: str | None = None) -> str:
    """Return the given JDBC URL, falling back to the environment variable, then the default."""
    return url or os.environ.get(DATABASE_URL_ENV_VAR) or DEFAULT_URL


def read_query(
    spark: SparkSession,
    url: str | None,
    query: str,
    split_on: str | None = None,
    num_connections: int = DEFAULT_NUM_CONNECTIONS,
) -> DataFrame:
    """Push a query down to the database and return its result.

    `split_on` names a date or timestamp column of the result. Its range is split into up to
    `num_connections` partitions of roughly equal row count, which are read in parallel.
    """
    url = resolve_url(url)
    subquery = f"({query}) source_rows"
    predicates = (
        _build_partition_predicates(spark, url, subquery, split_on, num_connections)
        if split_on
        else None
    )
    return spark.read.jdbc(
        url, subquery, predicates=predicates, properties=_JDBC_PROPERTIES
    )


def read_database_table(
    spark: SparkSession,
    url: str | None,
    table: RawTable,
    num_connections: int = DEFAULT_NUM_CONNECTIONS,
) -> DataFrame:
    """Read a table from the database's `raw` schema and cast it to its declared types."""
    query = f"SELECT * FROM {RAW_SCHEMA}.{table.name}"
    columns = table.conform(read_query(spark, url, query)).columns
    query = f"SELECT {', '.join(columns)} FROM {RAW_SCHEMA}.{table.name}"
    return table.conform(read_query(spark, url, query, table.own_date, num_connections))


def _build_partition_predicates(
    spark: SparkSession,
    url: str,
    subquery: str,
    partition_col: str,
    num_partitions: int,
) -> list[str] | None:
    """Return disjoint predicates that cover every row, or None if there is nothing to split.

    Boundaries are percentiles weighted by daily row counts computed in the database. With equal
    strides between min and max, a single outlier date would skew nearly all rows into one partition.
    """
    if num_partitions < 2:
        return None
    date_expr = f"CAST({partition_col} AS DATE)"
    count_query = f"SELECT {date_expr} AS own_day, COUNT(*) AS n_rows FROM {subquery} GROUP BY {date_expr}"
    daily_counts_df = read_query(spark, url, count_query).toDF("own_day", "n_rows")
    quantiles = [i / num_partitions for i in range(1, num_partitions)]
    percentile_days = percentile(
        unix_date("own_day"), quantiles, col("n_rows").cast("long")
    )
    percentile_dates = transform(
        percentile_days, lambda epoch_day: date_from_unix_date(epoch_day.cast("int"))
    )
    split_dates = sorted(set(daily_counts_df.agg(percentile_dates).first()[0] or []))
    if not split_dates:
        return None
    # Cast the literals rather than the column so the database can use an index on it.
    ((_, dtype),) = read_query(
        spark, url, f"SELECT {partition_col} FROM {subquery}"
    ).dtypes
    literal_template = (
        "CAST('{}' AS DATE)" if dtype == "date" else "CAST('{} 00:00:00' AS TIMESTAMP)"
    )
    bounds = [
        literal_template.format(split_date.isoformat()) for split_date in split_dates
    ]
    return [
        f"{partition_col} < {bounds[0]} OR {partition_col} IS NULL",
        *(
            f"{partition_col} >= {lower} AND {partition_col} < {upper}"
            for lower, upper in pairwise(bounds)
        ),
        f"{partition_col} >= {bounds[-1]}",
    ]
