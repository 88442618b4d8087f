"""Join rows to their group aggregates, salting hot keys to avoid data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

ROWS_PER_SALT = 100_000

# Caps the broadcast size. Any key outside the top 10,000 accounts for under 0.01% of the rows and
# is joined without salting.
MAX_HOT_KEYS = 10_000


def with_group_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    *aggregates: Column,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add per-key `aggregates` to each row. Rows with null keys are dropped.

    A window function would sort a hot key in a single task, and adaptive query execution does not
    split a skewed join whose other side is an aggregation. Hot keys are therefore salted by input
    partition ID, which is stable across task retries, and their aggregates are replicated per salt.
    """
    n_salts = ceil(count("*") / rows_per_salt).cast("int").alias("_n_salts")
    agg_df = df.groupBy(*key_cols).agg(*aggregates, n_salts)
    hot_keys = (
        agg_df.filter(col("_n_salts") > 1)
        .orderBy(desc("_n_salts"), *agg_df.columns[:-1])
        .limit(MAX_HOT_KEYS)
        .select(*key_cols, "_n_salts")
    )
    salted_df = df.join(broadcast(hot_keys), list(key_cols), "left").withColumn(
        "_salt", spark_partition_id() % coalesce("_n_salts", lit(1))
    )
    salted_agg_df = agg_df.withColumn(
        "_salt", explode(sequence(lit(0), col("_n_salts") - 1))
    )
    return salted_df.join(salted_agg_df, [*key_cols, "_salt"]).drop("_salt", "_n_salts")
