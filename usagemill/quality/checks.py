"""Generic data quality checks that apply to any table."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from usagemill.functions.columns import all_not_null, concat_key

KEY_SEPARATOR = "-"


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as `label_col`."""
    labeled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def count_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `n_rows` and `null_count` for each `column_name`, computed in a single scan."""
    counts = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(col(name).isNull()).alias("null_count"),
        )
        for name in columns
    )
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count (`n_rows`) and distinct row count (`n_versions`).

    Rows with a null in any key column are ignored.
    """
    return (
        df.filter(all_not_null(*key_cols))
        .groupBy(*df.columns)
        .agg(count("*").alias("n_copies"))
        .groupBy(*key_cols)
        .agg(F.sum("n_copies").alias("n_rows"), count("*").alias("n_versions"))
        .filter(col("n_rows") > 1)
    )


def find_unexpected_values(
    df: DataFrame, accepted_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows and members per `column_name` and `value` not in the column's accepted values."""
    unexpected_exprs = {
        name: when(~col(name).isin(*values), col(name))
        for name, values in accepted_values.items()
    }
    return (
        df.withColumns(unexpected_exprs)
        .unpivot("member_id", list(accepted_values), "column_name", "value")
        .filter(all_not_null("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"), count_distinct("member_id").alias("n_members"))
    )


def run_table_checks(
    df: DataFrame, not_null_cols: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Run not-null and uniqueness checks, returning `failures` and `passed` for each check.

    Uniqueness is checked on the hyphen-concatenated key, which downstream tools use to identify
    a row. Distinct keys that concatenate to the same string therefore also fail.
    """
    null_failures = count_nulls(df, not_null_cols).select(
        "column_name", col("null_count").alias("failures")
    )
    row_keys = df.select(concat_key(KEY_SEPARATOR, *key_cols).alias("row_key"))
    unique_failures = find_duplicate_keys(row_keys, ["row_key"]).agg(
        lit(KEY_SEPARATOR.join(key_cols)).alias("column_name"),
        count("*").alias("failures"),
    )
    results = union_with_labels(
        "check_name", {"not_null": null_failures, "unique": unique_failures}
    )
    return results.withColumn("passed", col("failures") == 0)


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values that differ only in case, surrounding whitespace or Unicode normalization.

    Returns one row per variant `value`, with its `n_rows` and the most frequent spelling as
    `usual_value`.
    """
    trimmed = regexp_replace("value", r"(?U)\A\s+|\s+\z", "")
    spelling_window = Window.partitionBy(collate(trimmed, "UNICODE_CI"))
    canonical_value = first("value").over(
        spelling_window.orderBy(desc("n_rows"), "value")
    )
    return (
        df.filter(all_not_null(column))
        .groupBy(col(column).alias("value"))
        .agg(count("*").alias("n_rows"))
        .withColumn("usual_value", canonical_value)
        .filter(col("value") != col("usual_value"))
    )
