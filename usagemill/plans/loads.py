"""Split raw tables into batches by `loaded_at`, and label the rows changed by a merge."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, collect_set, struct, trunc, when

from usagemill.functions.dates import date_literal, start_of_day
from usagemill.storage.versioned import VersionedTable


def split_by_load_date(df: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows loaded before `cutoff_date` and rows loaded on or after it."""
    is_before_cutoff = col("loaded_at") < start_of_day(date_literal(cutoff_date))
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def split_by_load_quarter(df: DataFrame) -> list[DataFrame]:
    """Split `df` into one DataFrame per calendar quarter of `loaded_at`, oldest first."""
    loaded_at = col("loaded_at")
    quarters = collect_set(trunc(loaded_at.cast("date"), "quarter"))
    quarter_starts = map(date_literal, sorted(df.agg(quarters).first()[0]))
    return [
        df.filter(
            (loaded_at >= start_of_day(start))
            & (loaded_at < start_of_day(add_months(start, 3)))
        )
        for start in quarter_starts
    ]


def with_changes_since(
    table: VersionedTable, version: int, count_cols: Sequence[str]
) -> DataFrame:
    """Read the table with a `change` column: `inserted`, `updated` or `unchanged` since `version`."""
    join_key = struct(*table.key).alias("_key")
    values = struct(*count_cols)
    previous = table.read(as_of=version).select(join_key, values.alias("_earlier"))
    change_type = (
        when(col("_earlier").isNull(), "inserted")
        .when(col("_earlier") == values, "unchanged")
        .otherwise("updated")
    )
    joined = table.read().select("*", join_key).join(previous, "_key", "left")
    return joined.select(*table.columns, change_type.alias("change"))
