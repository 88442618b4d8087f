"""Densify sparse count series by filling gaps with zeros."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from usagemill.functions.columns import is_true


def fill_gaps(
    counts: DataFrame,
    group_cols: Sequence[str],
    index_col: str,
    start: Column,
    end: Column,
    step: int = 1,
) -> DataFrame:
    """Reindex every series to `start`, `start + step`, ... up to and including `end`.

    `counts` has one row per `group_cols` and `index_col`, a date or integer aligned to that grid.
    All other columns are counts and are set to 0 in added rows. Out-of-range rows are dropped, but
    their series still appears in the output. Each row is exploded to fill the gap that follows it,
    so no calendar join is needed and `counts` is computed only once.
    """
    current_index = col(index_col)
    series_window = Window.partitionBy(*group_cols).orderBy(index_col)
    measure_cols = [
        name for name in counts.columns if name not in (*group_cols, index_col)
    ]
    is_first_row = row_number().over(series_window) == 1
    spans = counts.withColumns(
        {
            "_from": when(is_first_row, start).otherwise(
                greatest(current_index, start)
            ),
            "_to": least(lead(index_col).over(series_window) - step, end),
        }
    ).filter((start <= end) & (col("_from") <= col("_to")))

    max_offset = (col("_to") - col("_from")).cast("int")
    filled_index = col("_from") + col("_offset")
    is_original_row = is_true(filled_index == current_index)
    return spans.withColumn(
        "_offset", explode(sequence(lit(0), max_offset, lit(step)))
    ).select(
        *group_cols,
        filled_index.alias(index_col),
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )
