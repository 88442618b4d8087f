"""Compute co-occurrence totals using matrix multiplication.

Exploding each basket into pairs produces a row count quadratic in the basket size. Instead, each
task converts a batch of baskets into binary indicator matrices and multiplies them, emitting one
row per distinct item pair in the batch, regardless of how many baskets contain the pair.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Batches whose matrices would exceed this size are split in half recursively until they fit.
MAX_MATRIX_CELLS = 2_000_000


def compute_pair_sums(
    baskets: DataFrame,
    weights: Mapping[str, Column],
    left_col: str,
    right_col: str | None = None,
    max_cells: int = MAX_MATRIX_CELLS,
) -> DataFrame:
    """Sum integer `weights` over the rows containing each (`left_item`, `right_item`) pair.

    `left_col` and `right_col` name string array columns, in which null is treated as a regular
    item. If `right_col` is omitted, both items come from `left_col`. Returns one row per pair
    with a non-zero sum.
    """
    weight_names = list(weights)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sum_pairs_in_batch(batch, weight_names, max_cells)

    item_cols = {"left": left_col, "right": right_col}
    input_df = baskets.select(
        *(col(column).alias(side) for side, column in item_cols.items() if column),
        *(weight.cast("double").alias(name) for name, weight in weights.items()),
    )
    schema = "left_item string, right_item string, " + ", ".join(
        f"{name} long" for name in weight_names
    )
    return (
        input_df.mapInArrow(process_batches, schema)
        .groupBy("left_item", "right_item")
        .agg(*(F.sum(name).alias(name) for name in weight_names))
    )


def membership(
    baskets: pa.ListArray, items: pa.Array, values: np.ndarray | int = 1
) -> np.ndarray:
    """Build a basket-by-item matrix with `values` (default 1) where a basket contains the item."""
    row_indices = pc.list_parent_indices(baskets).to_numpy()
    # Entries missing from `items` map to an extra last column, which is dropped on return.
    col_indices = pc.index_in(baskets.flatten(), items).fill_null(-1).to_numpy()
    matrix = np.zeros((len(baskets), len(items) + 1))
    matrix[row_indices, col_indices] = values
    return matrix[:, :-1]


def _sum_pairs_in_batch(
    batch: pa.RecordBatch, weight_names: list[str], max_cells: int
) -> Iterator[pa.RecordBatch]:
    basket_arrays = batch.columns[: -len(weight_names)]
    items = [pc.unique(baskets.flatten()) for baskets in basket_arrays]
    width = max(map(len, items))
    if batch.num_rows > 1 and width * max(width, batch.num_rows) > max_cells:
        midpoint = batch.num_rows // 2
        yield from _sum_pairs_in_batch(
            batch.slice(0, midpoint), weight_names, max_cells
        )
        yield from _sum_pairs_in_batch(batch.slice(midpoint), weight_names, max_cells)
        return

    indicators = list(map(membership, basket_arrays, items))
    sums = np.stack(
        [
            (indicators[0].T * batch[name].to_numpy()) @ indicators[-1]
            for name in weight_names
        ]
    )
    left_indices, right_indices = np.nonzero(sums.any(axis=0))
    totals = sums[:, left_indices, right_indices].astype(np.int64)
    yield pa.record_batch(
        [items[0].take(left_indices), items[-1].take(right_indices), *totals],
        names=["left_item", "right_item", *weight_names],
    )
