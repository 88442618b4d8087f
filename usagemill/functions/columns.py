"""General-purpose column helpers shared by the other expression modules."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    lit,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where no column is null. Unlike `dropna`, this is pushed down to the scan."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def coalesce_zero(count: ColumnOrName) -> Column:
    """Return the count, replacing null with 0."""
    return coalesce(count, lit(0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact for all 64-bit values."""
    return call_function("div", as_column(dividend), lit(divisor))


def concat_key(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate the parts as strings with `separator`, or return null if any part is null."""
    first, *rest = (as_column(part).cast("string") for part in parts)
    return concat(first, *(concat(lit(separator), part) for part in rest))


def evaluate_once(value: Column) -> Column:
    """Force `value` to be evaluated once per row, however often it is referenced downstream.

    Spark inlines an expression into every filter that references it. Wrapping the value in a
    single-element generator prevents that, which matters for expensive string parsing.
    """
    return explode(array(value))
