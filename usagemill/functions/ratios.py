"""Ratios of counts and formatting helpers for reports.

Rounding uses integer arithmetic on the two counts rather than their floating-point ratio, so
exact ties are always detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    greatest,
    length,
    lit,
    lpad,
    rpad,
    try_divide,
    when,
)

from usagemill.functions.columns import ColumnOrName, as_column, integer_divide


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part / whole`, or null if `whole` is 0."""
    return try_divide(part, whole)


def rounded_ratio(part: ColumnOrName, whole: ColumnOrName, places: int = 3) -> Column:
    """Return `part / whole` rounded half up to `places` decimals, or null if `whole` is 0."""
    quotient, half_cmp = _scaled_divide(part, whole, 10**places)
    return (quotient + (half_cmp >= 0).cast("long")) / float(10**places)


def percent_label(part: ColumnOrName, whole: ColumnOrName, places: int = 0) -> Column:
    """Format `part / whole` like '41.3%', rounding half to even. Return null if `whole` is 0."""
    quotient, half_cmp = _scaled_divide(part, whole, 100 * 10**places)
    rounds_up = (half_cmp > 0) | ((half_cmp == 0) & (quotient % 2 == 1))
    percent = (quotient + rounds_up.cast("long")) / float(10**places)
    return concat(format_number(percent, places), lit("%"))


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, such as '12,345'."""
    return format_number(count, 0)


def align_left(text: ColumnOrName, width: int) -> Column:
    """Right-pad the text with spaces to `width` code points, without truncating longer text."""
    return rpad(text, greatest(length(text), lit(width)), " ")


def align_right(text: ColumnOrName, width: int) -> Column:
    """Left-pad the text with spaces to `width` code points, without truncating longer text."""
    return lpad(text, greatest(length(text), lit(width)), " ")


def _scaled_divide(
    part: ColumnOrName, whole: ColumnOrName, scale: int
) -> tuple[Column, Column]:
    """Return the integer quotient of `part * scale / whole` and a comparison value for rounding.

    The comparison value is positive if the fractional part is above 0.5, zero if it is exactly
    0.5 and negative if it is below.
    """
    divisor = when(as_column(whole) != 0, as_column(whole).cast("long"))
    scaled = as_column(part).cast("long") * scale
    return integer_divide(scaled, divisor), (scaled % divisor) * 2 - divisor
