"""Sets of dates encoded as 64-bit bitmasks.

Dates are bucketed into 64-day blocks, and the dates within a block are stored as one long.
`bit_or` builds the mask in a plain hash aggregation, so any amount of activity, including
duplicates, is reduced to one fixed-width row per member and block before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    unix_date,
    when,
)

from usagemill.functions.columns import ColumnOrName, as_column, is_true

_BLOCK_BITS = 6
BLOCK_DAYS = 1 << _BLOCK_BITS


def single_bit(position: Column) -> Column:
    """Return a mask with only the bit at `position` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("long"), position)


def day_block(day: ColumnOrName) -> Column:
    """Return the index of the 64-day block containing a date."""
    return shiftright(unix_date(day), _BLOCK_BITS)


def week_block(monday: ColumnOrName) -> Column:
    """Return the index of the 64-week block containing a Monday.

    Because 7 and 64 are coprime, `day_bit` maps each Monday in the block to a distinct bit.
    """
    return floor(unix_date(monday) / (7 * BLOCK_DAYS)).cast("int")


def day_bit(day: ColumnOrName) -> Column:
    """Return the single-bit mask for a date within its block."""
    return single_bit(unix_date(day).bitwiseAND(BLOCK_DAYS - 1))


def blocks_between(start: Column, end: Column) -> Column:
    """Return the indices of the blocks covering the dates from `start` to `end` inclusive."""
    return sequence(day_block(start), day_block(end))


def any_day_between(
    block: ColumnOrName, mask: ColumnOrName, start: Column, end: Column
) -> Column:
    """Check whether a block's mask contains a date from `start` to `end` inclusive. Never null."""
    max_bit = BLOCK_DAYS - 1
    block_start = as_column(block) * BLOCK_DAYS
    low = greatest(unix_date(start) - block_start, lit(0))
    high = least(unix_date(end) - block_start, lit(max_bit))
    bits_up_to_high = call_function("shiftleft", as_column(mask), max_bit - high)
    bits_in_range = call_function(
        "shiftrightunsigned", bits_up_to_high, max_bit - high + low
    )
    return is_true((start <= end) & (low <= high) & (bits_in_range != 0))


def extract_day_mask(
    block: ColumnOrName, mask: ColumnOrName, start: Column, n_days: int
) -> Column:
    """Shift a block's mask so that bit 0 is `start`, and keep the low `n_days` (under 64) bits."""
    offset = as_column(block) * BLOCK_DAYS - unix_date(start)
    aligned = (
        when(F.abs(offset) >= BLOCK_DAYS, 0)
        .when(offset >= 0, call_function("shiftleft", as_column(mask), offset))
        .otherwise(call_function("shiftrightunsigned", as_column(mask), -offset))
    )
    return aligned.bitwiseAND((1 << n_days) - 1)
