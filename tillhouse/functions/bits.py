"""Encode integer sets as bitmasks, so that up to 64 consecutive values are shuffled as one row."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, shiftright


def mask_index(value: Column) -> Column:
    """Return the index of the bitmask that holds `value`. Nulls get a separate mask with a null index."""
    return shiftright(value, 6)


def mask_bit(value: Column) -> Column:
    """Return the bit that represents `value` within its bitmask; null maps to the lowest bit."""
    return call_function(
        "shiftleft",
        lit(1).cast("long"),
        coalesce(value.bitwiseAND(63), lit(0)).cast("int"),
    )
