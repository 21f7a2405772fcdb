"""Bitmap-based exact distinct counts of small integers, such as positions in a journey.

Add ``word_index`` to the grouping key, aggregate with ``count_distinct_in_word``, then sum the
counts. Unlike ``count_distinct``, this shuffles one row per 64 consecutive values, and duplicates
add no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftright,
    when,
)

from stopclock.functions.columns import ColumnOrName, coalesce_to_zero

_WORD_BITS = 64


def word_index(value: ColumnOrName) -> Column:
    """Return the index of the 64-bit word holding the value's bit. Null gets its own word."""
    return shiftright(value, 6)


def count_distinct_in_word(value: ColumnOrName, where: Column) -> Column:
    """Count distinct values, including null, within one word for rows matching ``where``."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(coalesce_to_zero(value), _WORD_BITS)
    )
    return bit_count(bit_or(when(where, bit_mask).otherwise(0)))
