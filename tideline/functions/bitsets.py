"""Exact distinct counts using bitmaps. Dense integers, such as offsets, pack up to 64 values per shuffled row.

Group by :func:`get_bitmap_bucket`, aggregate with :func:`count_distinct_in_bucket`, and sum the counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, call_function, lit, shiftright


def get_bitmap_bucket(col: Column) -> Column:
    """Return the bitmap bucket number for ``col``. Each bucket covers 64 consecutive integers."""
    return shiftright(col, 6)


def count_distinct_in_bucket(col: Column) -> Column:
    """Return an aggregate counting the distinct values of ``col`` in one bucket, or null if all values are null."""
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), col.bitwiseAND(63).cast("int")
    )
    return bit_count(bit_or(bitmask))
