"""Deterministic pseudorandom values.

Values are derived from a hash of the row key. Unlike ``rand()``, they are stable across task
retries, stream restarts and changes in input partitioning.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, conv, lit, md5, substring

from tideline.functions.times import add_millis


def _salted_hash(row_key: Column, salt: str) -> Column:
    return md5(concat(lit(salt), row_key.cast("string")))


def random_integer(row_key: Column, bound: int, salt: str = "") -> Column:
    """Return a uniformly distributed integer in ``[0, bound)``. Different salts give independent values."""
    if bound < 1:
        raise ValueError(f"bound must be at least 1, got {bound}")
    return (
        conv(substring(_salted_hash(row_key, salt), 1, 8), 16, 10).cast("long") % bound
    )


def random_uuid(row_key: Column, salt: str = "") -> Column:
    """Return the 128-bit salted hash of ``row_key``, formatted as a UUID."""
    digest = _salted_hash(row_key, salt)
    groups = [
        substring(digest, start + 1, end - start)
        for start, end in pairwise((0, 8, 12, 16, 20, 32))
    ]
    return concat_ws("-", *groups)


def jitter(timestamp: Column | str, row_key: Column, max_seconds: int) -> Column:
    """Add 0 to ``max_seconds`` whole seconds to ``timestamp`` to simulate out-of-order events."""
    return add_millis(timestamp, random_integer(row_key, max_seconds + 1) * 1000)
