"""Timestamp arithmetic with millisecond precision.

All calculations use epoch time, so results are independent of the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    explode,
    floor,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
)

Duration = str | timedelta

_UNIT_MILLIS = {
    "millisecond": 1,
    "second": 1_000,
    "minute": 60_000,
    "hour": 3_600_000,
    "day": 86_400_000,
}
_DURATION = re.compile(rf"\s*(\d+)\s*({'|'.join(_UNIT_MILLIS)})s?\s*", re.IGNORECASE)


def to_millis(duration: Duration) -> int:
    """Convert a duration such as ``"5 seconds"`` or ``timedelta(minutes=1)`` to milliseconds. Zero is allowed."""
    if isinstance(duration, timedelta):
        millis, remainder = divmod(duration, timedelta(milliseconds=1))
        if millis < 0 or remainder:
            raise ValueError(
                f"a duration must be a whole, non-negative number of milliseconds: {duration}"
            )
        return millis
    match = _DURATION.fullmatch(duration)
    if not match:
        raise ValueError(f"expected a duration such as '5 seconds', got {duration!r}")
    return int(match[1]) * _UNIT_MILLIS[match[2].lower()]


def to_positive_millis(duration: Duration) -> int:
    """Like :func:`to_millis`, but reject zero. Use for window sizes and steps."""
    millis = to_millis(duration)
    if millis == 0:
        raise ValueError(f"expected a positive duration, got {duration!r}")
    return millis


def interval_text(duration: Duration) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_millis(duration)} milliseconds"


def explode_durations(durations: Iterable[Duration]) -> Column:
    """Repeat the row once for each distinct duration, which this column gives in milliseconds."""
    return explode(lit(sorted(set(map(to_millis, durations)))).cast("array<long>"))


def floor_time(timestamp: Column | str, window_size: Duration) -> Column:
    """Round ``timestamp`` down to the start of its half-open, epoch-aligned window."""
    millis = unix_millis(timestamp)
    return timestamp_millis(millis - pmod(millis, lit(to_positive_millis(window_size))))


def period_number(timestamp: Column | str, period: Duration) -> Column:
    """Return the number of periods from the epoch to ``timestamp``, rounded down."""
    return floor(unix_millis(timestamp) / to_positive_millis(period))


def add_millis(timestamp: Column | str, millis: Column | int) -> Column:
    """``time`` moved by a constant or per-row number of milliseconds."""
    return timestamp_millis(unix_millis(timestamp) + millis)


def add_duration(timestamp: Column | str, duration: Duration) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return add_millis(timestamp, to_millis(duration))


def subtract_duration(timestamp: Column | str, duration: Duration) -> Column:
    """Subtract ``duration`` from ``timestamp``."""
    return add_millis(timestamp, -to_millis(duration))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """``later - earlier`` in milliseconds; negative if they are the other way round."""
    return unix_millis(end) - unix_millis(start)


def millis_to_seconds(millis: Column | str) -> Column:
    """A number of milliseconds as whole seconds."""
    return call_function("div", millis, lit(1000))


def timestamp_literal(epoch_millis: int | None) -> Column:
    """Create a timestamp literal from epoch milliseconds. ``None`` gives a null timestamp."""
    return timestamp_millis(lit(epoch_millis).cast("long"))


def max_epoch_millis(*epoch_millis: int | None) -> int | None:
    """Return the latest non-null timestamp, or ``None`` if there is none."""
    return max((millis for millis in epoch_millis if millis is not None), default=None)
