"""Split a stored table, which may have grown since the last run, into incremental loads by arrival time."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, unix_millis, when

from tideline.functions.times import (
    Duration,
    timestamp_literal,
    period_number,
    to_millis,
)

LOAD_COLUMN = "load"


class OutOfOrderRowsError(ValueError):
    """Raised when new rows have a ``seq`` and an ``arrival_time`` at or before a job's read position."""


class ReadPosition(NamedTuple):
    """How far a table has been read: the highest ``seq`` and arrival (epoch milliseconds), and the number of rows."""

    seq: int | None = None
    arrival: int | None = None
    rows: int = 0

    def is_ahead(self) -> Column:
        """Return a predicate that matches unread rows."""
        if self.seq is None:
            return lit(True)
        return (col("seq") > self.seq) | (
            col("arrival_time") > timestamp_literal(self.arrival)
        )

    def load_number(self, period: Duration) -> Column:
        """Return the :func:`period_number` of an unread row's load. Late rows are assigned to the last period read."""
        current_period = (
            None if self.arrival is None else self.arrival // to_millis(period)
        )
        return greatest(period_number("arrival_time", period), lit(current_period))

    def after(self, max_seq: int, max_arrival: int, row_count: int) -> ReadPosition:
        """Return the position after reading ``row_count`` more rows with the given maximum values."""
        if self.seq is None:
            return ReadPosition(max_seq, max_arrival, row_count)
        return ReadPosition(
            max(max_seq, self.seq),
            max(max_arrival, self.arrival),
            self.rows + row_count,
        )


def find_pending_loads(
    df: DataFrame, position: ReadPosition, period: Duration
) -> dict[int, ReadPosition]:
    """Map the number of each load after ``position`` to its end position, in load order.

    The first load may be the remainder of a period that an earlier run started. Rows inserted behind the position
    are indistinguishable from rows already read, so they raise :class:`OutOfOrderRowsError` to avoid silent data loss.
    """
    aggregates = F.max("seq"), unix_millis(F.max("arrival_time")), count("*")
    stats_df = df.groupBy(when(position.is_ahead(), position.load_number(period))).agg(
        *aggregates
    )
    load_stats = {load_number: stats for load_number, *stats in stats_df.collect()}
    if (out_of_order_count := load_stats.pop(None, [0])[-1] - position.rows) > 0:
        raise OutOfOrderRowsError(
            f"{out_of_order_count} new rows lie at or before seq {position.seq}; start over in a new folder"
        )
    return {
        load_number: (position := position.after(*load_stats[load_number]))
        for load_number in sorted(load_stats)
    }
