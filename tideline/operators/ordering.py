"""Global ordering of stored rows and selection of the earliest arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tideline.operators.scans import position
from tideline.operators.slicing import slice_events

EVENT_ORDER = ("event_time", "seq")

# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


class UnsupportedStreamSortError(ValueError):
    """Raised when a stream's sort order gives no point at which a row can safely be emitted."""


def with_sort_position(
    rows: DataFrame, order: Sequence[str] = EVENT_ORDER, first_position: int = 1
) -> DataFrame:
    """Add ``sort_position``, a global row number sorted by ``order``, using a single shuffle.

    ``order`` must be unique; nulls sort first. Each task sorts and numbers one slice, so writing the
    result produces a globally sorted table when its files are read in name order.
    """
    if rows.isStreaming:
        raise UnsupportedStreamSortError(
            f"cannot sort a stream by {', '.join(order)}: a full sort needs bounded input. "
            "Streams can be sorted by event time only, with tideline.streaming.ordered.sort_stream"
        )
    sliced = slice_events(rows, order)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    indexed_df = (
        sliced.spread().sortWithinPartitions(*order).withColumn("_place", row_index)
    )
    offset_df = sliced.join_carries(
        indexed_df, sliced.carries({"_earlier": position()})
    )
    sort_position = first_position + zeroifnull("_earlier") + col("_place")
    return offset_df.select(*rows.columns, sort_position.alias("sort_position"))


def get_first_arrivals(
    rows: DataFrame, count: int, arrival_col: str = "seq"
) -> DataFrame:
    """Return the first ``count`` stored rows in arrival order.

    A plain top-k would read every row in full and send ``count`` rows from each partition to a single task.
    Instead, a first pass over only ``arrival_col`` finds an upper bound that covers at least ``count`` rows.
    Filtering on that bound skips most row groups and leaves at most ``count`` non-empty partitions.
    """
    partition_stats = rows.groupBy(spark_partition_id()).agg(
        F.min(arrival_col).alias("low"),
        F.max(arrival_col).alias("high"),
        F.count("*").alias("size"),
    )
    earliest = partition_stats.orderBy("low").take(count)
    upper_bounds = [stats.high for stats in earliest if stats.size >= count] + [
        stats.low for stats in earliest[count - 1 :]
    ]
    candidates = (
        rows.filter(col(arrival_col) <= min(upper_bounds)) if upper_bounds else rows
    )
    return candidates.orderBy(arrival_col).limit(count)
