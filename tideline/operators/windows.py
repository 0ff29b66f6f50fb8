"""Tumbling, hopping and cumulative event-time windows for batch and streaming DataFrames.

Windows are half-open and aligned to the epoch. Rows with a null timestamp belong to no window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    unix_millis,
    window,
)

from tideline.functions.times import (
    Duration,
    add_millis,
    floor_time,
    interval_text,
    subtract_duration,
    add_duration,
    to_positive_millis,
)

WINDOW_BOUNDS = ("window_start", "window_end")

_SPAN, _STRETCH = "_span", "_stretch"
_WINDOWS_PER_BUCKET = 16

# Spark's watermark starts at the Unix epoch, so even the initial backlog would lose pre-1970 rows, such as those from
# a producer whose clock was reset. The watermark is therefore defined on this column: event time plus 2,000 years.
STREAM_CLOCK = "_stream_clock"
STREAM_CLOCK_LEAD = timedelta(days=730_485)


@dataclass(frozen=True)
class Windows:
    """An event-time window definition. Create one with :func:`tumble`, :func:`hop` or :func:`cumulate`."""

    size: Duration
    step: Duration
    cumulative: bool = False

    def __post_init__(self):
        size_ms = to_positive_millis(self.size)
        step_ms = to_positive_millis(self.step)
        if step_ms > size_ms:
            raise ValueError(
                f"the step ({self.step}) must not be longer than the size ({self.size})"
            )
        if self.cumulative and size_ms % step_ms:
            raise ValueError(
                f"the size ({self.size}) must be a multiple of the step ({self.step})"
            )

    @property
    def pane(self) -> timedelta:
        """Pane duration: the longest interval never split by a window boundary (the GCD of size and step)."""
        return timedelta(
            milliseconds=math.gcd(
                to_positive_millis(self.size), to_positive_millis(self.step)
            )
        )


def tumble(size: Duration) -> Windows:
    """Define contiguous, non-overlapping windows. Each row belongs to exactly one."""
    return Windows(size, size)


def hop(size: Duration, slide: Duration) -> Windows:
    """Define overlapping windows that start every ``slide``."""
    return Windows(size, slide)


def cumulate(size: Duration, step: Duration) -> Windows:
    """Define windows that share a start and grow by ``step`` up to ``size``. A row belongs to those ending after it."""
    return Windows(size, step, cumulative=True)


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate: computed per pane (``partial``), merged per window (``merge``), then finalized (``finish``)."""

    partial: Column
    merge: Callable[[str], Column] = F.sum
    finish: Callable[[str], Column] = col


def window_time(window_end: Column | str = "window_end") -> Column:
    """Return the last millisecond of a window, which downstream operators use as the event time of its result."""
    return add_millis(window_end, -1)


def _with_bounds(rows: DataFrame, windows: Windows, time: str) -> DataFrame:
    """Return one row per input row and window. ``_SPAN`` is Spark's window struct, used to close streaming windows."""
    is_watermarked = time == "event_time" and STREAM_CLOCK in rows.columns
    time_column, shift = (
        (STREAM_CLOCK, STREAM_CLOCK_LEAD) if is_watermarked else (time, timedelta(0))
    )
    offset = shift % timedelta(milliseconds=to_positive_millis(windows.step))
    windowed = rows.select(
        "*",
        window(
            time_column, *map(interval_text, (windows.size, windows.step, offset))
        ).alias(_SPAN),
    )
    return _add_bound_columns(
        windowed,
        windows,
        time,
        subtract_duration(f"{_SPAN}.start", shift),
        subtract_duration(f"{_SPAN}.end", shift),
    )


def _add_bound_columns(
    windowed: DataFrame, windows: Windows, time: str, start: Column, end: Column
) -> DataFrame:
    """Add the ``WINDOW_BOUNDS`` columns, given the ``start`` and ``end`` of each row's hopping window."""
    if windows.cumulative:
        # A cumulative window is a hopping window truncated at the start of the period containing the row.
        start = floor_time(time, windows.size)
        windowed = windowed.filter(end <= add_duration(start, windows.size))
    return windowed.withColumns({"window_start": start, "window_end": end})


def assign_windows(
    rows: DataFrame, windows: Windows, time: str = "event_time"
) -> DataFrame:
    """Return one row per input row and window, with ``window_start``, ``window_end`` and ``window_time``."""
    return (
        _with_bounds(rows, windows, time)
        .drop(_SPAN, STREAM_CLOCK)
        .withColumn("window_time", window_time())
    )


def aggregate_windows(
    rows: DataFrame,
    windows: Windows,
    keys: Sequence[str] = (),
    time: str = "event_time",
    **aggregates: Column,
) -> DataFrame:
    """Compute arbitrary Spark aggregates per key and non-empty window.

    On a watermarked stream the result is append-only: each window is emitted once, when the
    watermark reaches its end, and its state is then evicted.
    """
    return _aggregate(_with_bounds(rows, windows, time), keys, aggregates).drop(_SPAN)


def cascade_windows(
    rows: DataFrame, windows: Windows, keys: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Like :func:`aggregate_windows`, but emit :func:`window_time` as the event time so aggregations can be chained.

    A watermarked stream stays watermarked, so seconds can be rolled up into minutes within one job.
    """
    aggregated = _aggregate(_with_bounds(rows, windows, "event_time"), keys, aggregates)
    clock_columns = (
        [F.window_time(_SPAN).alias(STREAM_CLOCK)]
        if STREAM_CLOCK in rows.columns
        else []
    )
    return aggregated.select(
        *keys, window_time().alias("event_time"), *aggregates, *clock_columns
    )


def _aggregate(
    windowed: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    streaming_keys = [_SPAN] if windowed.isStreaming else []
    return windowed.groupBy(*streaming_keys, *keys, *WINDOW_BOUNDS).agg(
        *[column.alias(name) for name, column in aggregates.items()]
    )


def aggregate_open_windows(
    rows: DataFrame,
    size: Duration,
    keys: Sequence[str] = (),
    time: str = "event_time",
    **aggregates: Column,
) -> DataFrame:
    """Compute arbitrary Spark aggregates per key and ``window_start`` over tumbling windows that never close.

    On a stream this is an updating result: late rows always update their window, at the cost of
    keeping one state entry per window indefinitely.
    """
    grouped = rows.filter(col(time).isNotNull()).groupBy(
        *keys, floor_time(time, size).alias("window_start")
    )
    return grouped.agg(*[column.alias(name) for name, column in aggregates.items()])


def aggregate_panes(
    rows: DataFrame,
    windows: Windows,
    keys: Sequence[str] = (),
    time: str = "event_time",
    **measures: Measure,
) -> DataFrame:
    """Compute mergeable aggregates per key and overlapping window of a batch DataFrame.

    Each row is aggregated once, into its pane. Only the pane aggregates are replicated to the windows, and
    only after the last shuffle, so neither the work on raw rows nor the shuffle size grows with the overlap.
    """
    partial_exprs = {name: measure.partial for name, measure in measures.items()}
    panes = aggregate_open_windows(
        rows, windows.pane, keys, time, **partial_exprs
    ).withColumnRenamed("window_start", time)
    merge_exprs = {name: measure.merge(name) for name, measure in measures.items()}
    final_exprs = {name: measure.finish(name) for name, measure in measures.items()}
    aggregated = _aggregate(
        _explode_panes(panes, windows, keys, time), [*keys, _STRETCH], merge_exprs
    )
    return aggregated.drop(_STRETCH).withColumns(final_exprs)


def _explode_panes(
    panes: DataFrame, windows: Windows, keys: Sequence[str], time: str
) -> DataFrame:
    """Return one row per pane and window, partitioned by key and bucket of consecutive windows (``_STRETCH``).

    A bucket spans many windows, so few panes fall into two buckets. Spark's ``window`` would lose this partitioning.
    """
    size_ms = to_positive_millis(windows.size)
    step_ms = to_positive_millis(windows.step)
    bucket_ms = step_ms * math.ceil(size_ms / step_ms) * _WINDOWS_PER_BUCKET
    first_start = (
        unix_millis(floor_time(subtract_duration(time, windows.size), windows.step))
        + step_ms
    )
    last_start = unix_millis(floor_time(time, windows.step))
    buckets = sequence(
        first_start - pmod(first_start, lit(bucket_ms)), last_start, lit(bucket_ms)
    )
    bucketed = panes.withColumn(_STRETCH, explode(buckets)).repartition(*keys, _STRETCH)
    starts = sequence(
        greatest(first_start, _STRETCH),
        least(last_start, col(_STRETCH) + bucket_ms - 1),
        lit(step_ms),
    )
    windowed = bucketed.withColumn("_hop_start", explode(starts))
    start = timestamp_millis("_hop_start")
    return _add_bound_columns(
        windowed, windows, time, start, add_duration(start, windows.size)
    )


def top_n_per_window(
    totals: DataFrame, n: int, order_by: Sequence[Column], rank_column: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows per window by ``order_by``. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*WINDOW_BOUNDS).orderBy(*order_by)
    )
    return (
        totals.withColumn(rank_column, row_number)
        .filter(col(rank_column) <= n)
        .withColumn(rank_column, col(rank_column).cast("long"))
    )
