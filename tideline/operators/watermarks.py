"""Reconstruct the watermark that a streaming consumer would have seen for a historical log.

A consumer updates its watermark periodically. A *tick* is the ``arrival_time`` interval between two
updates. A tick's *high-water mark* is the maximum ``event_time`` of all earlier ticks, and the
watermark is the high-water mark minus the allowed delay. Both start as null and never decrease.

Rows are aggregated to one per tick before any sorting. That table is materialized, so the join back
to the rows is a broadcast join if its measured size is small and a skew-aware shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    least,
    lit,
    sort_array,
    struct,
    unix_millis,
)

from tideline.functions.times import Duration, floor_time, subtract_duration
from tideline.operators.scans import remaining_min, running_max
from tideline.operators.slicing import slice_series
from tideline.sources.scratch import materialize

TICK_INTERVAL = "200 milliseconds"


def with_tick(rows: DataFrame, tick: Duration = TICK_INTERVAL) -> DataFrame:
    """Add ``tick_start``, the start of the tick in which the row arrived."""
    return rows.withColumn("tick_start", floor_time("arrival_time", tick))


def is_late(
    watermark: Column | str = "wm", time: Column | str = "event_time"
) -> Column:
    """Return whether ``time`` is at or before the watermark. False, not null, if either is null."""
    return coalesce(unix_millis(time) <= unix_millis(watermark), lit(False))


def high_marks(
    rows: DataFrame,
    tick: Duration = TICK_INTERVAL,
    keys: Sequence[str] = (),
    inclusive: bool = False,
    **times: Column,
) -> DataFrame:
    """Return one row per tick, with the maximum of each of ``times`` over all earlier ticks.

    ``times`` defaults to ``high_mark=event_time``. With ``inclusive``, the current tick is included,
    giving the value at the end of the tick. High-water marks are tracked separately per ``keys``.
    """
    times = times or {"high_mark": col("event_time")}
    max_exprs = [F.max(time).alias(name) for name, time in times.items()]
    ticks = with_tick(rows, tick).groupBy(*keys, "tick_start").agg(*max_exprs)
    return slice_series(ticks, "tick_start", keys).scan(
        **{name: running_max(name, inclusive) for name in times}
    )


def with_high_water_marks(
    rows: DataFrame,
    tick: Duration = TICK_INTERVAL,
    keys: Sequence[str] = (),
    **times: Column,
) -> DataFrame:
    """Add ``tick_start`` and that tick's :func:`high_marks` to each row. ``keys`` must not be null."""
    high_water_marks = materialize(high_marks(rows, tick, keys, **times), "high-marks")
    return with_tick(rows, tick).join(high_water_marks, [*keys, "tick_start"])


def with_watermark(
    rows: DataFrame, delay: Duration, tick: Duration = TICK_INTERVAL
) -> DataFrame:
    """Add ``wm``, the watermark in effect when the row arrived. Late rows are not dropped."""
    return with_high_water_marks(rows, tick).select(
        *rows.columns, subtract_duration("high_mark", delay).alias("wm")
    )


def compute_watermark_by_tick(
    rows: DataFrame, delay: Duration, tick: Duration = TICK_INTERVAL
) -> DataFrame:
    """Return one row per tick with its ``row_count``, ``max_event_time`` and the watermark in effect (``wm``)."""
    ticks = (
        with_tick(rows, tick)
        .groupBy("tick_start")
        .agg(count("*").alias("row_count"), F.max("event_time").alias("max_event_time"))
    )
    watermark = running_max(subtract_duration("max_event_time", delay), inclusive=False)
    return slice_series(materialize(ticks, "ticks"), "tick_start").scan(wm=watermark)


def with_first_tick_reaching(
    targets: DataFrame, events: DataFrame, tick: Duration = TICK_INTERVAL
) -> DataFrame:
    """Add ``reached_in``: the first tick in ``events`` with an event time at or after the row's ``target``, if any.

    Only each tick's maximum event time matters. These maxima are bucketed by second, with at most one
    per millisecond, and each bucket also stores the first tick to advance past that second. Each row
    then only needs a lookup on its target's second, so the rows themselves are never sorted.
    """
    tick_maxima = (
        with_tick(events, tick)
        .groupBy("tick_start")
        .agg(F.max("event_time").alias("peak"))
    )
    first_ticks = (
        tick_maxima.groupBy("peak")
        .agg(F.min("tick_start").alias("tick_start"))
        .dropna()
    )
    bucketed_ticks = first_ticks.select(
        floor_time("peak", "1 second").alias("_second"),
        struct("tick_start", "peak").alias("step"),
    )
    bucketed_targets = targets.withColumn("_second", floor_time("target", "1 second"))
    buckets = (
        bucketed_ticks.unionByName(
            bucketed_targets.select("_second").distinct(), allowMissingColumns=True
        )
        .groupBy("_second")
        .agg(sort_array(collect_list("step")).alias("_steps"))
    )
    first_after_bucket = remaining_min(get("_steps", 0)["tick_start"], inclusive=False)
    lookup = materialize(
        slice_series(buckets, "_second").scan(_beyond=first_after_bucket), "peaks"
    )

    first_in_bucket = get(
        F.filter("_steps", lambda step: step["peak"] >= col("target")), 0
    )["tick_start"]
    reached_in = least(first_in_bucket, "_beyond").alias("reached_in")
    return bucketed_targets.join(lookup, "_second", "left").select(
        *targets.columns, reached_in
    )
