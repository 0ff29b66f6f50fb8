"""Measure the impact of a watermark delay on a stored log: late, dropped and buffered rows, and latency.

Ticks, high-water marks and lateness are defined in :mod:`tideline.operators.watermarks`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    first,
    greatest,
    inline,
    lit,
    struct,
    unix_millis,
    when,
)

from tideline.functions.times import (
    Duration,
    add_millis,
    explode_durations,
    floor_time,
    millis_between,
    subtract_duration,
    add_duration,
    to_positive_millis,
    to_millis,
)
from tideline.operators.filters import filter_not_null
from tideline.operators.ordering import get_first_arrivals
from tideline.operators.scans import running_sum, total
from tideline.operators.slicing import slice_series
from tideline.operators.watermarks import (
    TICK_INTERVAL,
    with_first_tick_reaching,
    high_marks,
    is_late,
    with_high_water_marks,
    with_tick,
    with_watermark,
)
from tideline.operators.windows import (
    WINDOW_BOUNDS,
    aggregate_windows,
    assign_windows,
    tumble,
)
from tideline.sources.scratch import materialize


def late_count_aggregates() -> list[Column]:
    """Return the ``total_events`` and ``late_events`` aggregates for rows with a ``wm`` column."""
    return [
        F.count("*").alias("total_events"),
        count_if(is_late()).alias("late_events"),
    ]


def count_late(watermarked_df: DataFrame) -> DataFrame:
    """Return one row with ``late_events``, or no rows if nothing is late, matching a streaming count."""
    return (
        watermarked_df.agg(*late_count_aggregates())
        .filter(col("late_events") > 0)
        .select("late_events")
    )


def count_late_among_first(
    df: DataFrame, count: int, delay: Duration, tick: Duration = TICK_INTERVAL
) -> DataFrame:
    """Apply :func:`count_late` to the first ``count`` arrivals, which the limit already puts in a single partition."""
    first_arrivals = with_tick(
        get_first_arrivals(df.select("seq", "event_time", "arrival_time"), count), tick
    )
    preceding_ticks = Window.orderBy(unix_millis("tick_start")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return count_late(
        first_arrivals.withColumn(
            "wm", subtract_duration(F.max("event_time").over(preceding_ticks), delay)
        )
    )


def split_late(watermarked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into on-time and late rows. Late rows get ``late_ms``, how far they are behind ``wm``."""
    late = is_late()
    return watermarked_df.filter(~late), watermarked_df.filter(late).withColumn(
        "late_ms", millis_between("event_time", "wm")
    )


def compute_running_late_totals(
    df: DataFrame, delay: Duration, tick: Duration = TICK_INTERVAL
) -> DataFrame:
    """Return the cumulative total and late row counts at the end of each tick."""
    tick_counts = (
        with_tick(with_watermark(df, delay, tick), tick)
        .groupBy("tick_start")
        .agg(*late_count_aggregates())
    )
    return slice_series(tick_counts, "tick_start").scan(
        total_events=running_sum("total_events"), late_events=running_sum("late_events")
    )


def count_dropped_per_window(
    df: DataFrame, size: Duration, delay: Duration, tick: Duration = TICK_INTERVAL
) -> DataFrame:
    """Count each tumbling window's total rows, late rows, and rows dropped because it had already closed."""
    counts = aggregate_windows(
        with_watermark(df, delay, tick),
        tumble(size),
        row_count=F.count("*"),
        late_count=count_if(is_late()),
        lost_count=count_if(is_late(time="window_end")),
    )
    return counts.withColumn("final_count", col("row_count") - col("lost_count"))


def compute_late_rates(
    df: DataFrame, delays: Sequence[Duration], ticks: Sequence[Duration]
) -> DataFrame:
    """Compute the percentage of late rows for every combination of ``delay_ms`` and ``tick_ms``.

    Coarse ticks model a consumer catching up on a backlog, which sees far fewer late rows than one
    reading in real time. All combinations share one join: the high-water mark of a coarse tick
    equals that of the first base tick it contains.
    """
    tick_sizes_ms = sorted({to_positive_millis(tick) for tick in ticks})
    base_tick = timedelta(milliseconds=math.gcd(*tick_sizes_ms))

    def high_water_mark_for(tick_ms: int) -> Column:
        tick_window = Window.partitionBy(
            floor_time("tick_start", timedelta(milliseconds=tick_ms))
        )
        return (
            first("high_mark")
            .over(tick_window.orderBy("tick_start"))
            .alias(f"mark_{tick_ms}")
        )

    high_water_marks = materialize(
        high_marks(df, base_tick).select(
            "tick_start", *map(high_water_mark_for, tick_sizes_ms)
        ),
        "wide-marks",
    )
    scenario_aggs = [
        struct(
            lit(to_millis(delay)).cast("long").alias("delay_ms"),
            lit(tick_ms).cast("long").alias("tick_ms"),
            F.count("*").alias("total_events"),
            count_if(is_late(subtract_duration(f"mark_{tick_ms}", delay))).alias(
                "late_events"
            ),
        )
        for delay in delays
        for tick_ms in tick_sizes_ms
    ]
    aggregated_df = (
        with_tick(df, base_tick)
        .join(high_water_marks, "tick_start")
        .agg(array(*scenario_aggs).alias("settings"))
    )
    scenario_counts = aggregated_df.select(inline("settings")).filter(
        col("total_events") > 0
    )
    return scenario_counts.withColumn(
        "late_percent", 100 * col("late_events") / col("total_events")
    )


def find_min_watermark_delays(
    df: DataFrame,
    targets_per_mille: Sequence[int],
    keys: Sequence[str] = (),
    tick: Duration = TICK_INTERVAL,
) -> DataFrame:
    """Find the minimum ``delay_ms`` that meets each target on-time rate, given in thousandths.

    The result is exact, computed from a histogram of the delay each row requires. Each distinct value
    of ``keys`` is treated as a separate log, and all logs are evaluated in the same two passes.
    """
    high_water_df = with_high_water_marks(filter_not_null(df, "event_time"), tick, keys)
    required_delay = greatest(millis_between("event_time", "high_mark") + 1, lit(0))
    histogram = high_water_df.groupBy(*keys, required_delay.alias("delay_ms")).count()
    cumulative_counts = slice_series(histogram, "delay_ms", keys).scan(
        on_time=running_sum("count"), event_count=total("count")
    )
    return (
        cumulative_counts.withColumn(
            "target_per_mille",
            explode(lit(list(targets_per_mille)).cast("array<long>")),
        )
        .filter("on_time * 1000 >= target_per_mille * event_count")
        .groupBy(*keys, "target_per_mille", "event_count")
        .agg(
            F.min("delay_ms").alias("delay_ms"),
            (col("event_count") - F.min("on_time")).alias("late_events"),
        )
    )


def compute_clock_skew_impact(
    df: DataFrame, delay: Duration, tolerance: Duration, tick: Duration = TICK_INTERVAL
) -> DataFrame:
    """Per arrival minute, count rows future-dated by more than ``tolerance`` and the valid rows they made late."""
    is_future_dated = col("event_time") > add_duration("arrival_time", tolerance)
    high_water_df = with_high_water_marks(
        filter_not_null(df, "event_time"),
        tick,
        high_mark=col("event_time"),
        sound_mark=when(~is_future_dated, col("event_time")),
    )
    late = is_late(subtract_duration("high_mark", delay))
    late_without_skew = is_late(subtract_duration("sound_mark", delay))
    return high_water_df.groupBy(
        floor_time("arrival_time", "1 minute").alias("arrival_minute")
    ).agg(
        F.count("*").alias("row_count"),
        count_if(is_future_dated).alias("fast_count"),
        count_if(late).alias("late_count"),
        count_if(~is_future_dated & late & ~late_without_skew).alias("victim_count"),
    )


def compute_close_latency(
    df: DataFrame, size: Duration, delay: Duration, tick: Duration = TICK_INTERVAL
) -> DataFrame:
    """Compute when the watermark closed each tumbling window and the latency since its end (null if still open)."""
    windows = materialize(
        assign_windows(df, tumble(size)).select(*WINDOW_BOUNDS).distinct(), "windows"
    )
    close_ticks = with_first_tick_reaching(
        windows.withColumn("target", add_duration("window_end", delay)), df, tick
    )
    closed_at = add_duration("reached_in", tick)
    return close_ticks.select(
        *WINDOW_BOUNDS,
        closed_at.alias("closed_at"),
        millis_between("window_end", closed_at).alias("latency_ms"),
    )


def count_buffered_rows(
    df: DataFrame, delays: Sequence[Duration], tick: Duration = TICK_INTERVAL
) -> DataFrame:
    """Count the rows an event-time sort has buffered (``waiting``) at the end of each tick, per ``delay_ms``.

    A row enters the buffer in its arrival tick and is emitted in the first tick whose watermark reaches it,
    so the buffer size is a running sum of +1 and -1 deltas. These are pre-aggregated before the shuffle.
    """
    events = filter_not_null(df, "event_time").select("event_time", "arrival_time")
    buffered_df = with_tick(events, tick).withColumn(
        "delay_ms", explode_durations(delays)
    )
    buffer_intervals = with_first_tick_reaching(
        buffered_df.withColumn("target", add_millis("event_time", col("delay_ms"))),
        events,
        tick,
    )
    emit_tick_sql = "if(reached_in < tick_start, tick_start, reached_in)"
    deltas = buffer_intervals.selectExpr(
        "delay_ms",
        f"stack(2, tick_start, 1, {emit_tick_sql}, -1) AS (tick_start, change)",
    )
    net_deltas = (
        deltas.dropna()
        .groupBy("delay_ms", "tick_start")
        .agg(F.sum("change").alias("change"))
    )
    return (
        slice_series(net_deltas, "tick_start", ["delay_ms"])
        .scan(waiting=running_sum("change"))
        .drop("change")
    )
