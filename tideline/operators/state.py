"""Compute a streaming job's state requirements from a historical log, for capacity planning before deployment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tideline.functions.times import (
    Duration,
    explode_durations,
    floor_time,
    millis_between,
    add_duration,
)
from tideline.operators.filters import filter_not_null
from tideline.operators.scans import previous, running_sum
from tideline.operators.slicing import slice_events, slice_series
from tideline.operators.watermarks import TICK_INTERVAL, with_first_tick_reaching
from tideline.operators.windows import Measure, Windows, aggregate_panes
from tideline.sources.scratch import materialize


def compute_window_state_size(
    rows: DataFrame,
    windows: Windows,
    delay: Duration,
    keys: Sequence[str] = (),
    tick: Duration = TICK_INTERVAL,
) -> DataFrame:
    """Count the state entries (one per key and window) after each tick that adds or evicts an entry.

    ``updating_entries`` is the count for an aggregation whose windows never close. ``final_entries`` is the
    count for one that evicts a window when the watermark reaches its end and ignores later rows for it.
    """
    entries = aggregate_panes(
        rows, windows, keys, first_arrival=Measure(F.min("arrival_time"), F.min)
    )
    cohorts = entries.groupBy(
        floor_time("first_arrival", tick).alias("added_in"),
        add_duration("window_end", delay).alias("target"),
    ).count()
    lifetimes = with_first_tick_reaching(materialize(cohorts, "cohorts"), rows, tick)
    eviction_tick = "if(reached_in < added_in, added_in, reached_in)"
    deltas = lifetimes.selectExpr(
        f"stack(2, added_in, count, count, {eviction_tick}, 0L, -count) AS (tick_start, added, held)"
    )
    net_deltas = (
        deltas.dropna()
        .groupBy("tick_start")
        .agg(F.sum("added").alias("added"), F.sum("held").alias("held"))
    )
    size_scans = {
        "updating_entries": running_sum("added"),
        "final_entries": running_sum("held"),
    }
    return (
        slice_series(net_deltas, "tick_start")
        .scan(**size_scans)
        .select("tick_start", *size_scans)
    )


def count_missed_duplicates(
    rows: DataFrame, dedup_key: str, retentions: Sequence[Duration]
) -> DataFrame:
    """Count duplicates (``resend_count``) and those deduplication would miss (``missed_count``) per ``retention_ms``.

    The state for a ``dedup_key`` value expires once it has not been seen for longer than the retention, so its
    next duplicate goes undetected. Rows with a null key are never counted as duplicates.
    """
    events = filter_not_null(rows, dedup_key).select(dedup_key, "seq", "arrival_time")
    with_last_seen = slice_events(events, ["seq"], [dedup_key]).scan(
        last_seen=previous("arrival_time")
    )
    gap_ms = millis_between("last_seen", "arrival_time")
    return (
        filter_not_null(with_last_seen, "last_seen")
        .withColumn("retention_ms", explode_durations(retentions))
        .groupBy("retention_ms")
        .agg(
            count("*").alias("resend_count"),
            count_if(gap_ms > col("retention_ms")).alias("missed_count"),
        )
    )
