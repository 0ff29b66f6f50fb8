"""Compute changes between consecutive rows or windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tideline.functions.times import (
    Duration,
    floor_time,
    millis_between,
    add_duration,
    to_positive_millis,
)
from tideline.operators.ordering import EVENT_ORDER
from tideline.operators.scans import position, previous, running_sum
from tideline.operators.slicing import slice_events, slice_series
from tideline.operators.watermarks import TICK_INTERVAL
from tideline.operators.windows import aggregate_open_windows


def row_changes(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Add ``previous_<value_col>`` from the key's previous row, and the difference from it.

    ``diff`` is null if either value is null. ``diff_default`` treats a null previous value as 0.
    """
    previous_col = f"previous_{value_col}"
    lagged = slice_events(df, order, keys).scan(**{previous_col: previous(value_col)})
    return lagged.withColumns(
        {
            "diff": col(value_col) - col(previous_col),
            "diff_default": col(value_col) - coalesce(previous_col, lit(0)),
        }
    )


def with_window_diff(
    series: DataFrame,
    value_col: str,
    previous_col: str,
    keys: Sequence[str] = (),
    time_col: str = "window_time",
) -> DataFrame:
    """Add ``previous_col``, the ``value_col`` of the key's previous window regardless of gaps, and ``diff``."""
    lagged = slice_series(series, time_col, keys).scan(
        **{previous_col: previous(value_col)}
    )
    return lagged.withColumn("diff", col(value_col) - col(previous_col))


def find_traffic_gaps(df: DataFrame, window_size: Duration) -> DataFrame:
    """Return one row per run of empty tumbling windows, with the row counts of the windows on either side."""
    counts = aggregate_open_windows(df, window_size, row_count=count("*"))
    lagged = slice_series(counts, "window_start").scan(
        before=previous(struct("window_start", "row_count"))
    )
    gap_start = add_duration("before.window_start", window_size)
    return lagged.filter(gap_start < col("window_start")).select(
        gap_start.alias("gap_start"),
        col("window_start").alias("gap_end"),
        (millis_between(gap_start, "window_start") / to_positive_millis(window_size))
        .cast("long")
        .alias("empty_windows"),
        col("before.row_count").alias("count_before"),
        col("row_count").alias("count_after"),
    )


def count_revisions(
    df: DataFrame, window_size: Duration, tick_interval: Duration = TICK_INTERVAL
) -> DataFrame:
    """Return every revision of each tumbling window's ``row_count``, one per tick that adds rows to the window."""
    with_ticks = df.withColumn("tick_start", floor_time("arrival_time", tick_interval))
    increments = aggregate_open_windows(
        with_ticks, window_size, ["tick_start"], added=count("*")
    )
    revisions = slice_series(increments, "tick_start", ["window_start"]).scan(
        revision_no=position(), row_count=running_sum("added")
    )
    prev_count = when(col("revision_no") > 1, col("row_count") - col("added"))
    return revisions.select(
        "window_start",
        "tick_start",
        "revision_no",
        prev_count.alias("previous_count"),
        "row_count",
    )
