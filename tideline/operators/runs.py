"""Group each key's consecutive rows into runs (gaps and islands) or sessions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from tideline.functions.times import Duration, floor_time, add_duration
from tideline.operators.filters import filter_not_null
from tideline.operators.ordering import EVENT_ORDER
from tideline.operators.scans import (
    following,
    last_known,
    position,
    previous,
    running_sum,
    cumulative_frame,
)
from tideline.operators.slicing import slice_events


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    continues_run: Callable[[Column, Column], Column],
    order: Sequence[str] = EVENT_ORDER,
    singles: bool = True,
) -> DataFrame:
    """Return one row per maximal run of a key's rows whose values satisfy ``continues_run(previous, current)``.

    Columns: the keys, ``run_no`` (1-based), ``row_count``, and the structs ``first``, ``last`` and
    ``next`` (the row after the run, or null), each holding the order columns and ``value_col``.
    If ``singles`` is false, single-row runs are excluded.

    Only rows that start or end a run are kept, and the start row is forward-filled to the end row,
    so a run does not need to fit in a single task.
    """
    sliced = slice_events(df.select(*keys, *order, value_col), order, keys)
    row_struct = struct(*order, value_col)
    indexed_df = sliced.scan_keeping_slices(
        _before=previous(value_col), next=following(row_struct), _place=position()
    )
    is_run_start = (col("_place") == 1) | ~coalesce(
        continues_run(col("_before"), col(value_col)), lit(False)
    )
    is_run_end = isnull("next") | ~coalesce(
        continues_run(col(value_col), col("next")[value_col]), lit(False)
    )
    boundaries = sliced.scan_further(
        indexed_df.filter(
            (is_run_start | is_run_end) if singles else (is_run_start != is_run_end)
        ),
        run_no=running_sum(is_run_start.cast("long")),
        _opening=last_known(
            when(is_run_start, struct(row_struct.alias("row"), "_place"))
        ),
    )
    return boundaries.filter(is_run_end).select(
        *keys,
        "run_no",
        expr("_place - _opening._place + 1").alias("row_count"),
        col("_opening.row").alias("first"),
        row_struct.alias("last"),
        "next",
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], gap: Duration, describe: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and session, starting a new session after more than ``gap`` of inactivity.

    Columns: the keys, ``row_count``, and the structs ``first`` and ``last`` with ``event_time``,
    ``seq`` and the ``describe`` columns.

    Rows in the same ``gap``-wide time bucket always share a session, so they are pre-aggregated before the
    shuffle. The window function then processes one row per bucket, even for a hot key such as a crawler.
    """
    row_struct = struct(*EVENT_ORDER, *describe)
    time_buckets = (
        filter_not_null(df, "event_time")
        .groupBy(*keys, floor_time("event_time", gap).alias("span"))
        .agg(
            count("*").alias("row_count"),
            F.min(row_struct).alias("first"),
            F.max(row_struct).alias("last"),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("span")
    is_new_session = col("first.event_time") > add_duration(
        lag("last.event_time").over(key_window), gap
    )
    return (
        time_buckets.withColumn("after_pause", is_new_session)
        .withColumn(
            "session_no", count_if("after_pause").over(cumulative_frame(key_window))
        )
        .groupBy(*keys, "session_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .drop("session_no")
    )
