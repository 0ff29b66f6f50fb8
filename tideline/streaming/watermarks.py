"""Streaming jobs that expose the watermark and track late rows instead of dropping them.

Spark's built-in watermark cannot be read from a query, and its stateful operators silently drop late
rows based on the previous batch's watermark. These jobs therefore persist the watermark with each
batch's output. By default, each micro-batch is one watermark tick: its watermark is the maximum event
time of all earlier batches minus the delay. When ``same_tick(batch_id)`` is true, the batch reuses the
previous batch's watermark, which allows a tick to span multiple batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    timestamp_millis,
    unix_millis,
)

from tideline.functions.times import (
    Duration,
    add_millis,
    timestamp_literal,
    interval_text,
    millis_between,
    add_duration,
    to_millis,
)
from tideline.operators.filters import filter_not_null
from tideline.operators.lateness import late_count_aggregates, split_late
from tideline.operators.ordering import get_first_arrivals, with_sort_position
from tideline.operators.watermarks import is_late
from tideline.operators.windows import STREAM_CLOCK, STREAM_CLOCK_LEAD
from tideline.sources.tables import AppendTable, KeyedTable, empty_table
from tideline.streaming.job import StreamJob
from tideline.streaming.sinks import for_each_batch, late_path, output_path

# Takes a batch ID and returns whether that batch belongs to the same tick as the previous batch.
SameTickPredicate = Callable[[int], bool]


def declare_watermark(stream: DataFrame, delay: Duration) -> DataFrame:
    """Drop rows with a null event time and set a Spark watermark with ``delay``, for use with ``aggregate_windows``."""
    with_clock_df = filter_not_null(stream, "event_time").withColumn(
        STREAM_CLOCK, add_duration("event_time", STREAM_CLOCK_LEAD)
    )
    return with_clock_df.withWatermark(STREAM_CLOCK, interval_text(delay))


def next_watermark(watermark: int | None, delay: Duration) -> Column:
    """The aggregate that gives the watermark after a batch from the one before, in epoch milliseconds."""
    return greatest(
        lit(watermark).cast("long"), unix_millis(F.max("event_time")) - to_millis(delay)
    )


def _get_effective_watermark(
    prev_metadata: dict[str, Any], batch_id: int, same_tick: SameTickPredicate | None
) -> int | None:
    """Return the watermark applied to a batch. Each batch stores this as ``met`` and the next one as ``watermark``."""
    return prev_metadata.get(
        "met" if same_tick and same_tick(batch_id) else "watermark"
    )


def tag_with_watermark(
    stream: DataFrame,
    folder: str,
    delay: Duration,
    same_tick: SameTickPredicate | None = None,
) -> StreamJob:
    """Append every row, including late rows, with ``wm``, the watermark in effect when it arrived.

    No shuffle is required. Updating streams are rejected when the job starts, because an updated row
    would get a different watermark from the row it replaces.
    """
    output_table = AppendTable(
        stream.sparkSession,
        output_path(folder),
        stream.withColumn("wm", timestamp_literal(None)).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_metadata = output_table.notes(batch_id)
        effective_wm = _get_effective_watermark(prev_metadata, batch_id, same_tick)
        next_wm = next_watermark(prev_metadata.get("watermark"), delay)
        output_table.append(
            batch_id,
            batch_df.withColumn("wm", timestamp_literal(effective_wm)),
            met=effective_wm,
            watermark=next_wm,
        )

    return for_each_batch(stream, folder, output_table, process_batch)


def trace_watermark(
    stream: DataFrame,
    folder: str,
    delay: Duration,
    same_tick: SameTickPredicate | None = None,
) -> StreamJob:
    """Append one monitoring row per batch with its ``row_count``, effective ``wm`` and resulting ``next_wm``.

    ``lag_ms`` is how far ``next_wm`` lags behind the batch's ``last_arrival``. It grows when a source stalls,
    and becomes negative when clock skew has pushed the watermark into the future.
    """

    def summarize_batch(
        df: DataFrame, effective_wm: int | None, watermark: int | None
    ) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            F.max("arrival_time").alias("last_arrival"),
            timestamp_literal(effective_wm).alias("wm"),
            timestamp_millis(next_watermark(watermark, delay)).alias("next_wm"),
        ).withColumn("lag_ms", millis_between("next_wm", "last_arrival"))

    output_table = AppendTable(
        stream.sparkSession,
        output_path(folder),
        summarize_batch(stream, None, None).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_metadata = output_table.notes(batch_id)
        effective_wm = _get_effective_watermark(prev_metadata, batch_id, same_tick)
        watermark = prev_metadata.get("watermark")
        next_wm = coalesce(unix_millis(F.max("next_wm")), lit(watermark))
        output_table.append(
            batch_id,
            summarize_batch(batch_df, effective_wm, watermark).filter("row_count > 0"),
            met=effective_wm,
            watermark=next_wm,
        )

    return for_each_batch(
        stream.select("event_time", "arrival_time"), folder, output_table, process_batch
    )


def try_delays(
    stream: DataFrame,
    folder: str,
    delays: Sequence[Duration],
    same_tick: SameTickPredicate | None = None,
) -> StreamJob:
    """Append each batch's ``row_count`` and ``late_count`` for every candidate ``delay_ms``.

    All delays are evaluated in one pass and share ``high_mark``, the maximum event time as of the end of the batch.
    Run this alongside a job, at the same trigger interval, to assess a different delay before switching to it.
    """
    delays_ms = sorted(set(map(to_millis, delays)))
    if not delays_ms:
        raise ValueError("expected at least one delay")

    def count_late_by_delay(
        df: DataFrame, effective_max_event_time: int | None, max_event_time: int | None
    ) -> DataFrame:
        late_counts = [
            count_if(
                is_late(
                    add_millis(timestamp_literal(effective_max_event_time), -delay_ms)
                )
            )
            for delay_ms in delays_ms
        ]
        summary_df = df.agg(
            F.min("arrival_time").alias("first_arrival"),
            count("*").alias("row_count"),
            greatest(timestamp_literal(max_event_time), F.max("event_time")).alias(
                "high_mark"
            ),
            map_from_arrays(
                lit(delays_ms).cast("array<long>"), array(*late_counts)
            ).alias("late"),
        )
        return summary_df.select(
            "*", explode("late").alias("delay_ms", "late_count")
        ).drop("late")

    output_table = AppendTable(
        stream.sparkSession,
        output_path(folder),
        count_late_by_delay(stream, None, None).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_metadata = output_table.notes(batch_id)
        effective_max_event_time = _get_effective_watermark(
            prev_metadata, batch_id, same_tick
        )
        max_event_time = prev_metadata.get("watermark")
        next_max_event_time = coalesce(
            unix_millis(F.max("high_mark")), lit(max_event_time)
        )
        output_table.append(
            batch_id,
            count_late_by_delay(
                batch_df, effective_max_event_time, max_event_time
            ).filter("row_count > 0"),
            met=effective_max_event_time,
            watermark=next_max_event_time,
        )

    return for_each_batch(
        stream.select("event_time", "arrival_time"), folder, output_table, process_batch
    )


def divert_late_rows(
    stream: DataFrame,
    folder: str,
    delay: Duration,
    same_tick: SameTickPredicate | None = None,
) -> StreamJob:
    """Append on-time rows with their ``wm``, and route late rows to the job's late table with ``late_ms``."""
    spark = stream.sparkSession
    on_time_stream, late_stream = split_late(
        stream.withColumn("wm", timestamp_literal(None))
    )
    output_table = AppendTable(spark, output_path(folder), on_time_stream.schema)
    late_table = AppendTable(spark, late_path(folder), late_stream.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_metadata = output_table.notes(batch_id)
        effective_wm = _get_effective_watermark(prev_metadata, batch_id, same_tick)
        on_time_df, late_df = split_late(
            batch_df.withColumn("wm", timestamp_literal(effective_wm))
        )
        late_table.append(batch_id, late_df)
        output_table.append(
            batch_id,
            on_time_df,
            met=effective_wm,
            watermark=next_watermark(prev_metadata.get("watermark"), delay),
        )

    return for_each_batch(stream, folder, output_table, process_batch, reuse=True)


def publish_late_totals(
    stream: DataFrame,
    folder: str,
    delay: Duration,
    limit: int | None = None,
    same_tick: SameTickPredicate | None = None,
) -> StreamJob:
    """Append one row per batch with ``first_arrival``, ``wm`` and cumulative ``total_events`` and ``late_events``.

    If ``limit`` is set, only the first ``limit`` rows in arrival order are counted.
    """
    first_arrival = F.min("arrival_time").alias("first_arrival")
    schema = (
        stream.withColumn("wm", timestamp_literal(None))
        .agg(first_arrival, F.max("wm").alias("wm"), *late_count_aggregates())
        .schema
    )
    output_table = AppendTable(stream.sparkSession, output_path(folder), schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_metadata = output_table.notes(batch_id)
        if limit is not None:
            batch_df = get_first_arrivals(
                batch_df, limit - prev_metadata.get("total_events", 0)
            )
        effective_wm = _get_effective_watermark(prev_metadata, batch_id, same_tick)
        first_arrival_ms, row_count, late_count, next_wm = (
            batch_df.withColumn("wm", timestamp_literal(effective_wm))
            .agg(
                unix_millis(first_arrival),
                *late_count_aggregates(),
                next_watermark(prev_metadata.get("watermark"), delay),
            )
            .first()
        )
        totals = {
            "total_events": prev_metadata.get("total_events", 0) + row_count,
            "late_events": prev_metadata.get("late_events", 0) + late_count,
        }
        totals_df = batch_df.sparkSession.range(
            0, min(row_count, 1), numPartitions=1
        ).select(
            timestamp_literal(first_arrival_ms).alias("first_arrival"),
            timestamp_literal(effective_wm).alias("wm"),
            *[lit(total).cast("long").alias(name) for name, total in totals.items()],
        )
        output_table.append(
            batch_id, totals_df, met=effective_wm, watermark=next_wm, **totals
        )

    return for_each_batch(stream, folder, output_table, process_batch)


def count_late_per_block(
    stream: DataFrame,
    folder: str,
    delay: Duration,
    block_rows: int,
    limit: int | None = None,
    same_tick: SameTickPredicate | None = None,
) -> StreamJob:
    """Upsert ``late_events`` for each block of ``block_rows`` rows in arrival order, keyed by 1-based ``block_no``.

    Blocks with no late rows are omitted, so the table stays empty until a row is late. If ``limit`` is set,
    only the first ``limit`` rows are counted. Batches with no late rows skip the sort.
    """
    sort_cols = ["arrival_time", "seq"]
    schema = stream.selectExpr("0L AS block_no", "0L AS late_events").schema
    output_table = KeyedTable(
        stream.sparkSession, output_path(folder), ["block_no"], schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_metadata = output_table.notes(batch_id)
        effective_wm = _get_effective_watermark(prev_metadata, batch_id, same_tick)
        row_offset = prev_metadata.get("seen", 0)
        tagged_df = batch_df.withColumn("wm", timestamp_literal(effective_wm))
        row_count, late_count, next_wm = tagged_df.agg(
            *late_count_aggregates(),
            next_watermark(prev_metadata.get("watermark"), delay),
        ).first()
        counts_df = empty_table(batch_df.sparkSession, schema)
        if late_count and (limit is None or row_offset < limit):
            numbered_df = with_sort_position(
                tagged_df.select(*sort_cols, is_late().alias("is_late")),
                sort_cols,
                row_offset,
            )
            late_df = numbered_df.filter(
                "is_late" if limit is None else f"is_late AND sort_position < {limit}"
            )
            increments_df = late_df.selectExpr(
                f"sort_position div {block_rows} + 1 AS block_no", "1L AS late_events"
            )
            partial_block_df = output_table.read(batch_id).filter(
                col("block_no") == row_offset // block_rows + 1
            )
            counts_df = (
                increments_df.union(partial_block_df)
                .groupBy("block_no")
                .agg(F.sum("late_events").alias("late_events"))
            )
        output_table.upsert(
            batch_id,
            counts_df,
            met=effective_wm,
            watermark=next_wm,
            seen=row_offset + row_count,
        )

    return for_each_batch(
        stream.select(*sort_cols, "event_time"),
        folder,
        output_table,
        process_batch,
        reuse=True,
    )
