"""Event-time stream-stream joins that emit each left row with a final aggregate of the right rows following it.

Spark's built-in stream-stream join would produce every pair and keep all rows of a hot key in one task's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tideline.functions.times import Duration, timestamp_literal, add_duration
from tideline.operators.asof import count_following
from tideline.operators.filters import filter_not_null
from tideline.operators.watermarks import is_late
from tideline.sources.tables import AppendTable, SnapshotTable, empty_table
from tideline.streaming.job import StreamJob
from tideline.streaming.rules import INPUT, PerInputStrategy, union_streams
from tideline.streaming.sinks import for_each_batch, late_path, output_path


def stream_following_counts(
    left: DataFrame,
    right: DataFrame,
    folder: str,
    key: str,
    within: Duration,
    delays: tuple[Duration, Duration],
) -> StreamJob:
    """Append each timestamped ``left`` row with its :func:`count_following` once both watermarks pass its join window.

    ``delays`` are the watermark delays of the two streams. Rows from either side are buffered until the lower watermark
    is ``within`` past their event time, then evicted. The job's late table receives left rows that arrive after that
    point, and right rows that arrive at or below the watermark. Late right rows count only toward windows still open.
    """
    spark = left.sparkSession
    left_columns = left.columns
    combined_stream = union_streams(
        left=left, right=right.select(key, "seq", "event_time")
    )
    strategy = PerInputStrategy(dict(zip(["left", "right"], delays, strict=True)))

    def aggregate_closed_windows(
        pending_df: DataFrame, watermark: int | None
    ) -> DataFrame:
        ready_df = pending_df.filter(
            (col(INPUT) == "left")
            & is_late(timestamp_literal(watermark), add_duration("event_time", within))
        )
        return count_following(
            ready_df.select(*left_columns),
            pending_df.filter(col(INPUT) == "right"),
            key,
            within,
        )

    buffer_table = SnapshotTable(spark, f"{folder}/held", combined_stream.schema)
    late_table = AppendTable(
        spark,
        late_path(folder),
        combined_stream.withColumn("wm", timestamp_literal(None)).schema,
    )
    output = AppendTable(
        spark,
        output_path(folder),
        aggregate_closed_windows(
            empty_table(spark, combined_stream.schema), None
        ).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermarked_df, progress = strategy.advance(
            batch_df, buffer_table.notes(batch_id)
        )
        window_end = add_duration("event_time", within)
        deadline = when(col(INPUT) == "left", window_end).otherwise(col("event_time"))
        late_table.append(batch_id, watermarked_df.filter(is_late("wm", deadline)))
        unexpired_df = (
            filter_not_null(watermarked_df, "event_time")
            .filter(~is_late("wm", window_end))
            .drop("wm")
        )
        pending_df = unexpired_df.unionByName(buffer_table.read(batch_id))
        buffer_table.replace(
            pending_df.filter(
                ~is_late(timestamp_literal(progress["watermark"]), window_end)
            ),
            batch_id,
            **progress,
        )
        output.append(
            batch_id, aggregate_closed_windows(pending_df, progress["watermark"])
        )

    return for_each_batch(combined_stream, folder, output, process_batch, reuse=True)
