"""Streaming queries that sort, tag and monitor clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tideline.functions.times import Duration, floor_time, millis_between
from tideline.jobs.shop_streams import click_conversions
from tideline.sources.datasets import read_declared_partitions, read_stream, read_table
from tideline.sources.schemas import (
    CLICKS,
    KEYED_CLICKS,
    ORDERS,
    SHIFTED_CLICKS,
    TOPIC_PARTITIONS,
)
from tideline.sources.scratch import scratch_path
from tideline.streaming.ordered import copy_first_arrivals, sort_stream
from tideline.streaming.partitions import (
    alert_on_idle_partitions,
    track_partition_watermarks,
)
from tideline.streaming.replay import Replay
from tideline.streaming.rules import PerPartitionStrategy
from tideline.streaming.watermarks import (
    count_late_per_block,
    divert_late_rows,
    publish_late_totals,
    tag_with_watermark,
    trace_watermark,
    try_delays,
)

_CLICK_COLUMNS = ("user_id", "url", "event_time")
_TIMING_COLUMNS = ("seq", "event_time", "arrival_time")


def _batch_hour(arrival_col: str) -> Column:
    """Return the hour that a batch replays. An hour spans several batches if the source table grew between runs."""
    return floor_time(arrival_col, "1 hour").alias("batch_hour")


def _sum_aggregates(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _max_aggregates(*columns: str) -> list[Column]:
    return [F.max(name).alias(name) for name in columns]


def stream_copy_first_clicks(
    spark: SparkSession, data_dir: str, folder: str | None = None, limit: int = 500
) -> DataFrame:
    """Copy only the first ``limit`` clicks of the stream to a table with partition key 1."""
    clicks = read_stream(spark, data_dir, CLICKS).select(
        "seq", lit(1).cast("long").alias("partition_key"), *_CLICK_COLUMNS
    )
    return copy_first_arrivals(
        clicks, folder or scratch_path(spark, "first-clicks"), limit
    ).drain()


def stream_event_time_sort(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sort the click stream globally by event time, emitting rows up to the watermark."""
    clicks = read_stream(spark, data_dir, CLICKS).select("seq", *_CLICK_COLUMNS)
    job = sort_stream(
        clicks, folder or scratch_path(spark, "sorted-clicks"), CLICKS.delay
    )
    return job.drain().select("seq", "sort_position", *_CLICK_COLUMNS)


def stream_sort_with_idle_timeout(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    idle_timeout: Duration = "60 seconds",
) -> DataFrame:
    """Sort the keyed click stream by event time, excluding partitions idle for ``idle_timeout`` from the watermark."""
    clicks = read_stream(spark, data_dir, KEYED_CLICKS).drop("partition_key")
    strategy = PerPartitionStrategy(
        KEYED_CLICKS.delay,
        read_declared_partitions(spark, data_dir, KEYED_CLICKS),
        idle_timeout,
    )
    job = sort_stream(clicks, folder or scratch_path(spark, "sorted-clicks"), strategy)
    return job.drain().select("seq", "sort_position", *_CLICK_COLUMNS, "wm")


def stream_current_watermark(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay clicks in hourly batches, tagging each click with its batch's watermark."""
    folder = folder or scratch_path(spark, "tagged-clicks")
    replay = Replay(
        read_table(spark, data_dir, CLICKS).select(
            "seq", *_CLICK_COLUMNS, "arrival_time"
        ),
        f"{folder}/input",
    )
    clicks = replay.stream.select("seq", *_CLICK_COLUMNS, _batch_hour("arrival_time"))
    return replay.play(
        tag_with_watermark(clicks, folder, CLICKS.delay, replay.continues)
    )


def stream_watermark_progress(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay orders in hourly batches, recording the watermark before and after each batch."""
    folder = folder or scratch_path(spark, "watermark-trace")
    replay = Replay(
        read_table(spark, data_dir, ORDERS).select(*_TIMING_COLUMNS), f"{folder}/input"
    )
    trace = replay.play(
        trace_watermark(replay.stream, folder, ORDERS.delay, replay.continues)
    )
    by_hour = trace.groupBy(_batch_hour("last_arrival"))
    hourly_progress = by_hour.agg(
        *_sum_aggregates("row_count"), *_max_aggregates("last_arrival", "wm", "next_wm")
    )
    return hourly_progress.withColumn(
        "lag_ms", millis_between("next_wm", "last_arrival")
    )


def stream_late_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay out-of-order clicks in hourly batches, publishing cumulative total and late counts after each batch."""
    folder = folder or scratch_path(spark, "late-totals")
    replay = Replay(
        read_table(spark, data_dir, SHIFTED_CLICKS).select(*_TIMING_COLUMNS),
        f"{folder}/input",
    )
    totals = replay.play(
        publish_late_totals(
            replay.stream, folder, SHIFTED_CLICKS.delay, same_tick=replay.continues
        )
    )
    return totals.groupBy(_batch_hour("first_arrival")).agg(
        *_max_aggregates("total_events", "late_events")
    )


def stream_late_count_per_thousand(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Replay out-of-order clicks in hourly batches, counting late clicks per block of 1,000.

    Blocks with no late clicks are omitted.
    """
    folder = folder or scratch_path(spark, "late-blocks")
    replay = Replay(
        read_table(spark, data_dir, SHIFTED_CLICKS).select(*_TIMING_COLUMNS),
        f"{folder}/input",
    )
    return replay.play(
        count_late_per_block(
            replay.stream, folder, SHIFTED_CLICKS.delay, 1000, limit, replay.continues
        )
    )


def stream_lateness_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay out-of-order clicks in hourly batches, counting late clicks under each of five watermark delays."""
    folder = folder or scratch_path(spark, "delay-trials")
    replay = Replay(
        read_table(spark, data_dir, SHIFTED_CLICKS).select(*_TIMING_COLUMNS),
        f"{folder}/input",
    )
    delays = ["0 seconds", "1 second", "5 seconds", "1 minute", "10 minutes"]
    late_counts = replay.play(
        try_delays(replay.stream, folder, delays, replay.continues)
    )
    return late_counts.groupBy(_batch_hour("first_arrival"), "delay_ms").agg(
        *_sum_aggregates("row_count", "late_count")
    )


def stream_on_time_clicks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay out-of-order clicks in hourly batches, emitting on-time rows and routing late rows to a separate table."""
    folder = folder or scratch_path(spark, "on-time-clicks")
    replay = Replay(read_table(spark, data_dir, SHIFTED_CLICKS), f"{folder}/input")
    clicks = replay.stream.drop("arrival_time")
    return replay.play(
        divert_late_rows(clicks, folder, SHIFTED_CLICKS.delay, replay.continues)
    )


def stream_click_conversions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join each click to its user's orders in the next ten minutes, emitting once both streams pass that interval."""
    clicks = read_stream(spark, data_dir, CLICKS)
    orders = read_stream(spark, data_dir, ORDERS)
    conversions = click_conversions(
        clicks, orders, folder or scratch_path(spark, "click-conversions")
    ).drain()
    return conversions.select(
        "seq",
        *_CLICK_COLUMNS,
        col("match_count").alias("order_count"),
        col("first_match.seq").alias("order_seq"),
        millis_between("event_time", "first_match.event_time").alias("wait_ms"),
    )


def stream_partition_watermarks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track per-partition watermarks for the three partitioned topics, flagging each topic's slowest partition."""
    streams = [
        (source, read_stream(spark, data_dir, source))
        for source in (ORDERS, CLICKS, KEYED_CLICKS)
    ]
    declared_partitions = read_table(spark, data_dir, TOPIC_PARTITIONS)
    return track_partition_watermarks(
        streams, folder or scratch_path(spark, "partitions"), declared_partitions
    ).drain()


def stream_idle_partition_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    timeout: Duration = "60 seconds",
) -> DataFrame:
    """Emit an alert when a partition of the keyed click stream has been idle for ``timeout`` or resumes."""
    clicks = read_stream(spark, data_dir, KEYED_CLICKS)
    partitions = read_declared_partitions(spark, data_dir, KEYED_CLICKS)
    return alert_on_idle_partitions(
        clicks, folder or scratch_path(spark, "idle-alerts"), partitions, timeout
    ).drain()
