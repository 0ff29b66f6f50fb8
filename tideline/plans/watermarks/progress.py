"""Queries on watermark progress, globally and per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideline.functions.times import Duration, timestamp_literal, millis_to_seconds
from tideline.operators.ordering import with_sort_position
from tideline.operators.partitions import (
    PartitionProgress,
    find_idle_periods,
    count_late_by_partition,
    observe_partitions,
    find_slowest_partitions,
    evaluate_idle_timeouts,
    watermark_checks,
    with_topic_watermark,
)
from tideline.operators.watermarks import (
    TICK_INTERVAL,
    compute_watermark_by_tick,
    with_watermark,
)
from tideline.sources.datasets import read_declared_partitions, read_table
from tideline.sources.schemas import CLICKS, KEYED_CLICKS, ORDERS

_TIMEOUTS = ("10 seconds", "60 seconds")
_NO_TIMEOUT = "0 seconds"


def _observe_keyed_clicks(spark: SparkSession, data_dir: str) -> PartitionProgress:
    partitions = read_declared_partitions(spark, data_dir, KEYED_CLICKS)
    return observe_partitions(read_table(spark, data_dir, KEYED_CLICKS), partitions)


def _with_timeout_seconds(df: DataFrame) -> DataFrame:
    return df.select(
        millis_to_seconds("timeout_ms").alias("timeout_seconds"), "*"
    ).drop("timeout_ms")


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order stream's watermark for each 200 ms tick. It starts as null and advances in steps."""
    return compute_watermark_by_tick(read_table(spark, data_dir, ORDERS), ORDERS.delay)


def current_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each click with a live consumer's watermark at its arrival time."""
    tagged_df = with_watermark(read_table(spark, data_dir, CLICKS), CLICKS.delay)
    return tagged_df.select("seq", "user_id", "url", "event_time", "wm")


def partition_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click topic's watermark for each tick, with the slowest partition and its lag."""
    partitions = read_declared_partitions(spark, data_dir, CLICKS)
    return find_slowest_partitions(
        read_table(spark, data_dir, CLICKS), partitions, CLICKS.delay
    )


def late_clicks_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late clicks per partition when the watermark tracks the fastest partition versus the slowest."""
    partitions = read_declared_partitions(spark, data_dir, CLICKS)
    progress = observe_partitions(
        read_table(spark, data_dir, CLICKS), partitions, TICK_INTERVAL
    )
    return count_late_by_partition(progress, CLICKS.delay).withColumnRenamed(
        "row_count", "click_count"
    )


def idle_partition_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the idle periods of each keyed click partition, for timeouts of 10 and 60 seconds."""
    return _with_timeout_seconds(
        find_idle_periods(_observe_keyed_clicks(spark, data_dir), _TIMEOUTS)
    )


def idle_timeout_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed clicks' watermark per second, with no idle timeout and with timeouts of 10 and 60 seconds."""
    checks_df = watermark_checks(
        _observe_keyed_clicks(spark, data_dir),
        KEYED_CLICKS.delay,
        [_NO_TIMEOUT, *_TIMEOUTS],
    )
    return _with_timeout_seconds(checks_df.drop("previous_wm"))


def idle_timeout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare idle timeouts by when a sort of the keyed clicks first emits and how many rows it drops or buffers."""
    progress = _observe_keyed_clicks(spark, data_dir)
    return _with_timeout_seconds(
        evaluate_idle_timeouts(progress, KEYED_CLICKS.delay, [_NO_TIMEOUT, *_TIMEOUTS])
    )


def sort_with_watermark(
    spark: SparkSession, data_dir: str, idle_timeout: Duration = "10 seconds"
) -> DataFrame:
    """Return the keyed clicks up to the final watermark, each with its sort position and watermark on arrival."""
    tagged_df, final_watermark, _ = with_topic_watermark(
        _observe_keyed_clicks(spark, data_dir), KEYED_CLICKS.delay, idle_timeout
    )
    emitted_df = with_sort_position(
        tagged_df.filter(col("event_time") <= timestamp_literal(final_watermark))
    )
    return emitted_df.select(
        "seq", "sort_position", "user_id", "url", "event_time", "wm"
    )
