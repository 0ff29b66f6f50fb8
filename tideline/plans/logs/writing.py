"""Write events to a log. Each query reads the log back to produce its result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tideline.functions.draws import jitter
from tideline.jobs.logs import publish_table
from tideline.jobs.pipelines import MAX_SHIFT_SECONDS
from tideline.operators.lateness import late_count_aggregates
from tideline.operators.offsets import POSITION_COLUMNS
from tideline.operators.watermarks import with_watermark
from tideline.sources.datasets import (
    read_declared_partitions,
    read_stream,
    read_table,
    table_path,
)
from tideline.sources.records import decode, encode
from tideline.sources.schemas import (
    CLICKS,
    KEYED_CLICKS,
    ORDERS,
    SHIFTED_CLICKS,
    TOPIC_LOG,
    EventSource,
)
from tideline.sources.scratch import materialize, scratch_path
from tideline.sources.tables import write_snapshot
from tideline.sources.topics import FileTopic, Topic
from tideline.streaming.logs import publish_stream, relay


def _key_text() -> Column:
    return col("record_key").cast("string")


def _jitter_event_time(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn(
        "event_time", jitter("event_time", col("seq"), MAX_SHIFT_SECONDS)
    )


def _publish_and_read(
    stream: DataFrame,
    source: EventSource,
    partitions: Sequence[int],
    folder: str | None,
) -> DataFrame:
    folder = folder or scratch_path(stream.sparkSession, "publish")
    records = publish_stream(
        stream, folder, source, FileTopic(f"{folder}/log", source.topic), partitions
    ).drain()
    decoded = decode(records, source, keep=[_key_text()])
    return decoded.select("log_offset", *decoded.drop("log_offset").columns)


def publish_order_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the stored orders as JSON records keyed by order ID, with offsets assigned per partition."""
    partitions = read_declared_partitions(spark, data_dir, ORDERS)
    orders = read_table(spark, data_dir, ORDERS)
    topic = publish_table(
        orders, ORDERS, partitions, folder or scratch_path(spark, "order-log")
    )
    decoded = decode(topic.read(spark), ORDERS, keep=["seq", _key_text()])
    return decoded.select("seq", *decoded.drop("seq").columns)


def publish_click_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the click stream as JSON records keyed by user, so each user's clicks go to one partition."""
    partitions = read_declared_partitions(spark, data_dir, CLICKS)
    return _publish_and_read(
        read_stream(spark, data_dir, CLICKS), CLICKS, partitions, folder
    )


def copy_clicks_to_keyed_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy the click stream to a two-partition log with a constant key, which leaves one partition empty."""
    keyed_clicks = read_stream(spark, data_dir, CLICKS).withColumn(
        "partition_key", lit(1)
    )
    return _publish_and_read(keyed_clicks, KEYED_CLICKS, [0, 1], folder)


def shift_clicks_to_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy the click stream to a log, adding 0 to 5 seconds of deterministic jitter to each event time."""
    shifted_clicks = _jitter_event_time(read_stream(spark, data_dir, CLICKS))
    return _publish_and_read(shifted_clicks, SHIFTED_CLICKS, [0], folder).drop(
        "partition_no", "record_key"
    )


def shift_and_count_late_clicks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write clicks to a log with up to 5 seconds of jitter, then count late rows under a 1-second watermark delay."""
    records = encode(
        _jitter_event_time(read_table(spark, data_dir, CLICKS)),
        SHIFTED_CLICKS,
        keep=["arrival_time"],
    )
    log = write_snapshot(records, folder or scratch_path(spark, "shifted-log"))
    clicks = decode(log, SHIFTED_CLICKS, keep=["arrival_time"])
    timestamps = materialize(
        clicks.select("event_time", "arrival_time"), "decoded-times"
    )
    return with_watermark(timestamps, SHIFTED_CLICKS.delay).agg(
        *late_count_aggregates()
    )


def relay_broker_topic(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    source: Topic | None = None,
    target: Topic | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Relay the click topic to another topic, preserving keys, values and timestamps, and return deduplicated records.

    By default, this copies the stored log to a new one. Pass ``KafkaTopic`` as source and target to use a broker.
    """
    folder = folder or scratch_path(spark, "relay")
    source = source or FileTopic(table_path(data_dir, TOPIC_LOG), CLICKS.topic)
    target = target or FileTopic(f"{folder}/log", f"{source.name}_copy")
    relayed = relay(spark, folder, source, target, starting_offsets).drain()
    return relayed.dropDuplicates(POSITION_COLUMNS).withColumnRenamed(
        "record_time", "event_time"
    )
