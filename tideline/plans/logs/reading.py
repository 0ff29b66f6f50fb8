"""Decode and validate the raw log, and report consumer progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tideline.jobs.logs import load_with_quarantine
from tideline.operators.offsets import (
    compute_late_rates_by_offset,
    summarize_partitions,
    compute_consumer_lag,
    unread_records,
)
from tideline.sources.datasets import read_stream, read_table
from tideline.sources.records import STATUS_OK
from tideline.sources.schemas import (
    CLICKS,
    EVENT_SOURCES,
    KEYED_CLICKS,
    ORDERS,
    READER_COMMITS,
    SHIFTED_CLICKS,
    TOPIC_LOG,
    TOPIC_PARTITIONS,
    EventSource,
)
from tideline.sources.scratch import scratch_path
from tideline.streaming.logs import ingest_topic


def _ingest(
    source: EventSource, spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    records = read_stream(spark, data_dir, TOPIC_LOG)
    return ingest_topic(
        records, folder or scratch_path(spark, "ingest"), source
    ).drain()


def ingest_order_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the order topic into a typed table, ingesting each record once and tolerating malformed records."""
    return _ingest(ORDERS, spark, data_dir, folder)


def ingest_click_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the click topic into a typed table, ingesting each record once and tolerating malformed records."""
    return _ingest(CLICKS, spark, data_dir, folder)


def ingest_keyed_click_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the keyed click topic into a typed table."""
    return _ingest(KEYED_CLICKS, spark, data_dir, folder)


def ingest_shifted_click_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the out-of-order click topic into a typed table."""
    return _ingest(SHIFTED_CLICKS, spark, data_dir, folder)


def validate_order_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load order records that match the schema, quarantine the rest and return each record's validation status."""
    log = read_table(spark, data_dir, TOPIC_LOG)
    valid, quarantined = load_with_quarantine(
        log, ORDERS, folder or scratch_path(spark, "strict-load")
    )
    columns = ["partition_no", "log_offset", "verdict"]
    return (
        valid.withColumn("verdict", lit(STATUS_OK))
        .select(*columns)
        .union(quarantined.select(*columns))
    )


def log_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every topic partition to identify empty and hot partitions."""
    return summarize_partitions(
        read_table(spark, data_dir, TOPIC_LOG),
        read_table(spark, data_dir, TOPIC_PARTITIONS),
    )


def log_scan_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's records from its committed offsets, or from the earliest offset if it has none."""
    unread = unread_records(
        read_table(spark, data_dir, TOPIC_LOG),
        read_table(spark, data_dir, READER_COMMITS),
    )
    return unread.withColumnRenamed("record_time", "event_time")


def reader_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag per partition, in records and in event time."""
    return compute_consumer_lag(
        *[
            read_table(spark, data_dir, table)
            for table in (TOPIC_LOG, READER_COMMITS, TOPIC_PARTITIONS)
        ]
    )


def log_replay_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's late-record rate under its own delay, updating the watermark every 1 to 1,000 offsets."""
    delays = {source.topic: source.delay for source in EVENT_SOURCES.values()}
    return compute_late_rates_by_offset(
        read_table(spark, data_dir, TOPIC_LOG), delays, [1, 10, 100, 1_000]
    )
