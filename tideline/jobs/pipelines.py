"""Pipelines of streaming jobs connected by event logs and tables. Each job has its own folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tideline.functions.draws import jitter
from tideline.functions.times import Duration
from tideline.jobs import shop_streams
from tideline.sources.schemas import (
    CLICKS,
    KEYED_CLICKS,
    ORDERS,
    SHIFTED_CLICKS,
    EventSource,
)
from tideline.streaming.job import StreamJob
from tideline.streaming.logs import ingest_topic, write_event_log, read_event_log
from tideline.streaming.ordered import sort_stream
from tideline.streaming.rules import PerPartitionStrategy
from tideline.streaming.watermarks import SameTickPredicate, publish_late_totals

MAX_SHIFT_SECONDS = 5

ORDER_TABLES: dict[str, Callable[[DataFrame, str], StreamJob]] = {
    "updating_count": shop_streams.updating_counts,
    "final_count": shop_streams.final_counts,
    "price_change": shop_streams.price_changes,
    "first_order": shop_streams.first_orders,
    "latest_order": shop_streams.latest_orders,
}


def order_streams(
    records: DataFrame, folder: str, source: EventSource = ORDERS
) -> StreamJob:
    """Consume a raw order topic and maintain each of the ``ORDER_TABLES`` in ``<folder>/<name>/output``.

    The topic is read and decoded once, skipping malformed and duplicate records. The five downstream jobs (the
    result's ``followers``) process each batch concurrently, using the record's offset and partition as ``seq``.
    """
    ingest_job = ingest_topic(records, f"{folder}/orders", source)
    orders = ingest_job.appended().withColumn(
        "seq", struct("log_offset", "partition_no")
    )
    return ingest_job.feeding(
        *(
            build_job(orders, f"{folder}/{name}")
            for name, build_job in ORDER_TABLES.items()
        )
    )


def disorder_and_count(
    clicks: DataFrame,
    folder: str,
    partitions: Sequence[int] = range(4),
    same_tick: SameTickPredicate | None = None,
) -> StreamJob:
    """Evaluate a short watermark delay against bounded out-of-order events in a topic-to-topic pipeline.

    The first job publishes the clicks to a log keyed by user. The second copies them to a single-partition log,
    adding 0 to 5 seconds of jitter to each event time. The third runs :func:`publish_late_totals` on that log.
    """
    publish_job = write_event_log(clicks, f"{folder}/clicks", CLICKS, partitions)
    shifted_time = jitter("event_time", col("seq"), MAX_SHIFT_SECONDS)
    shifted_df = read_event_log(publish_job, CLICKS).withColumn(
        "event_time", shifted_time
    )
    shift_job = write_event_log(shifted_df, f"{folder}/shifted-clicks", SHIFTED_CLICKS)
    out_of_order_df = read_event_log(shift_job, SHIFTED_CLICKS)
    totals_job = publish_late_totals(
        out_of_order_df, folder, SHIFTED_CLICKS.delay, same_tick=same_tick
    )
    return publish_job.feeding(shift_job.feeding(totals_job))


def copy_and_sort(
    clicks: DataFrame, folder: str, idle_timeout: Duration, limit: int | None = None
) -> StreamJob:
    """Copy clicks (the first ``limit``, if set) to a two-partition log with a constant key and sort by event time.

    The constant key leaves one partition empty, so no rows are emitted until ``idle_timeout`` expires. If the
    timeout is 0, no rows are ever emitted.
    """
    partitions = [0, 1]
    keyed_df = clicks.withColumn("partition_key", lit(1))
    copy_job = write_event_log(
        keyed_df, f"{folder}/keyed-clicks", KEYED_CLICKS, partitions, limit
    )
    strategy = PerPartitionStrategy(KEYED_CLICKS.delay, partitions, idle_timeout)
    return copy_job.feeding(
        sort_stream(
            read_event_log(copy_job, KEYED_CLICKS).drop("partition_key"),
            folder,
            strategy,
        )
    )
