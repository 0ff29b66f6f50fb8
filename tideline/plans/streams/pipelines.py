"""Multi-job streaming pipelines that read from a log or pass data through intermediate logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from tideline.functions.times import Duration, floor_time
from tideline.jobs.pipelines import (
    ORDER_TABLES,
    copy_and_sort,
    disorder_and_count,
    order_streams,
)
from tideline.sources.datasets import read_stream, read_table
from tideline.sources.schemas import CLICKS, TOPIC_LOG
from tideline.sources.scratch import scratch_path
from tideline.streaming.replay import Replay

# SQL expression summed to produce each order table's control total.
_CONTROL_TOTALS = {
    "updating_count": "order_count",
    "final_count": "order_count",
    "price_change": "abs(diff)",
    "first_order": "price",
    "latest_order": "price",
}


def run_order_streams(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain five order tables from the raw order topic and return each table's row count and control total."""
    job = order_streams(
        read_stream(spark, data_dir, TOPIC_LOG),
        folder or scratch_path(spark, "order-streams"),
    )
    job.run()
    summaries = [
        downstream_job.result().agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(expr(_CONTROL_TOTALS[name])))
            .cast("double")
            .alias("control_total"),
        )
        for name, downstream_job in zip(ORDER_TABLES, job.followers, strict=True)
    ]
    return reduce(DataFrame.union, summaries)


def stream_shift_and_count_late_clicks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay clicks through a log and then an out-of-order log, returning cumulative late counts per hourly batch."""
    folder = folder or scratch_path(spark, "disordered-totals")
    replay = Replay(read_table(spark, data_dir, CLICKS), f"{folder}/input")
    totals = replay.play(
        disorder_and_count(replay.stream, folder, same_tick=replay.continues)
    )
    max_aggregates = [
        F.max(name).alias(name) for name in ("wm", "total_events", "late_events")
    ]
    return totals.groupBy(
        floor_time("first_arrival", "1 hour").alias("batch_hour")
    ).agg(*max_aggregates)


def stream_copy_and_sort_clicks(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    idle_timeout: Duration = "10 seconds",
    limit: int | None = None,
) -> DataFrame:
    """Copy clicks to a log with an empty partition, then sort it using an idle timeout to advance the watermark."""
    folder = folder or scratch_path(spark, "copy-and-sort")
    job = copy_and_sort(
        read_stream(spark, data_dir, CLICKS), folder, idle_timeout, limit
    )
    return job.drain().select(
        "seq", "sort_position", "user_id", "url", "event_time", "wm"
    )
