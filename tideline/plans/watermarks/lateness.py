"""Queries on the trade-off between watermark delay, late events and latency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from tideline.functions.times import floor_time, millis_to_seconds
from tideline.jobs.order_analytics import COUNT_WINDOW
from tideline.jobs.watermark_reports import write_late_split, write_watermark_reports
from tideline.operators.lateness import (
    compute_close_latency,
    count_late_among_first,
    compute_clock_skew_impact,
    count_dropped_per_window,
    compute_late_rates,
    compute_running_late_totals,
    find_min_watermark_delays,
    count_buffered_rows,
)
from tideline.sources.datasets import read_table, table_path
from tideline.sources.schemas import (
    CLICKS,
    EVENT_SOURCES,
    KEYED_CLICKS,
    ORDERS,
    SHIFTED_CLICKS,
)
from tideline.sources.scratch import scratch_path


def late_count_first_clicks(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Count late events among the first ``limit`` out-of-order clicks. The result is empty if none are late."""
    return count_late_among_first(
        read_table(spark, data_dir, SHIFTED_CLICKS), limit, SHIFTED_CLICKS.delay
    )


def late_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running total and late counts for the out-of-order clicks after each tick."""
    return compute_running_late_totals(
        read_table(spark, data_dir, SHIFTED_CLICKS), SHIFTED_CLICKS.delay
    )


def split_late_clicks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the out-of-order clicks to separate on-time and late tables, and return the late table."""
    clicks = read_table(spark, data_dir, SHIFTED_CLICKS)
    _, late_df = write_late_split(
        clicks, SHIFTED_CLICKS.delay, folder or scratch_path(spark, "late-split")
    )
    return late_df.drop("arrival_time")


def late_loss_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late out-of-order clicks per five-second window, and those a final count would drop."""
    counts_df = count_dropped_per_window(
        read_table(spark, data_dir, SHIFTED_CLICKS), COUNT_WINDOW, SHIFTED_CLICKS.delay
    )
    return counts_df.drop("window_end").withColumnRenamed("row_count", "click_count")


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late click rate for five delays and three tick intervals, from live consumption to fast replay."""
    rates_df = compute_late_rates(
        read_table(spark, data_dir, SHIFTED_CLICKS),
        delays=["0 seconds", "1 second", "3 seconds", "5 seconds", "30 seconds"],
        ticks=["200 milliseconds", "800 milliseconds", "200 seconds"],
    )
    return rates_df.select(
        millis_to_seconds("delay_ms").alias("delay_seconds"),
        *rates_df.drop("delay_ms").columns,
    )


def watermark_delay_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum watermark delays that keep 90%, 99%, 99.9% and 100% of each stream's events on time."""
    source_dfs = [
        read_table(spark, data_dir, source).select(
            lit(name).alias("source_name"), "event_time", "arrival_time"
        )
        for name, source in EVENT_SOURCES.items()
    ]
    return find_min_watermark_delays(
        reduce(DataFrame.union, source_dfs), [900, 990, 999, 1000], keys=["source_name"]
    )


def fast_clock_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per minute with over five seconds of forward clock skew, and the unskewed clicks they made late."""
    impact_df = compute_clock_skew_impact(
        read_table(spark, data_dir, CLICKS), CLICKS.delay, tolerance="5 seconds"
    )
    return impact_df.withColumnRenamed("row_count", "click_count")


def window_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each five-second order window's end until the watermark closed it, if it did."""
    return compute_close_latency(
        read_table(spark, data_dir, ORDERS), COUNT_WINDOW, ORDERS.delay
    )


def sort_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks an event-time sort must buffer per minute, for delays of 1, 5 and 60 seconds."""
    buffered_df = count_buffered_rows(
        read_table(spark, data_dir, CLICKS), ["1 second", "5 seconds", "60 seconds"]
    )
    return buffered_df.groupBy(
        millis_to_seconds("delay_ms").alias("delay_seconds"),
        floor_time("tick_start", "1 minute").alias("arrival_minute"),
    ).agg(
        F.max("waiting").alias("peak_waiting"),
        max_by("waiting", "tick_start").alias("last_waiting"),
    )


def run_watermark_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the tagged and sorted rows of all three click sources, and return a summary per source."""
    sources = (CLICKS, KEYED_CLICKS, SHIFTED_CLICKS)
    inputs = [
        (source, spark.read.parquet(table_path(data_dir, source))) for source in sources
    ]
    return write_watermark_reports(
        inputs, folder or scratch_path(spark, "watermark-reports")
    )
