"""Streaming window aggregations: append mode, update mode, and with a side output for late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, zeroifnull

from tideline.functions.times import Duration
from tideline.jobs import shop_streams
from tideline.jobs.order_analytics import TUMBLING_WINDOW
from tideline.operators.windows import Measure
from tideline.sources.datasets import read_declared_partitions, read_stream, read_table
from tideline.sources.schemas import CLICKS, KEYED_CLICKS, ORDERS, TOPIC_LOG
from tideline.sources.scratch import scratch_path
from tideline.streaming.replay import Replay
from tideline.streaming.rules import PerPartitionStrategy
from tideline.streaming.windows import WindowsWithLateOutput


def stream_window_count_final(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count orders per five-second window, emitting each window once when the watermark closes it."""
    orders = read_stream(spark, data_dir, ORDERS)
    return shop_streams.final_counts(
        orders, folder or scratch_path(spark, "final-counts")
    ).drain()


def stream_window_count_updating(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count orders per five-second window, updating the result table no matter how late an order arrives."""
    orders = read_stream(spark, data_dir, ORDERS)
    return shop_streams.updating_counts(
        orders, folder or scratch_path(spark, "updating-counts")
    ).drain()


def stream_window_count_changelog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay orders in hourly batches and return the changelog of five-second counts, including retractions."""
    folder = folder or scratch_path(spark, "count-changelog")
    replay = Replay(
        read_table(spark, data_dir, ORDERS).select("seq", "event_time", "arrival_time"),
        f"{folder}/input",
    )
    return replay.play(shop_streams.count_changelog(replay.stream, folder))


def stream_top_products(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit the three best-selling products per one-minute window when the watermark closes it."""
    orders = read_stream(spark, data_dir, ORDERS)
    ranked_df = shop_streams.top_products(
        orders, folder or scratch_path(spark, "top-products")
    ).drain()
    return ranked_df.select("window_start", "product_rank", "product_id", "order_count")


def stream_hop_url_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count clicks per page over one-minute event-time windows that slide every 15 seconds, in append mode."""
    clicks = read_stream(spark, data_dir, CLICKS)
    return shop_streams.page_counts(
        clicks, folder or scratch_path(spark, "page-counts")
    ).drain()


def stream_cumulate_revenue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit the cumulative order count and revenue within each minute as each 15-second step closes."""
    orders = read_stream(spark, data_dir, ORDERS)
    return shop_streams.cumulated_revenue(
        orders, folder or scratch_path(spark, "cumulated-revenue")
    ).drain()


def stream_minute_peaks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each minute's order count and peak second using chained window aggregations."""
    orders = read_stream(spark, data_dir, ORDERS)
    return shop_streams.minute_peaks(
        orders, folder or scratch_path(spark, "minute-peaks")
    ).drain()


def stream_clicks_and_orders_per_minute(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit clicks, orders, revenue and conversion rate for each minute once both watermarks have passed it."""
    clicks = read_stream(spark, data_dir, CLICKS)
    orders = read_stream(spark, data_dir, ORDERS)
    job = shop_streams.conversion(
        clicks, orders, folder or scratch_path(spark, "conversion")
    )
    return job.drain().drop("window_end")


def stream_orders_per_second_change(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decode raw order records and emit the order count and its delta as each one-second window closes."""
    records = read_stream(spark, data_dir, TOPIC_LOG)
    return shop_streams.count_changes_from_records(
        records, folder or scratch_path(spark, "count-changes")
    ).drain()


def _combine_window_outputs(
    windows: WindowsWithLateOutput, count_col: str
) -> DataFrame:
    """Combine the closed, open and late tables into each window's ``count_col``, late row count and closed flag."""
    open_df = windows.open.read().withColumn("is_open", ~windows.closes_at_end())
    late_df = windows.late.read().select("window_start", lit(True).alias("is_diverted"))
    return (
        windows.closed.read()
        .unionByName(open_df, allowMissingColumns=True)
        .unionByName(late_df, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            zeroifnull(F.sum(count_col)).alias(count_col),
            count("is_diverted").alias("diverted_count"),
            (count_if("is_open") == 0).alias("is_closed"),
        )
    )


def stream_windows_with_late_output(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay orders in hourly batches and return each five-second window's final count and late row count."""
    folder = folder or scratch_path(spark, "late-output")
    replay = Replay(read_table(spark, data_dir, ORDERS), f"{folder}/input")
    windows = shop_streams.counts_with_late_output(replay.stream, folder)
    replay.play(windows.job)
    return _combine_window_outputs(windows, "order_count")


def stream_windows_with_idle_timeout(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    idle_timeout: Duration = "60 seconds",
) -> DataFrame:
    """Count keyed clicks per minute, closing a window once every partition has passed it or gone idle."""
    clicks = read_stream(spark, data_dir, KEYED_CLICKS)
    strategy = PerPartitionStrategy(
        KEYED_CLICKS.delay,
        read_declared_partitions(spark, data_dir, KEYED_CLICKS),
        idle_timeout,
    )
    folder = folder or scratch_path(spark, "partitioned-counts")
    windows = WindowsWithLateOutput(
        clicks, folder, TUMBLING_WINDOW, strategy, click_count=Measure(count("*"))
    )
    windows.job.run()
    return _combine_window_outputs(windows, "click_count")
