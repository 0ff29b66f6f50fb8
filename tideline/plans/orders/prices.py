"""Price changes, history and trends per product."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, min_by, struct

from tideline.jobs.order_analytics import price_changes
from tideline.operators.filters import filter_not_null
from tideline.operators.ordering import EVENT_ORDER
from tideline.operators.runs import find_consecutive_runs
from tideline.operators.smoothing import with_exponential_moving_average
from tideline.operators.windows import aggregate_open_windows
from tideline.sources.datasets import read_table
from tideline.sources.schemas import ORDERS
from tideline.sources.scratch import scratch_path
from tideline.sources.tables import write_snapshot


def _read_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, ORDERS).select(
        "seq", "product_id", "event_time", "price"
    )
    return filter_not_null(orders, "product_id", "event_time", "price")


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's price with the product's previous price, with a variant that treats a missing one as 0."""
    return price_changes(read_table(spark, data_dir, ORDERS))


def product_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per product and minute, and the change from the previous close.

    The window function runs on one row per product and minute, so hot products do not cause skew.
    """
    sort_key = struct(*EVENT_ORDER)
    bars = aggregate_open_windows(
        _read_priced_orders(spark, data_dir),
        "1 minute",
        ["product_id"],
        open_price=min_by("price", sort_key),
        high_price=F.max("price"),
        low_price=F.min("price"),
        close_price=max_by("price", sort_key),
        order_count=count("*"),
    )
    previous_close = lag("close_price").over(
        Window.partitionBy("product_id").orderBy("window_start")
    )
    return bars.withColumn("close_change", col("close_price") - previous_close)


def price_history_intervals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with the validity interval of each product price."""
    runs = find_consecutive_runs(
        _read_priced_orders(spark, data_dir), ["product_id"], "price", operator.eq
    )
    history = runs.select(
        "product_id",
        col("run_no").alias("version_no"),
        "first.price",
        col("first.event_time").alias("valid_from"),
        col("next.event_time").alias("valid_to"),
        col("row_count").alias("order_count"),
    )
    return write_snapshot(history, folder or scratch_path(spark, "price-history"))


def price_fall_runs(
    spark: SparkSession, data_dir: str, min_decreases: int = 2
) -> DataFrame:
    """Find runs of at least ``min_decreases`` consecutive price decreases for each product."""
    runs = find_consecutive_runs(
        _read_priced_orders(spark, data_dir),
        ["product_id"],
        "price",
        operator.gt,
        singles=False,
    )
    return runs.filter(col("row_count") > min_decreases).select(
        col("first.seq").alias("start_seq"),
        "product_id",
        col("first.event_time").alias("start_time"),
        col("last.event_time").alias("end_time"),
        col("first.price").alias("start_price"),
        col("last.price").alias("end_price"),
        (col("row_count") - 1).alias("fall_count"),
    )


def smoothed_product_price(
    spark: SparkSession, data_dir: str, alpha: float = 0.1
) -> DataFrame:
    """Return each order with the exponential moving average of its product's price."""
    return with_exponential_moving_average(
        _read_priced_orders(spark, data_dir), ["product_id"], "price", alpha
    )
