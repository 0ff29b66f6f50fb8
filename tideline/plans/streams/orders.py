"""Per-order and per-customer tables maintained from the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import shop_streams
from tideline.sources.datasets import read_stream, read_table
from tideline.sources.schemas import ORDERS
from tideline.sources.scratch import scratch_path
from tideline.streaming.replay import Replay


def stream_price_change(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append each order's change from the product's previous price once the watermark passes the order."""
    orders = read_stream(spark, data_dir, ORDERS)
    return shop_streams.price_changes(
        orders, folder or scratch_path(spark, "price-changes")
    ).drain()


def stream_watched_product_prices(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    product_id: str = "1000",
) -> DataFrame:
    """Replay orders in hourly batches and track one product's prices. Orders for any product advance the watermark."""
    folder = folder or scratch_path(spark, "watched-prices")
    orders = read_table(spark, data_dir, ORDERS).select(
        "seq", "event_time", "product_id", "price", "arrival_time"
    )
    replay = Replay(orders, f"{folder}/input")
    changes = replay.play(
        shop_streams.watched_prices(replay.stream, folder, product_id)
    )
    return changes.select(*changes.drop("released_wm").columns, "released_wm")


def stream_first_order_per_customer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a table of each customer's earliest order, updating it when an earlier order arrives late."""
    orders = read_stream(spark, data_dir, ORDERS)
    return shop_streams.first_orders(
        orders, folder or scratch_path(spark, "first-orders")
    ).drain()


def stream_latest_order_per_customer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a table of each customer's latest order. Late-arriving older orders do not overwrite newer ones."""
    orders = read_stream(spark, data_dir, ORDERS)
    return shop_streams.latest_orders(
        orders, folder or scratch_path(spark, "latest-orders")
    ).drain()


def stream_latest_order_changelog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay orders in hourly batches, emitting each update to a customer's latest order and the order it retracts."""
    folder = folder or scratch_path(spark, "latest-order-changelog")
    replay = Replay(
        read_table(spark, data_dir, ORDERS).drop("partition_no"), f"{folder}/input"
    )
    return replay.play(shop_streams.latest_order_changelog(replay.stream, folder))


def stream_customers_by_latest_product(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate customer count and revenue by latest ordered product, reassigning customers who order again."""
    orders = read_stream(spark, data_dir, ORDERS)
    totals = shop_streams.latest_products(
        orders, folder or scratch_path(spark, "latest-products")
    ).drain()
    return totals.selectExpr(
        "product_id", "row_count AS customer_count", "total AS revenue"
    )


def stream_drop_resent_orders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate an at-least-once order stream into a table, keeping the first occurrence of each order."""
    orders = read_stream(spark, data_dir, ORDERS)
    return shop_streams.unique_orders(
        orders, folder or scratch_path(spark, "unique-orders")
    ).drain()
