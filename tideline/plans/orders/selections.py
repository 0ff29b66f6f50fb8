"""Filter orders by product or customer, or select one order per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideline.jobs.order_analytics import first_orders, latest_orders
from tideline.operators.dedup import get_latest_revisions
from tideline.operators.filters import filter_not_null
from tideline.sources.datasets import read_table
from tideline.sources.schemas import ORDERS


def orders_of_product(
    spark: SparkSession, data_dir: str, product_id: str = "1000"
) -> DataFrame:
    """Return the orders for one product, comparing IDs as strings."""
    orders = read_table(spark, data_dir, ORDERS).filter(col("product_id") == product_id)
    return orders.select(
        "seq", *ORDERS.payload.names, col("event_time").alias("order_time")
    )


def orders_of_customer_range(
    spark: SparkSession, data_dir: str, upper_bound: int = 3005
) -> DataFrame:
    """Return the orders with a customer ID less than ``upper_bound``."""
    orders = read_table(spark, data_dir, ORDERS).filter(
        col("customer_id") < upper_bound
    )
    return orders.select("seq", *ORDERS.payload.names, "event_time")


def first_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest order by event time."""
    return first_orders(read_table(spark, data_dir, ORDERS))


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest order by event time."""
    return latest_orders(read_table(spark, data_dir, ORDERS))


def latest_order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of each customer's latest order, including the order that each update retracts."""
    orders = filter_not_null(read_table(spark, data_dir, ORDERS), "event_time")
    changes = get_latest_revisions(orders, ["customer_id"])
    return changes.select(
        "seq",
        *ORDERS.payload.names,
        "event_time",
        col("replaced.seq").alias("replaced_seq"),
    )
