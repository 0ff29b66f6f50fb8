"""Order jobs that write and maintain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.jobs.hourly_loads import LatestOrders, MinuteTotals
from tideline.jobs.order_analytics import write_order_analytics
from tideline.sources.datasets import read_table, table_path
from tideline.sources.schemas import ORDERS
from tideline.sources.scratch import scratch_path


def run_order_analytics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the eight standard order analytics tables and return their row counts."""
    orders = spark.read.parquet(table_path(data_dir, ORDERS))
    return write_order_analytics(
        orders, folder or scratch_path(spark, "order-analytics")
    )


def merge_latest_orders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each customer's latest order into a table, with one incremental load per arrival hour."""
    table = LatestOrders(spark, folder or scratch_path(spark, "latest-orders"))
    return table.apply_all(read_table(spark, data_dir, ORDERS))


def backfill_late_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build per-minute product totals from hourly loads, backfilling earlier windows as late orders arrive."""
    table = MinuteTotals(spark, folder or scratch_path(spark, "minute-totals"))
    return table.apply_all(read_table(spark, data_dir, ORDERS))
