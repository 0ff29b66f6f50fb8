"""Window assignment, windowed aggregations and trends for orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    inline,
    lag,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from tideline.functions.times import floor_time, period_number
from tideline.jobs.order_analytics import (
    COUNT_WINDOW,
    CUMULATING_WINDOW,
    TUMBLING_WINDOW,
    HOPPING_WINDOW,
    count_changes,
    window_counts,
)
from tideline.operators.changes import count_revisions, find_traffic_gaps
from tideline.operators.dedup import deduplicate_events
from tideline.operators.filters import filter_not_null
from tideline.operators.windows import (
    Measure,
    Windows,
    aggregate_open_windows,
    aggregate_panes,
    assign_windows,
    top_n_per_window,
)
from tideline.sources.datasets import read_table
from tideline.sources.schemas import ORDERS

_TRAILING_MINUTES = 10
_SURGE_FACTOR = 3
_SURGE_MIN_ORDERS = 5


def _read_windowed_orders(
    windows: Windows, spark: SparkSession, data_dir: str
) -> DataFrame:
    orders = read_table(spark, data_dir, ORDERS).select(
        "seq", "customer_id", "product_id", "event_time"
    )
    return assign_windows(orders, windows)


def _aggregate_product_totals(
    windows: Windows, spark: SparkSession, data_dir: str
) -> DataFrame:
    orders = read_table(spark, data_dir, ORDERS)
    return aggregate_panes(
        orders,
        windows,
        ["product_id"],
        order_count=Measure(count("*")),
        revenue=Measure(F.sum("price")),
    )


def tumble_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to its one-minute tumbling window."""
    return _read_windowed_orders(TUMBLING_WINDOW, spark, data_dir)


def hop_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to its four hopping windows (one-minute size, 15-second slide)."""
    return _read_windowed_orders(HOPPING_WINDOW, spark, data_dir)


def cumulate_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to the cumulating windows that contain it (15-second step, up to one minute)."""
    return _read_windowed_orders(CUMULATING_WINDOW, spark, data_dir)


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per five-second window, including all late arrivals."""
    return window_counts(read_table(spark, data_dir, ORDERS))


def hop_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and revenue per product and hopping window (one-minute size, 15-second slide)."""
    return _aggregate_product_totals(HOPPING_WINDOW, spark, data_dir)


def cumulate_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and revenue per product and cumulating window (15-second step, up to one minute)."""
    return _aggregate_product_totals(CUMULATING_WINDOW, spark, data_dir)


def top_products_per_window(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products by order count per hopping window, breaking ties by lowest product ID."""
    orders = filter_not_null(read_table(spark, data_dir, ORDERS), "product_id")
    counts = aggregate_panes(
        orders, HOPPING_WINDOW, ["product_id"], order_count=Measure(count("*"))
    )
    ranked = top_n_per_window(
        counts, top_n, [desc("order_count"), asc("product_id")], "product_rank"
    )
    return ranked.select("window_start", "product_rank", "product_id", "order_count")


def window_count_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per second, with the change from the previous non-empty window."""
    return count_changes(read_table(spark, data_dir, ORDERS))


def window_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each five-second window count, to show how long results take to stabilize."""
    revisions = count_revisions(read_table(spark, data_dir, ORDERS), COUNT_WINDOW)
    return revisions.withColumnRenamed("row_count", "order_count")


def order_traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five-second windows with no orders, which a windowed count omits."""
    return find_traffic_gaps(read_table(spark, data_dir, ORDERS), COUNT_WINDOW)


def window_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order counts by minute, hour and UTC day, with the peak second of each period."""
    counts_per_second = aggregate_open_windows(
        read_table(spark, data_dir, ORDERS), "1 second", orders=count("*")
    )
    grains = [
        struct(
            lit(grain).alias("grain"),
            floor_time("window_start", f"1 {grain}").alias("window_start"),
        )
        for grain in ("minute", "hour", "day")
    ]
    return (
        counts_per_second.select(
            col("window_start").alias("second"), "orders", inline(array(*grains))
        )
        .groupBy("grain", "window_start")
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("active_seconds"),
            F.max("orders").alias("peak_count"),
            min_by("second", struct(-col("orders"), "second")).alias("peak_second"),
        )
    )


def revenue_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated order count and revenue per minute, with the number of duplicates dropped."""
    orders = filter_not_null(read_table(spark, data_dir, ORDERS), "event_time").select(
        "order_id", "seq", "price", "event_time"
    )
    return aggregate_open_windows(
        deduplicate_events(orders, "order_id", copies=count("*")),
        "1 minute",
        order_count=count("*"),
        revenue=F.sum("price"),
        resend_count=F.sum(col("copies") - 1),
    )


def product_demand_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track per-minute order counts by product, flagging surges above three times the trailing ten-minute mean.

    The window functions run on one row per product and minute, so hot products do not cause skew.
    """
    orders = read_table(spark, data_dir, ORDERS)
    counts = aggregate_open_windows(
        orders, "1 minute", ["product_id"], order_count=count("*")
    )
    product_window = Window.partitionBy("product_id").orderBy("minute")
    order_count = col("order_count")
    previous_count = lag(order_count).over(product_window)
    trailing_count = zeroifnull(
        F.sum(order_count).over(product_window.rangeBetween(-_TRAILING_MINUTES, -1))
    )
    is_surge = (order_count >= _SURGE_MIN_ORDERS) & (
        order_count * _TRAILING_MINUTES > trailing_count * _SURGE_FACTOR
    )
    return counts.withColumn(
        "minute", period_number("window_start", "1 minute")
    ).select(
        *counts.columns,
        previous_count.alias("previous_count"),
        (order_count - previous_count).alias("diff"),
        trailing_count.alias("trailing_count"),
        is_surge.alias("is_surge"),
    )
