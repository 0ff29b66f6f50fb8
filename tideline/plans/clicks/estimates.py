"""Approximate traffic metrics that use sketches to avoid shuffling every user ID or delay value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from tideline.functions.times import floor_time, millis_between
from tideline.operators.filters import filter_not_null
from tideline.operators.sketches import distinct_estimate, find_heavy_hitters
from tideline.operators.windows import Measure, aggregate_panes, hop
from tideline.sources.datasets import read_table
from tideline.sources.schemas import CLICKS, ORDERS

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def approx_users_per_hop_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and approximate distinct users (about 1% error) per one-minute window, sliding every 15 seconds."""
    return aggregate_panes(
        read_table(spark, data_dir, CLICKS),
        hop("1 minute", "15 seconds"),
        click_count=Measure(count("*")),
        approx_users=distinct_estimate("user_id"),
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p95, p99 and maximum arrival delay per partition and hour, for choosing a watermark delay."""
    clicks = filter_not_null(read_table(spark, data_dir, CLICKS), "event_time")
    delay_ms = millis_between("event_time", "arrival_time")
    quantiles = percentile_approx(delay_ms, list(_QUANTILES.values()), accuracy=2_000)
    return clicks.groupBy(
        "partition_no", floor_time("arrival_time", "1 hour").alias("arrival_hour")
    ).agg(
        count("*").alias("click_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        F.max(delay_ms).alias("max_ms"),
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find users, pages, customers and products with at least ``share`` of the rows, which would cause partition skew."""
    click_hot_keys = find_heavy_hitters(
        read_table(spark, data_dir, CLICKS), ["user_id", "url"], share, slack=share / 2
    )
    order_hot_keys = find_heavy_hitters(
        read_table(spark, data_dir, ORDERS),
        ["customer_id", "product_id"],
        share,
        slack=share / 2,
    )
    return click_hot_keys.union(order_hot_keys)
