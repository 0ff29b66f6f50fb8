"""Synthetic order and click generators for demos and load tests.

Payloads are seeded by ``seq``, so they are deterministic across runs. They can be added to any batch or
streaming DataFrame of arrivals: fixed-rate, live, or taken from real traffic with its bursts and gaps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, get, lit

from tideline.functions.draws import random_integer, random_uuid
from tideline.functions.times import add_millis, floor_time

# Demo shop settings: event rate, and inclusive ranges for IDs and prices in cents.
EVENTS_PER_SECOND = 50
CUSTOMER_ID_RANGE = (3000, 3500)
PRODUCT_ID_RANGE = (1000, 1100)
PRICE_CENTS_RANGE = (1000, 10000)
USER_ID_RANGE = (1, 100)
PAGES = (
    "/",
    "/search",
    "/offers",
    "/product",
    "/reviews",
    "/basket",
    "/checkout",
    "/account",
    "/orders",
    "/help",
)


def generate_arrivals(
    spark: SparkSession, count: int, start: datetime, rate: float = EVENTS_PER_SECOND
) -> DataFrame:
    """Generate ``count`` evenly spaced arrivals at ``rate`` per second, beginning at ``start``."""
    return _select_arrival_columns(
        spark.range(count), "id", add_millis(lit(start), floor(col("id") * 1000 / rate))
    )


def stream_arrivals(spark: SparkSession, rate: int = EVENTS_PER_SECOND) -> DataFrame:
    """Generate an unbounded stream of ``rate`` arrivals per second with wall-clock timestamps."""
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    return _select_arrival_columns(
        rate_df, "value", floor_time("timestamp", "1 millisecond")
    )


def _select_arrival_columns(
    df: DataFrame, seq_col: str, timestamp: Column
) -> DataFrame:
    return df.select(
        col(seq_col).alias("seq"),
        timestamp.alias("event_time"),
        timestamp.alias("arrival_time"),
    )


def _random_between(bounds: tuple[int, int], salt: str) -> Column:
    low, high = bounds
    return low + random_integer(col("seq"), high - low + 1, salt)


def with_order_payload(arrivals: DataFrame) -> DataFrame:
    """Add an order ID and a uniformly sampled customer, product and price to each arrival."""
    return arrivals.withColumns(
        {
            "order_id": random_uuid(col("seq"), "order"),
            "customer_id": _random_between(CUSTOMER_ID_RANGE, "customer"),
            "product_id": _random_between(PRODUCT_ID_RANGE, "product").cast("string"),
            "price": _random_between(PRICE_CENTS_RANGE, "price") / 100,
        }
    )


def with_click_payload(arrivals: DataFrame, pages: Sequence[str] = PAGES) -> DataFrame:
    """Add a click ID and a uniformly sampled user and page to each arrival."""
    return arrivals.withColumns(
        {
            "click_id": random_uuid(col("seq"), "click"),
            "user_id": _random_between(USER_ID_RANGE, "user"),
            "url": get(
                lit(list(pages)),
                _random_between((0, len(pages) - 1), "page").cast("int"),
            ),
        }
    )
