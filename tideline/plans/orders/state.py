"""Estimate state size and retention requirements for the order jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.times import floor_time, millis_to_seconds
from tideline.jobs.order_analytics import HOPPING_WINDOW
from tideline.operators.state import count_missed_duplicates, compute_window_state_size
from tideline.sources.datasets import read_table
from tideline.sources.schemas import ORDERS


def window_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak state size per minute for hopping-window product totals, with and without state eviction."""
    state_sizes = compute_window_state_size(
        read_table(spark, data_dir, ORDERS),
        HOPPING_WINDOW,
        ORDERS.delay,
        ["product_id"],
    )
    return state_sizes.groupBy(
        floor_time("tick_start", "1 minute").alias("arrival_minute")
    ).agg(
        F.max("final_entries").alias("final_entries"),
        F.max("updating_entries").alias("updating_entries"),
    )


def resend_retention_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate orders that deduplication would miss with state retention of one second to one day."""
    retentions = ["1 second", "10 seconds", "1 minute", "10 minutes", "1 hour", "1 day"]
    missed_counts = count_missed_duplicates(
        read_table(spark, data_dir, ORDERS), "order_id", retentions
    )
    return missed_counts.select(
        millis_to_seconds("retention_ms").alias("retention_seconds"),
        "resend_count",
        "missed_count",
    )
