"""Evaluate candidate record keys and audit how keys are distributed across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators.routing import (
    summarize_key_distribution,
    simulate_partition_loads,
)
from tideline.sources.datasets import read_table
from tideline.sources.schemas import KEYED_CLICKS, TOPIC_LOG


def partition_key_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report empty partitions and peak load with each keyed-click field as record key, for 2 to 96 partitions."""
    clicks = read_table(spark, data_dir, KEYED_CLICKS)
    return simulate_partition_loads(
        clicks, KEYED_CLICKS, KEYED_CLICKS.payload.names, [2, 6, 24, 96]
    )


def log_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's key count, the size of its hottest key and the number of keys split across partitions."""
    return summarize_key_distribution(read_table(spark, data_dir, TOPIC_LOG))
