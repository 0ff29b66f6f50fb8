"""Analyze how record keys are distributed across the partitions of a topic.

A partition that receives no keys blocks the watermark until it is marked idle, and a key split across
partitions loses its ordering guarantee. These operators predict empty partitions and detect split keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, pmod, when

from tideline.functions.bitsets import get_bitmap_bucket, count_distinct_in_bucket
from tideline.operators.filters import filter_not_null
from tideline.operators.offsets import PARTITION_COLUMNS
from tideline.sources.records import routing_hash
from tideline.sources.schemas import EventSource


def simulate_partition_loads(
    df: DataFrame,
    source: EventSource,
    keys: Sequence[str],
    partition_counts: Sequence[int],
) -> DataFrame:
    """Simulate publishing ``df`` to a Parquet log for each ``key_name`` and ``partition_count``.

    Returns the number of ``empty_partitions``, the largest partition's row count (``largest_rows``), and its
    ratio to the mean partition size (``overload``). A broker uses a different hash, so different keys collide
    there, but skew from a hot or low-cardinality key shows up either way.

    Each row is counted once per key, bucketed by its hash modulo the least common multiple of
    ``partition_counts``. The resulting table is small and determines the partition for every count.
    """
    if not partition_counts or min(partition_counts) < 1:
        raise ValueError(
            f"expected positive partition counts, got {list(partition_counts)}"
        )
    hash_buckets = [
        pmod(
            routing_hash(replace(source, key=key)), lit(math.lcm(*partition_counts))
        ).alias(key)
        for key in keys
    ]
    partition_loads = (
        df.select(*hash_buckets)
        .unpivot([], list(keys), "key_name", "slot")
        .groupBy("key_name", "slot")
        .count()
        .withColumn(
            "partition_count",
            explode(lit(sorted(set(partition_counts))).cast("array<long>")),
        )
        .groupBy("key_name", "partition_count", pmod("slot", "partition_count"))
        .agg(F.sum("count").alias("load"))
    )
    return partition_loads.groupBy("key_name", "partition_count").agg(
        (col("partition_count") - count("*")).alias("empty_partitions"),
        F.max("load").alias("largest_rows"),
        (F.max("load") / F.sum("load") * col("partition_count")).alias("overload"),
    )


def summarize_key_distribution(log: DataFrame) -> DataFrame:
    """Count keys and their records per keyed topic, both overall and for keys split across partitions.

    Duplicate records count once. A hot key is pre-aggregated to one row per 64 offsets before the shuffle.
    """
    offset = col("log_offset")
    key_stats = (
        filter_not_null(log, "record_key")
        .groupBy(*PARTITION_COLUMNS, "record_key", get_bitmap_bucket(offset))
        .agg(count_distinct_in_bucket(offset).alias("records"))
        .groupBy("topic", "record_key")
        .agg(
            F.sum("records").alias("records"),
            (F.min("partition_no") < F.max("partition_no")).alias("is_split"),
        )
    )
    return key_stats.groupBy("topic").agg(
        count("*").alias("key_count"),
        F.sum("records").alias("keyed_records"),
        F.max("records").alias("largest_key_records"),
        count_if("is_split").alias("split_keys"),
        F.sum(when(col("is_split"), col("records")).otherwise(0)).alias(
            "split_records"
        ),
    )
