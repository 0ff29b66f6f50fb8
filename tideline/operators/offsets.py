"""Partition statistics, consumer offsets and consumer lag for a stored log.

``log`` always has the ``TOPIC_LOG`` schema. Rows with the same topic, partition and offset are duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    lit,
    map_from_arrays,
    max_by,
    octet_length,
    pmod,
    struct,
    when,
)

from tideline.functions.bitsets import get_bitmap_bucket, count_distinct_in_bucket
from tideline.functions.times import Duration, add_millis, millis_between, to_millis
from tideline.operators.scans import running_max, cumulative_frame
from tideline.operators.slicing import slice_series
from tideline.operators.watermarks import is_late
from tideline.sources.scratch import materialize

PARTITION_COLUMNS = ["topic", "partition_no"]
POSITION_COLUMNS = [*PARTITION_COLUMNS, "log_offset"]

# Maximum number of offsets a single task may have to sort as one group.
_MAX_SPAN = 1_000_000

# Maximum number of partition start offsets pushed down to the log scan, highest first. A join applies the rest.
_MAX_PUSHDOWN_OFFSETS = 128


def summarize_partitions(log: DataFrame, declared_partitions: DataFrame) -> DataFrame:
    """Summarize records, duplicates, offsets, event times and bytes for every declared or non-empty partition."""
    records = log.groupBy(*POSITION_COLUMNS).agg(
        count("*").alias("stored"),
        F.max("record_time").alias("record_time"),
        F.max(octet_length("record_value")).alias("bytes"),
    )
    partition_stats = records.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("record_count"),
        F.sum(col("stored") - 1).alias("copy_count"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.min("record_time").alias("min_event_time"),
        F.max("record_time").alias("max_event_time"),
        F.sum("bytes").alias("value_bytes"),
    )
    declared_df = (
        declared_partitions.select(*PARTITION_COLUMNS)
        .distinct()
        .withColumn("is_declared", lit(True))
    )
    return declared_df.join(partition_stats, PARTITION_COLUMNS, "full").fillna(
        {"is_declared": False, "record_count": 0, "copy_count": 0, "value_bytes": 0}
    )


def _get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the committed ``start_offset`` per consumer group and partition. The latest commit wins, even a rewind."""
    return commits.groupBy("reader_group", *PARTITION_COLUMNS).agg(
        max_by("next_offset", "commit_no").alias("start_offset")
    )


def _resolve_start_offsets(commits: DataFrame, partitions: DataFrame) -> DataFrame:
    """Resolve each consumer group's ``start_offset`` in the ``partitions`` of its topics; null means earliest."""
    subscriptions = commits.select("reader_group", "topic").distinct()
    assignments = subscriptions.join(
        partitions.select(*PARTITION_COLUMNS).distinct(), "topic"
    )
    return materialize(
        assignments.join(
            _get_committed_offsets(commits),
            ["reader_group", *PARTITION_COLUMNS],
            "left",
        ),
        "start-offsets",
    )


def _is_unread() -> Column:
    return col("start_offset").isNull() | (col("log_offset") >= col("start_offset"))


def unread_records(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the records each ``reader_group`` would consume if it resumed now.

    The log is scanned once. Predicate pushdown skips unsubscribed topics and records that every group has consumed.
    """
    start_offsets = _resolve_start_offsets(commits, commits)
    subscriptions = start_offsets.select("reader_group", "topic").distinct()
    min_offsets = start_offsets.groupBy(*PARTITION_COLUMNS).agg(
        F.min(struct("start_offset"))["start_offset"].alias("start_offset")
    )
    filtered_log = log.filter(
        col("topic").isin(
            [topic for (topic,) in start_offsets.select("topic").distinct().collect()]
        )
    )
    for topic, partition_no, offset in (
        min_offsets.dropna().orderBy(desc("start_offset")).take(_MAX_PUSHDOWN_OFFSETS)
    ):
        is_other_partition = (col("topic") != topic) | (
            col("partition_no") != partition_no
        )
        filtered_log = filtered_log.filter(
            is_other_partition | (col("log_offset") >= offset)
        )
    candidates = (
        filtered_log.distinct()
        .join(subscriptions, "topic")
        .join(start_offsets, ["reader_group", *PARTITION_COLUMNS], "left")
    )
    return candidates.filter(_is_unread()).select("reader_group", *log.columns)


def compute_consumer_lag(
    log: DataFrame, commits: DataFrame, declared_partitions: DataFrame
) -> DataFrame:
    """Compute ``start_offset``, ``unread_records`` and event-time ``lag_ms`` per group and declared partition."""
    start_offsets = _resolve_start_offsets(commits, declared_partitions)
    assignment_keys = ["reader_group", *PARTITION_COLUMNS]
    unread_offset = when(_is_unread(), col("log_offset"))
    bucket_stats = (
        log.join(start_offsets, PARTITION_COLUMNS)
        .groupBy(*assignment_keys, get_bitmap_bucket(unread_offset))
        .agg(
            count_distinct_in_bucket(unread_offset).alias("unread_records"),
            F.min(when(_is_unread(), col("record_time"))).alias("oldest_time"),
            F.max("record_time").alias("head_time"),
        )
    )
    lag_df = bucket_stats.groupBy(*assignment_keys).agg(
        F.sum("unread_records").alias("unread_records"),
        millis_between(F.min("oldest_time"), F.max("head_time")).alias("lag_ms"),
    )
    return start_offsets.join(lag_df, assignment_keys, "left").fillna(
        {"unread_records": 0}
    )


def _offset_bucket(size: int) -> Column:
    return col("log_offset") - pmod("log_offset", lit(size))


def compute_late_rates_by_offset(
    log: DataFrame, delays: Mapping[str, Duration], tick_sizes: Sequence[int]
) -> DataFrame:
    """Compute the percentage of late records per topic in ``delays`` and consumer batch size (``offsets_per_tick``).

    A log has no arrival times, but its offsets give the arrival order. Each partition has its own watermark, which
    advances whenever the offset reaches a multiple of the tick size. A live consumer reads a few offsets per tick,
    while a backlog replay reads thousands, which masks most out-of-order records. Malformed records are included.

    Each partition is sorted in offset spans aligned to every tick size. A span needs only the maximum
    event time of the preceding spans, so a hot partition is spread over as many tasks as it has spans.
    """
    sizes = sorted(set(tick_sizes))
    if not sizes or sizes[0] < 1 or math.lcm(*sizes) > _MAX_SPAN:
        raise ValueError(
            f"expected positive tick sizes with a common multiple of at most {_MAX_SPAN}, got {sizes}"
        )
    span_keys = [*PARTITION_COLUMNS, "span"]
    records = log.filter(col("topic").isin(list(delays))).select(
        *POSITION_COLUMNS, "record_time", _offset_bucket(math.lcm(*sizes)).alias("span")
    )
    span_max_times = records.groupBy(*span_keys).agg(F.max("record_time").alias("peak"))
    prior_max_times = slice_series(span_max_times, "span", PARTITION_COLUMNS).scan(
        inherited=running_max("peak", inclusive=False)
    )

    span_window = cumulative_frame(
        Window.partitionBy(*span_keys).orderBy("log_offset"), inclusive=False
    )
    high_water_df = records.distinct().join(
        materialize(prior_max_times.drop("peak"), "span-marks"), span_keys
    )
    high_water_df = high_water_df.withColumn(
        "high_mark", greatest("inherited", F.max("record_time").over(span_window))
    )
    delay_by_topic = map_from_arrays(
        lit(list(delays)), lit([to_millis(delay) for delay in delays.values()])
    )

    def build_late_flag(size: int) -> Column:
        high_water_mark = first("high_mark").over(
            Window.partitionBy(*span_keys, _offset_bucket(size)).orderBy("log_offset")
        )
        return is_late(
            add_millis(high_water_mark, -delay_by_topic[col("topic")]), "record_time"
        ).alias(f"late_{size}")

    late_counts = array(*[count_if(f"late_{size}") for size in sizes])
    topic_counts = (
        high_water_df.select("topic", *map(build_late_flag, sizes))
        .groupBy("topic")
        .agg(
            count("*").alias("total"),
            map_from_arrays(lit(sizes), late_counts).alias("late"),
        )
    )
    return topic_counts.select(
        "topic", "total", explode("late").alias("size", "count")
    ).select(
        "topic",
        col("size").cast("long").alias("offsets_per_tick"),
        col("total").alias("total_records"),
        col("count").alias("late_records"),
        (100 * col("count") / col("total")).alias("late_percent"),
    )
