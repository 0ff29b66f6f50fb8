"""Monitor the partitions of running streams: track their watermarks and detect idle partitions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    lit,
    row_number,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tideline.functions.times import (
    Duration,
    timestamp_literal,
    subtract_duration,
    to_millis,
)
from tideline.operators.offsets import PARTITION_COLUMNS
from tideline.operators.partitions import (
    CHECK_INTERVAL,
    PartitionState,
    find_idle_periods,
    observe_partitions,
    init_partition_states,
)
from tideline.sources.schemas import EventSource
from tideline.sources.tables import AppendTable, KeyedTable
from tideline.streaming.job import StreamJob
from tideline.streaming.sinks import for_each_batch, output_path

_PROGRESS_SCHEMA = (
    "topic string, partition_no bigint, row_count bigint, "
    "partition_wm timestamp, topic_wm timestamp, is_slowest boolean"
)
_ALERT_SCHEMA = "partition_no bigint, alert string, alert_time timestamp"


def track_partition_watermarks(
    streams: Sequence[tuple[EventSource, DataFrame]],
    folder: str,
    declared_partitions: DataFrame,
) -> StreamJob:
    """Maintain one row per declared partition of the streams' topics, including empty partitions.

    Each row has the partition's ``row_count`` and ``partition_wm``, the ``topic_wm`` (the minimum across the
    topic, null while any is null) and an ``is_slowest`` flag. The output table is the job's only state.
    """
    watermarked_streams = [
        stream.select(
            lit(source.topic).alias("topic"),
            "partition_no",
            subtract_duration("event_time", source.delay).alias("wm"),
        )
        for source, stream in streams
    ]
    events = reduce(DataFrame.union, watermarked_streams)
    partitions_df = (
        declared_partitions.filter(
            col("topic").isin([source.topic for source, _ in streams])
        )
        .select(*PARTITION_COLUMNS)
        .distinct()
    )
    table = KeyedTable(
        declared_partitions.sparkSession,
        output_path(folder),
        PARTITION_COLUMNS,
        StructType.fromDDL(_PROGRESS_SCHEMA),
    )
    slowest_first = Window.partitionBy("topic").orderBy("partition_wm", "partition_no")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats_df = batch_df.groupBy(*PARTITION_COLUMNS).agg(
            count("*").alias("added"), F.max("wm").alias("wm")
        )
        progress_df = table.with_stored(
            partitions_df.join(batch_stats_df, PARTITION_COLUMNS, "left")
        ).withColumns(
            {
                "row_count": zeroifnull("stored.row_count") + zeroifnull("added"),
                "partition_wm": greatest("stored.partition_wm", "wm"),
            }
        )
        window_exprs = {
            "topic_wm": first("partition_wm").over(slowest_first),
            "is_slowest": row_number().over(slowest_first) == 1,
        }
        table.upsert(batch_id, progress_df.withColumns(window_exprs))

    return for_each_batch(events, folder, table, process_batch)


def with_heartbeat(stream: DataFrame, heartbeat: DataFrame | None) -> DataFrame:
    """Add heartbeat rows with a null partition to advance the arrival-time clock, which otherwise stalls without input.

    ``heartbeat`` is any stream with an ``arrival_time``, such as ``stream_arrivals``.
    """
    if heartbeat is None:
        return stream
    return stream.unionByName(
        heartbeat.select("arrival_time"), allowMissingColumns=True
    )


def alert_on_idle_partitions(
    stream: DataFrame,
    folder: str,
    partitions: Sequence[int],
    timeout: Duration,
    heartbeat: DataFrame | None = None,
) -> StreamJob:
    """Append an ``idle`` alert when a partition receives no rows for ``timeout``, and ``resumed`` when rows arrive again.

    The clock is the latest ``arrival_time`` seen, so a replay raises the same alerts as the live run,
    regardless of batch boundaries. To be alerted when the whole topic goes idle, see :func:`with_heartbeat`.
    """
    if to_millis(timeout) < to_millis(CHECK_INTERVAL):
        raise ValueError(
            f"the timeout must be at least {CHECK_INTERVAL}, got {timeout}"
        )
    arrivals = with_heartbeat(
        stream.select("partition_no", "arrival_time", "event_time"), heartbeat
    )
    output = AppendTable(
        stream.sparkSession, output_path(folder), StructType.fromDDL(_ALERT_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = output.notes(batch_id)
        clock = timestamp_literal(metadata.get("clock"))
        # Clamp arrival times to the clock, which may have advanced while a row was in flight.
        clamped_df = batch_df.withColumn(
            "arrival_time", greatest("arrival_time", clock)
        )
        first_arrival, now = clamped_df.agg(
            unix_millis(F.min("arrival_time")), unix_millis(F.max("arrival_time"))
        ).first()
        if now is None:
            return
        prev_states = [
            PartitionState(*saved) for saved in metadata.get("standings", [])
        ] or init_partition_states(partitions, first_arrival)
        progress = observe_partitions(
            clamped_df, partitions, earlier=prev_states, now=now
        )
        is_newly_idle = coalesce(col("idle_from") > clock, lit(True))
        transitions_df = find_idle_periods(progress, [timeout]).select(
            "partition_no",
            when(is_newly_idle, col("idle_from")).alias("idle"),
            col("idle_until").alias("resumed"),
        )
        alerts_df = transitions_df.unpivot(
            "partition_no", None, "alert", "alert_time"
        ).dropna()
        output.append(batch_id, alerts_df, clock=now, standings=progress.standings())

    return for_each_batch(arrivals, folder, output, process_batch, reuse=True)
