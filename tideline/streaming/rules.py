"""Watermark strategies that determine how far a stream's event time has advanced after each batch.

Sorts, row comparisons, joins and window aggregations all wait for a watermark, and each accepts any strategy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_millis

from tideline.functions.times import (
    Duration,
    timestamp_literal,
    max_epoch_millis,
    to_millis,
)
from tideline.operators.partitions import (
    PartitionState,
    observe_partitions,
    with_topic_watermark,
)
from tideline.sources.scratch import materialize, materialize_partitioned
from tideline.streaming.partitions import with_heartbeat
from tideline.streaming.watermarks import next_watermark

# Strategy state persisted between batches. "watermark" is in epoch milliseconds, and initially missing or None.
# A strategy may add "provisional": the watermark that will apply if no more rows arrive.
Progress = dict[str, Any]

INPUT = "input"


class WatermarkStrategy(Protocol):
    """Determines how far event time has advanced."""

    def watch(self, stream: DataFrame) -> DataFrame:
        """Return the stream whose batches must be passed to :meth:`advance`."""
        return stream

    def advance(
        self, batch_df: DataFrame, state: Progress
    ) -> tuple[DataFrame, Progress]:
        """Return the batch with a ``wm`` column (each row's watermark on arrival) and the updated state."""

    def reusable(
        self,
        watermarked_df: DataFrame,
        partition_by: str | None = None,
        num_partitions: int = 1,
    ) -> DataFrame:
        """Prepare the rows from :meth:`advance` for repeated reads. Most strategies rely on the batch being cached.

        Set ``partition_by`` if each read filters that column to one of its ``num_partitions`` distinct values.
        """
        return watermarked_df


@dataclass(frozen=True)
class BoundedDelayStrategy(WatermarkStrategy):
    """After each batch, sets the watermark to the maximum event time seen so far minus ``delay``."""

    delay: Duration

    def advance(
        self, batch_df: DataFrame, state: Progress
    ) -> tuple[DataFrame, Progress]:
        watermark = state.get("watermark")
        new_watermark = batch_df.agg(next_watermark(watermark, self.delay)).first()[0]
        return batch_df.withColumn("wm", timestamp_literal(watermark)), {
            "watermark": new_watermark
        }


@dataclass(frozen=True)
class PerInputStrategy(WatermarkStrategy):
    """Tracks a watermark for each :func:`union_streams` input, using its entry in ``delays``, and takes the minimum.

    All are persisted, whereas Spark keeps only the minimum across restarts, so the watermark still advances if only
    the slower input has new data. An input with no timestamped rows yet holds the watermark back.
    """

    delays: Mapping[str, Duration]

    def advance(
        self, batch_df: DataFrame, state: Progress
    ) -> tuple[DataFrame, Progress]:
        batch_max_times = dict(
            batch_df.groupBy(INPUT).agg(unix_millis(F.max("event_time"))).collect()
        )
        max_times = {
            name: max_epoch_millis(
                state.get("latest", {}).get(name), batch_max_times.get(name)
            )
            for name in self.delays
        }
        watermarks = [
            time - to_millis(self.delays[name])
            for name, time in max_times.items()
            if time is not None
        ]
        new_state = {
            "watermark": min(watermarks) if len(watermarks) == len(max_times) else None,
            "latest": max_times,
        }
        return (
            batch_df.withColumn("wm", timestamp_literal(state.get("watermark"))),
            new_state,
        )


@dataclass(frozen=True)
class PerPartitionStrategy(WatermarkStrategy):
    """Takes the minimum watermark across the declared ``partitions``, ignoring idle ones.

    The watermark is evaluated after every second of arrival time, even within a batch. The value for a batch's
    last second is provisional until the clock passes it, so batch boundaries can fall at any row.
    An ``idle_timeout`` of 0 disables idle detection, so an empty partition stalls the watermark. With a
    ``heartbeat`` (see :func:`with_heartbeat`), the clock advances and the timeout expires even while the whole
    topic is idle. Rows must have ``partition_no`` and ``arrival_time``.
    """

    delay: Duration
    partitions: Sequence[int]
    idle_timeout: Duration
    heartbeat: DataFrame | None = None

    def watch(self, stream: DataFrame) -> DataFrame:
        return with_heartbeat(stream, self.heartbeat)

    def advance(
        self, batch_df: DataFrame, state: Progress
    ) -> tuple[DataFrame, Progress]:
        prev_partition_states = [
            PartitionState(*saved) for saved in state.get("standings", [])
        ]
        now = state.get("now")
        if self.heartbeat is not None:
            now = max_epoch_millis(
                now, batch_df.agg(unix_millis(F.max("arrival_time"))).first()[0]
            )
        progress = observe_partitions(
            batch_df, self.partitions, earlier=prev_partition_states, now=now
        )
        pending_check = progress.unfinished_check()
        prev_pending_check = state.get("unfinished_check")
        watermark = state.get("watermark")
        provisional_wm = state.get("provisional")
        if (
            None not in (prev_pending_check, progress.first_arrival)
            and progress.first_arrival < prev_pending_check
        ):
            # More rows arrived in the previous batch's last second, so recompute its provisional watermark.
            provisional_wm = None
        elif pending_check != prev_pending_check:
            watermark = max_epoch_millis(watermark, provisional_wm)
        watermarked_df, batch_end_wm, confirmed_wm = with_topic_watermark(
            progress, self.delay, self.idle_timeout
        )
        new_state = {
            "watermark": max_epoch_millis(watermark, confirmed_wm),
            "provisional": max_epoch_millis(watermark, provisional_wm, batch_end_wm),
            "unfinished_check": pending_check,
            "standings": progress.standings(),
            "now": now,
        }
        return (
            watermarked_df.withColumn(
                "wm", greatest("wm", timestamp_literal(watermark))
            ),
            new_state,
        )

    def reusable(
        self,
        watermarked_df: DataFrame,
        partition_by: str | None = None,
        num_partitions: int = 1,
    ) -> DataFrame:
        # Materialize to avoid recomputing the watermark join on every read.
        if partition_by is None:
            return materialize(watermarked_df, "tagged")
        return materialize_partitioned(
            watermarked_df, "tagged", partition_by, num_partitions
        )


@dataclass(frozen=True)
class RowFilterStrategy(WatermarkStrategy):
    """Emits only rows that match ``condition``, while all rows advance the watermark defined by ``delay``.

    Filtering the stream first would leave an inactive key's last rows buffered until its next row arrives.
    """

    condition: Column
    delay: Duration | WatermarkStrategy

    def watch(self, stream: DataFrame) -> DataFrame:
        return as_watermark_strategy(self.delay).watch(stream)

    def advance(
        self, batch_df: DataFrame, state: Progress
    ) -> tuple[DataFrame, Progress]:
        watermarked_df, new_state = as_watermark_strategy(self.delay).advance(
            batch_df, state
        )
        return watermarked_df.filter(self.condition), new_state

    def reusable(
        self,
        watermarked_df: DataFrame,
        partition_by: str | None = None,
        num_partitions: int = 1,
    ) -> DataFrame:
        return as_watermark_strategy(self.delay).reusable(
            watermarked_df, partition_by, num_partitions
        )


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, tagging each row with its stream's name in ``INPUT``. Missing columns are filled with nulls."""
    tagged_streams = [
        stream.withColumn(INPUT, lit(name)) for name, stream in streams.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )


def provisional_watermark(state: Progress) -> int | None:
    """Return the watermark that will apply if no more rows arrive, or None if it is not ahead of the current one."""
    return (
        None
        if state.get("provisional") == state.get("watermark")
        else state.get("provisional")
    )


def as_watermark_strategy(delay: Duration | WatermarkStrategy) -> WatermarkStrategy:
    """Wrap a duration in a :class:`BoundedDelayStrategy`, or return an existing strategy unchanged."""
    return BoundedDelayStrategy(delay) if isinstance(delay, Duration) else delay
