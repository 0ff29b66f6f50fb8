"""Track event-time progress across the partitions of a topic.

A topic's watermark follows its slowest partition, so one empty partition blocks it indefinitely
unless an idle timeout excludes that partition. Progress is evaluated in *checks*: one at the end
of every non-empty ``arrival_time`` interval, covering only the rows that arrived before it.

Rows are pre-aggregated per partition and check, so a hot partition costs no more than any steadily active one.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tideline.functions.times import (
    Duration,
    add_millis,
    explode_durations,
    floor_time,
    timestamp_literal,
    max_epoch_millis,
    millis_between,
    subtract_duration,
    add_duration,
    to_positive_millis,
    to_millis,
)
from tideline.operators.scans import following, remaining_min, running_max
from tideline.operators.slicing import (
    SlicedRows,
    fits_single_slice,
    single_slice,
    slice_series,
)
from tideline.operators.watermarks import TICK_INTERVAL, is_late
from tideline.sources.scratch import materialize

CHECK_INTERVAL = "1 second"

# Sentinel timestamp in epoch milliseconds, later than any check.
_MAX_TIME_MILLIS = 2**53


class PartitionState(NamedTuple):
    """When a partition was last heard from and how far it has come, in epoch milliseconds."""

    partition_no: int
    last_arrival: int
    max_event_time: int | None = None


def init_partition_states(
    partitions: Sequence[int], start_ms: int | None
) -> list[PartitionState]:
    """Initialize each partition as inactive since ``start_ms``. Return no states if observation has not started."""
    return (
        []
        if start_ms is None
        else [
            PartitionState(partition_no, start_ms)
            for partition_no in sorted(set(partitions))
        ]
    )


def _last_arrival(states: Sequence[PartitionState]) -> int | None:
    return max((state.last_arrival for state in states), default=None)


@dataclass(frozen=True)
class PartitionProgress:
    """A topic's per-partition progress over an observation period. Build it with :func:`observe_partitions`.

    ``rows`` carry the ``check_time`` of the first check that covers them, ``arrivals`` has one row per partition
    and check, and ``opening`` and ``closing`` are the initial and final partition states. If ``now`` is set
    (in epoch milliseconds), the period extends to that time and empty intervals are checked too.
    ``is_short`` is true if ``arrivals`` was counted and fits in one task, as it does for a live micro-batch.
    """

    rows: DataFrame
    arrivals: DataFrame
    opening: Sequence[PartitionState]
    closing: Sequence[PartitionState]
    interval: Duration
    now: int | None
    first_arrival: int | None
    is_short: bool

    def series(self, df: DataFrame, keys: Sequence[str] = ()) -> SlicedRows:
        """Slice a DataFrame derived from ``arrivals``, with one row per key and check, for a time-ordered scan."""
        if self.is_short:
            return single_slice(df, "check_time", keys)
        return slice_series(materialize(df, "checks"), "check_time", keys)

    def by_partition(self, *extra_steps: DataFrame) -> SlicedRows:
        """Slice the union of :meth:`steps` and ``extra_steps`` for a per-partition scan."""
        steps = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            extra_steps,
            self.steps(),
        )
        return (single_slice if self.is_short else slice_series)(
            steps, "check_time", ["partition_no"]
        )

    def opening_steps(self) -> DataFrame:
        """Convert ``opening`` to rows like those of ``arrivals``, timestamped before any non-empty check."""
        states_json = json.dumps([state._asdict() for state in self.opening])
        fields = ", ".join(f"{name} bigint" for name in PartitionState._fields)
        single_row_df = self.rows.sparkSession.range(1, numPartitions=1)
        last_arrival = timestamp_millis("last_arrival")
        return single_row_df.select(
            inline(from_json(lit(states_json), f"array<struct<{fields}>>"))
        ).select(
            "partition_no",
            floor_time(last_arrival, self.interval).alias("check_time"),
            last_arrival.alias("last_arrival"),
            timestamp_millis("max_event_time").alias("max_event_time"),
        )

    def steps(self) -> DataFrame:
        """Return each partition's arrivals plus its initial state row, the only one with a null ``first_arrival``."""
        return self.arrivals.unionByName(self.opening_steps(), allowMissingColumns=True)

    def standings(self) -> list[PartitionState]:
        """Return the final state of each declared partition."""
        return list(self.closing)

    def unfinished_check(self) -> int | None:
        """Return the time of the last non-empty check if it is still pending, meaning it may receive more rows."""
        if (last_arrival := _last_arrival(self.closing)) is None:
            return None
        check_ms = (
            last_arrival
            - last_arrival % to_millis(self.interval)
            + to_millis(self.interval)
        )
        return check_ms if self.now is None or self.now < check_ms else None


def observe_partitions(
    df: DataFrame,
    partitions: Sequence[int],
    interval: Duration = CHECK_INTERVAL,
    earlier: Sequence[PartitionState] = (),
    now: int | None = None,
) -> PartitionProgress:
    """Track the declared ``partitions``, including empty ones, from the first arrival. Other partitions are ignored.

    To resume an observation, pass its final states as ``earlier``; partitions may be added or removed
    between calls. Time is monotonic: arrival times before the previous observation's last arrival
    are clamped to it.
    """
    arrival_time = greatest("arrival_time", timestamp_literal(_last_arrival(earlier)))
    declared_df = df.filter(col("partition_no").isin(list(partitions)))
    observed_df = declared_df.withColumn(
        "check_time", add_duration(floor_time(arrival_time, interval), interval)
    )
    arrivals = observed_df.groupBy("partition_no", "check_time").agg(
        F.min(arrival_time).alias("first_arrival"),
        F.max(arrival_time).alias("last_arrival"),
        F.max("event_time").alias("max_event_time"),
    )
    arrivals = materialize(arrivals, "arrivals")
    summaries = arrivals.groupBy("partition_no").agg(
        count("*").alias("size"),
        unix_millis(F.min("first_arrival")).alias("first"),
        unix_millis(F.max("last_arrival")).alias("last"),
        unix_millis(F.max("max_event_time")).alias("time"),
    )
    summary_by_partition = {
        summary.partition_no: summary for summary in summaries.collect()
    }
    first_arrival = min(
        (summary.first for summary in summary_by_partition.values()), default=None
    )
    start_ms = _last_arrival(earlier) if earlier else first_arrival
    previous_states = {state.partition_no: state for state in earlier}
    initial_states = [
        previous_states.get(state.partition_no, state)
        for state in init_partition_states(partitions, start_ms)
    ]

    def get_final_state(state: PartitionState) -> PartitionState:
        if (summary := summary_by_partition.get(state.partition_no)) is None:
            return state
        return PartitionState(
            state.partition_no,
            summary.last,
            max_epoch_millis(state.max_event_time, summary.time),
        )

    fits_single_task = fits_single_slice(
        df.sparkSession, sum(summary.size for summary in summary_by_partition.values())
    )
    return PartitionProgress(
        observed_df,
        arrivals,
        initial_states,
        list(map(get_final_state, initial_states)),
        interval,
        now,
        first_arrival,
        fits_single_task,
    )


def _has_rows() -> Column:
    return isnotnull("first_arrival")


def _find_slowest_per_check(progress: PartitionProgress) -> DataFrame:
    """Find the slowest partition ``before`` and ``after`` each check, and the prior max event time (``fastest``).

    To avoid a cross join of checks and partitions, each row is tagged with its partition's previous
    high-water mark. These never decrease, so their minimum from a check onwards is the lowest current
    mark of any partition. One sentinel row per partition carries its final high-water mark.
    """
    sentinel_rows = progress.opening_steps().select(
        "partition_no", timestamp_literal(_MAX_TIME_MILLIS).alias("check_time")
    )
    high_water_df = progress.by_partition(sentinel_rows).scan(
        reached=running_max("max_event_time", inclusive=False)
    )
    checks = high_water_df.groupBy("check_time").agg(
        F.min(struct("reached", "partition_no")).alias("lowest"),
        F.max("max_event_time").alias("highest"),
        bool_or(_has_rows()).alias("has_rows"),
    )
    check_bounds = progress.series(checks).scan(
        before=remaining_min("lowest"),
        after=remaining_min("lowest", inclusive=False),
        fastest=running_max("highest", inclusive=False),
    )
    return check_bounds.filter("has_rows")


def find_slowest_partitions(
    df: DataFrame,
    partitions: Sequence[int],
    delay: Duration,
    tick: Duration = TICK_INTERVAL,
) -> DataFrame:
    """Return the topic's ``wm``, the ``slowest_partition`` and its ``skew_ms`` behind the fastest, per tick."""
    return _find_slowest_per_check(observe_partitions(df, partitions, tick)).select(
        subtract_duration("check_time", tick).alias("tick_start"),
        subtract_duration("before.reached", delay).alias("wm"),
        col("before.partition_no").alias("slowest_partition"),
        millis_between("before.reached", "fastest").alias("skew_ms"),
    )


def count_late_by_partition(progress: PartitionProgress, delay: Duration) -> DataFrame:
    """Count total and late rows per non-empty partition, under the fastest and the slowest partition's watermark.

    Spark's built-in watermark follows the fastest partition, so when a partition stalls and catches up, its
    entire backlog is late. The difference between the late counts is what waiting for the slowest would save.
    """
    high_water_marks = _find_slowest_per_check(progress).select(
        "check_time", "fastest", col("before.reached").alias("slowest")
    )
    late_counts = [
        count_if(is_late(subtract_duration(policy, delay))).alias(f"late_by_{policy}")
        for policy in ("fastest", "slowest")
    ]
    high_water_df = progress.rows.join(
        materialize(high_water_marks, "partition-marks"), "check_time"
    )
    return high_water_df.groupBy("partition_no").agg(
        count("*").alias("row_count"), *late_counts
    )


def _watermark_candidates_without_idleness(progress: PartitionProgress) -> DataFrame:
    """Return the minimum high-water mark across all partitions at each check."""
    checks = _find_slowest_per_check(progress)
    return checks.selectExpr(
        "0L AS timeout_ms",
        "check_time",
        "0L AS idle_partitions",
        "after.reached AS candidate",
    )


def _watermark_candidates_with_idleness(
    progress: PartitionProgress, timeouts: Sequence[Duration]
) -> DataFrame:
    """Return the minimum high-water mark across non-idle partitions, per timeout and check.

    Each row is forward-filled until its partition's next row or its timeout, whichever comes first.
    The cost is therefore bounded by how long partitions are active, not by their data volume.
    """
    state_intervals = progress.by_partition().scan(
        reached=running_max("max_event_time"), next_check=following("check_time")
    )
    first_check = unix_millis("check_time")
    idle_from = unix_millis("last_arrival") + col("timeout_ms")
    last_check = greatest(first_check, least(unix_millis("next_check"), idle_from) - 1)
    check_times = explode(
        sequence(first_check, last_check, lit(to_positive_millis(progress.interval)))
    )
    filled_states = state_intervals.withColumn(
        "timeout_ms", explode_durations(timeouts)
    ).withColumn("check", check_times)
    is_active = col("check") < idle_from
    check_stats = filled_states.groupBy("timeout_ms", "check").agg(
        count_if(is_active).alias("active"),
        bool_or(is_active & isnull("reached")).alias("is_blocked"),
        F.min(when(is_active, col("reached"))).alias("lowest"),
        bool_or((col("check") == first_check) & _has_rows()).alias("has_rows"),
    )
    has_elapsed = (col("check") > _last_arrival(progress.opening)) & (
        col("check") <= progress.now
    )
    return check_stats.filter(col("has_rows") | has_elapsed).select(
        "timeout_ms",
        timestamp_millis("check").alias("check_time"),
        (len(progress.opening) - col("active")).alias("idle_partitions"),
        when(~col("is_blocked"), col("lowest")).alias("candidate"),
    )


def watermark_checks(
    progress: PartitionProgress, delay: Duration, timeouts: Sequence[Duration]
) -> DataFrame:
    """Compute the topic's watermark at every check for each idle timeout (0 disables the timeout).

    Columns: ``timeout_ms``, ``check_time``, ``idle_partitions``, and ``previous_wm`` and ``wm``, the
    watermark before and after the check. The watermark never decreases, even when a slow partition resumes.
    """
    enabled_timeouts = [timeout for timeout in timeouts if to_millis(timeout)]
    candidate_dfs = (
        [_watermark_candidates_with_idleness(progress, enabled_timeouts)]
        if enabled_timeouts
        else []
    )
    if len(enabled_timeouts) < len(timeouts):
        candidate_dfs.append(_watermark_candidates_without_idleness(progress))
    candidate_watermark = subtract_duration("candidate", delay)
    candidates = progress.series(
        reduce(DataFrame.unionByName, candidate_dfs), ["timeout_ms"]
    )
    checks = candidates.scan(
        previous_wm=running_max(candidate_watermark, inclusive=False)
    )
    return checks.withColumn("wm", greatest("previous_wm", candidate_watermark)).drop(
        "candidate"
    )


class TopicWatermark(NamedTuple):
    """Observed rows with their ``wm`` on arrival, and two watermarks in epoch milliseconds.

    ``final`` is that of the last check. ``settled`` leaves out a check whose time has not come yet.
    """

    rows: DataFrame
    final: int | None
    settled: int | None


def with_topic_watermark(
    progress: PartitionProgress, delay: Duration, idle_timeout: Duration
) -> TopicWatermark:
    """Add the topic watermark to the observed rows, using a single idle timeout."""
    checks = materialize(
        watermark_checks(progress, delay, [idle_timeout]), "watermark-checks"
    )
    watermarked_df = progress.rows.join(
        checks.select("check_time", col("previous_wm").alias("wm")), "check_time"
    )
    is_pending = col("check_time").eqNullSafe(
        timestamp_literal(progress.unfinished_check())
    )
    watermark_aggs = [
        unix_millis(F.max(watermark))
        for watermark in ("wm", when(~is_pending, col("wm")))
    ]
    agg_input = checks.coalesce(1) if progress.is_short else checks
    return TopicWatermark(
        watermarked_df.drop("check_time"), *agg_input.agg(*watermark_aggs).first()
    )


def evaluate_idle_timeouts(
    progress: PartitionProgress, delay: Duration, timeouts: Sequence[Duration]
) -> DataFrame:
    """For each ``timeout_ms``, report when an event-time sort gets its first watermark and count rows by outcome.

    Each row with an event time is late, emitted by the ``final_watermark``, or still buffered. A short
    timeout produces output sooner, but makes rows from a temporarily paused partition late.
    """
    checks = materialize(
        watermark_checks(progress, delay, timeouts), "watermark-checks"
    )
    timeout_summaries = checks.groupBy("timeout_ms").agg(
        F.min(when(isnotnull("wm"), col("check_time"))).alias("unblocked_at"),
        F.max("wm").alias("final_watermark"),
    )
    # Safe to broadcast: there is only one summary row per timeout.
    watermarked_df = progress.rows.join(checks, "check_time").join(
        broadcast(timeout_summaries), "timeout_ms"
    )
    late = is_late("previous_wm")
    due = is_late("final_watermark")
    return watermarked_df.groupBy(*timeout_summaries.columns).agg(
        count_if(late).alias("late_events"),
        count_if(due & ~late).alias("released_events"),
        count_if(isnotnull("event_time") & ~due).alias("held_events"),
    )


def find_idle_periods(
    progress: PartitionProgress, timeouts: Sequence[Duration]
) -> DataFrame:
    """Return one row per ``timeout_ms``, partition and gap in arrivals of at least that length.

    ``idle_from`` is when the timeout expired. ``idle_until`` is the arrival that ended the gap,
    or null if the partition is still idle at the end of the observation period.
    """
    if min(map(to_millis, timeouts)) < to_millis(progress.interval):
        raise ValueError(
            f"cannot see silences shorter than the check interval ({progress.interval})"
        )
    arrival_gaps = progress.by_partition().scan(idle_until=following("first_arrival"))
    observation_end = (
        progress.arrivals.agg(F.max("last_arrival")).scalar()
        if progress.now is None
        else timestamp_literal(progress.now)
    )
    return (
        arrival_gaps.withColumn("timeout_ms", explode_durations(timeouts))
        .withColumn("idle_from", add_millis("last_arrival", col("timeout_ms")))
        .filter(col("idle_from") <= coalesce("idle_until", observation_end))
        .select("timeout_ms", "partition_no", "idle_from", "idle_until")
    )
