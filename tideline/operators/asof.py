"""As-of joins and time-range counts between event tables, without materializing candidate row pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tideline.functions.times import (
    Duration,
    millis_between,
    subtract_duration,
    to_millis,
)
from tideline.operators.filters import filter_not_null
from tideline.operators.scans import last_known, remaining_min, remaining_sum
from tideline.operators.slicing import slice_events


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    tolerance: Duration,
) -> DataFrame:
    """Add ``match``: the right row with the same key and the latest ``event_time`` at most ``tolerance`` earlier.

    Both bounds are inclusive and ties go to the highest ``seq``. Null keys and timestamps never
    match. The two tables are unioned into one sequence per key and scanned once, so even hot keys
    cannot cause a join explosion.
    """
    shared_cols = {right_key: left_key, "event_time": "event_time", "seq": "seq"}
    right_aliases = {
        name: shared_cols.get(name, f"_right_{name}") for name in right.columns
    }
    candidates = filter_not_null(right, right_key, "event_time").toDF(
        *right_aliases.values()
    )
    merged = left.withColumn("_is_left", lit(True)).unionByName(
        candidates, allowMissingColumns=True
    )
    candidate = struct(
        *[col(alias).alias(name) for name, alias in right_aliases.items()]
    )
    # Candidates have a null flag, so they sort before left rows with the same timestamp.
    scanned = slice_events(merged, ["event_time", "_is_left", "seq"], [left_key]).scan(
        match=last_known(when(isnull("_is_left"), candidate))
    )
    is_within_tolerance = millis_between("match.event_time", "event_time") <= to_millis(
        tolerance
    )
    return scanned.filter("_is_left").select(
        *left.columns, when(is_within_tolerance, col("match")).alias("match")
    )


def count_following(
    left: DataFrame, right: DataFrame, key: str, within: Duration
) -> DataFrame:
    """Count right rows with the same ``key`` in ``[event_time, event_time + within)`` of each timestamped left row.

    Adds ``match_count`` and ``first_match``, the ``event_time`` and ``seq`` of the earliest match. Null keys never
    match. Left rows with the same ``seq`` are merged into one, with their counts summed.

    Each key's sequence is scanned once in reverse time order. A right row contributes +1 at its own timestamp and
    -1 at ``within`` before it, so the running sum at a left row is its match count.
    """
    # Intervals start at the left row's time truncated to milliseconds, so exclude the entire boundary millisecond.
    cutoff_time = subtract_duration("event_time", within) + expr(
        "INTERVAL 999 MICROSECONDS"
    )
    is_candidate = col("_weight") == 1
    deltas = (
        filter_not_null(right, key, "event_time")
        .select(key, "seq", "event_time", explode(lit([1, -1])).alias("_weight"))
        .withColumn(
            "event_time", when(is_candidate, col("event_time")).otherwise(cutoff_time)
        )
    )
    merged = left.unionByName(deltas, allowMissingColumns=True)
    # Left rows have a null weight, so they sort before deltas with the same timestamp.
    scanned = slice_events(merged, ["event_time", "_weight", "seq"], [key]).scan(
        _count=remaining_sum("_weight"),
        _coming=remaining_min(when(is_candidate, struct("event_time", "seq"))),
    )
    match_counts = scanned.filter(isnull("_weight")).select(
        struct(*left.columns).alias("row"), "_count", "_coming"
    )
    if _has_duplicate_seq(left):
        match_counts = match_counts.groupBy("row.seq").agg(
            any_value("row").alias("row"),
            F.sum("_count").alias("_count"),
            F.min("_coming").alias("_coming"),
        )
    first_match = when(col("_count") > 0, col("_coming"))
    return match_counts.select(
        "row.*", col("_count").alias("match_count"), first_match.alias("first_match")
    )


def _has_duplicate_seq(df: DataFrame) -> bool:
    """Check for duplicate ``seq`` values. This shuffles one column, whereas merging duplicates shuffles whole rows."""
    return not df.groupBy("seq").count().filter("count > 1").isEmpty()
