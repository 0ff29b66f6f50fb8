"""Aggregate an updating result by computing totals over each key's latest row.

Spark cannot chain an aggregation after an updating one, because it does not emit retractions for
replaced rows. This job does: it subtracts the replaced row from its group and adds the new row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull

from tideline.operators.dedup import latest_per_key, filter_newer_than_stored
from tideline.operators.filters import filter_not_null
from tideline.operators.ordering import EVENT_ORDER
from tideline.sources.scratch import materialize
from tideline.sources.tables import KeyedTable
from tideline.streaming.job import StreamJob
from tideline.streaming.sinks import for_each_batch, output_path

_EXACT_AMOUNT = "decimal(24, 10)"
_EXACT_TOTAL = "decimal(38, 10)"
_SUM_COLUMNS = ("row_count", "amount_count", "exact_total", "rest_total")


def _compute_deltas(
    df: DataFrame, group_col: str, amount_col: str, sign: int
) -> DataFrame:
    """Return each row's signed contribution to its group.

    Adding and retracting doubles would accumulate permanent rounding errors, so each amount is
    split into a decimal and a remainder that does not fit it. The remainder is zero for typical amounts.
    """
    signed_amount = col(amount_col) * sign
    decimal_amount = zeroifnull(signed_amount.try_cast(_EXACT_AMOUNT))
    return df.select(
        group_col,
        lit(sign).cast("long").alias("row_count"),
        (isnotnull(amount_col).cast("long") * sign).alias("amount_count"),
        decimal_amount.cast(_EXACT_TOTAL).alias("exact_total"),
        zeroifnull(signed_amount - decimal_amount.cast("double")).alias("rest_total"),
    )


def _aggregate_deltas(deltas_df: DataFrame, group_col: str) -> DataFrame:
    sums_df = deltas_df.groupBy(group_col).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
    total = col("exact_total").cast("double") + col("rest_total")
    return sums_df.withColumn("total", when(col("amount_count") > 0, total))


def aggregate_latest_rows(
    stream: DataFrame, folder: str, key: str, group_col: str, amount_col: str
) -> StreamJob:
    """Maintain the ``row_count`` and ``total`` of ``amount_col`` per ``group_col``, over each ``key``'s latest row.

    There is no lateness cutoff. Only changed keys and groups are written, and a group whose count
    drops to 0 is deleted. ``total`` is null if all of the group's amounts are null. The table's
    other columns hold the exact partial aggregates that the next batch builds on.
    """
    events = stream.select(key, group_col, amount_col, *EVENT_ORDER)
    spark = stream.sparkSession
    schema = _aggregate_deltas(
        _compute_deltas(events, group_col, amount_col, 1), group_col
    ).schema
    latest_table = KeyedTable(
        spark, f"{folder}/winners", [key], events.schema, for_lookups=True
    )
    totals_table = KeyedTable(
        spark, output_path(folder), [group_col], schema, for_lookups=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = latest_table.with_stored(
            latest_per_key(batch_df, [key]), batch_id, few_keys=True
        )
        changes_df = materialize(filter_newer_than_stored(candidates_df), "changes")
        additions_df = _compute_deltas(changes_df, group_col, amount_col, 1)
        retractions_df = _compute_deltas(
            filter_not_null(changes_df, "stored").select("stored.*"),
            group_col,
            amount_col,
            -1,
        )
        net_deltas_df = _aggregate_deltas(additions_df.union(retractions_df), group_col)
        stored_totals_df = filter_not_null(
            totals_table.with_stored(net_deltas_df, batch_id, few_keys=True), "stored"
        ).select("stored.*")
        latest_table.upsert(batch_id, changes_df)
        totals_table.upsert(
            batch_id,
            _aggregate_deltas(net_deltas_df.union(stored_totals_df), group_col),
            deleted=col("row_count") == 0,
        )

    return for_each_batch(events, folder, totals_table, process_batch, reuse=True)
