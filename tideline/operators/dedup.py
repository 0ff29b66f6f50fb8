"""Deduplicate rows by key.

Deduplication uses aggregations instead of ranking window functions. With partial aggregation, a hot key shuffles
only one row per task, and streaming queries run in update mode with one row of state per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, max_by, min_by, struct, when

from tideline.operators.ordering import EVENT_ORDER
from tideline.operators.scans import running_max
from tideline.operators.slicing import slice_events


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
    extras: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*order)).alias("_winner")
    grouped = rows.groupBy(*keys).agg(
        selected_row, *[column.alias(name) for name, column in extras.items()]
    )
    return grouped.select(*keys, "_winner.*", *extras).select(*rows.columns, *extras)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = EVENT_ORDER,
    **extras: Column,
) -> DataFrame:
    """Return the first row per key by ``order``, with any ``extras`` aggregated over all of the key's rows."""
    return _select_row_per_key(rows, keys, order, min_by, extras)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = EVENT_ORDER,
    **extras: Column,
) -> DataFrame:
    """Return the latest row per key by ``order``, with any ``extras`` aggregated over all of the key's rows."""
    return _select_row_per_key(rows, keys, order, max_by, extras)


def deduplicate_events(
    rows: DataFrame, id_col: str, order: Sequence[str] = EVENT_ORDER, **extras: Column
) -> DataFrame:
    """Keep the first occurrence of each event, with no time limit. Rows with a null ``id_col`` are all kept."""
    null_id_key = when(col(id_col).isNull(), col("seq"))
    keyed = rows.withColumn("_own_group", null_id_key)
    return first_per_key(keyed, [id_col, "_own_group"], order, **extras).drop(
        "_own_group"
    )


def filter_newer_than_stored(
    candidates: DataFrame, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Keep the rows from ``KeyedTable.with_stored`` that have a new key or are newer than the stored row."""
    stored_order = struct(*[f"stored.{name}" for name in order])
    return candidates.filter(isnull("stored") | (struct(*order) > stored_order))


def get_latest_revisions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the changelog of :func:`latest_per_key`: every row that was the latest for its key on arrival.

    ``replaced`` holds the ``order`` columns of the superseded row, and is null for a key's first row.
    """
    sort_key = struct(*order)
    scanned = slice_events(rows, ["seq"], keys).scan(
        replaced=running_max(sort_key, inclusive=False)
    )
    return scanned.filter(isnull("replaced") | (sort_key > col("replaced")))
