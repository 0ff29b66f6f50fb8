"""Exponential moving averages (EMA) over ordered rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    max_by,
    row_number,
    when,
)

from tideline.operators.filters import filter_not_null
from tideline.operators.ordering import EVENT_ORDER
from tideline.operators.scans import cumulative_frame
from tideline.operators.slicing import SlicedRows, slice_events

_KEEP, _LEVEL = "_keep", "_level"


def _apply_linear_recurrence(sorted_rows: DataFrame) -> DataFrame:
    """Apply ``_LEVEL[i] += _KEEP[i] * _LEVEL[i - 1]`` in row order within each partition.

    A row with ``_KEEP`` 0 starts a new sequence. SQL window functions cannot reference their own output,
    so this step runs on Arrow batches, holding one batch in memory at a time.
    """
    decay_column, level_column = _KEEP, _LEVEL

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_level = 0.0
        for batch in filter(len, batches):
            decay = np.array(batch[decay_column])
            level = np.array(batch[level_column])
            level[0] += decay[0] * previous_level
            stride = 1
            while stride < len(level):
                level[stride:] += decay[stride:] * level[:-stride]
                decay[stride:] = decay[stride:] * decay[:-stride]
                stride *= 2
            previous_level = level[-1]
            yield batch.set_column(
                batch.schema.get_field_index(level_column),
                level_column,
                pa.array(level),
            )

    return sorted_rows.mapInArrow(accumulate, sorted_rows.schema.toNullable()).drop(
        _KEEP
    )


def _compute_initial_levels(sliced: SlicedRows, value: str, alpha: float) -> DataFrame:
    """Compute the initial level (``_start``) and min/max of earlier values for each slice of a multi-slice key.

    A slice of n rows maps a level x to ``(1 - alpha) ** n * x`` plus the level it would reach starting
    from 0. This is the same linear recurrence, with one row per slice.
    """
    decay = lit(1 - alpha)
    summaries = (
        sliced.cut_rows()
        .withColumn("_age", row_number().over(sliced.within_slice.backward) - 1)
        .groupBy(*sliced.group)
        .agg(
            F.pow(decay, count("*")).alias("decay"),
            max_by(value, "_age").alias("opening"),
            F.sum(alpha * col(value) * F.pow(decay, "_age")).alias("from_zero"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    slice_window = sliced.across_slices.forward
    is_first = row_number().over(slice_window) == 1
    initial_term = when(is_first, col("decay") * col("opening")).otherwise(0.0)
    terms = summaries.withColumns(
        {
            _KEEP: when(is_first, 0.0).otherwise(col("decay")),
            _LEVEL: col("from_zero") + initial_term,
        }
    )
    preceding_frame = cumulative_frame(slice_window, inclusive=False)
    return _apply_linear_recurrence(terms.sortWithinPartitions(*sliced.group)).select(
        *sliced.group,
        lag(_LEVEL).over(slice_window).alias("_start"),
        F.min("low").over(preceding_frame).alias("_earlier_low"),
        F.max("high").over(preceding_frame).alias("_earlier_high"),
    )


def with_exponential_moving_average(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    alpha: float,
    order_by: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Add ``smoothed_<value>``, the EMA per key: ``alpha * value + (1 - alpha) * previous_average``.

    Each key's average is initialized to its first value. Rows with a null value are dropped. The average
    covers the key's full history, even if its rows are distributed across many tasks.
    """
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, got {alpha}")
    sliced = slice_events(filter_not_null(rows, value), order_by, keys)
    window = sliced.within_slice.forward
    with_min_max = sliced.spread().withColumns(
        {
            "_is_first": row_number().over(window) == 1,
            "_low": F.min(value).over(cumulative_frame(window)),
            "_high": F.max(value).over(cumulative_frame(window)),
        }
    )
    is_first = col("_is_first")
    initial_level = coalesce("_start", value)
    terms = sliced.join_carries(
        with_min_max, _compute_initial_levels(sliced, value, alpha)
    ).withColumns(
        {
            _KEEP: when(is_first, 0.0).otherwise(1 - alpha),
            _LEVEL: alpha * col(value)
            + when(is_first, (1 - alpha) * initial_level).otherwise(0.0),
        }
    )
    levels = _apply_linear_recurrence(
        terms.sortWithinPartitions(*sliced.group, *order_by)
    )
    # Clamp to the running min/max so floating-point error cannot push the average outside the range of its inputs.
    smoothed = least(
        greatest(_LEVEL, least("_low", "_earlier_low")),
        greatest("_high", "_earlier_high"),
    )
    return levels.select(*rows.columns, smoothed.alias(f"smoothed_{value}"))
