"""Skew-resistant ordered windows that avoid sending a whole key or table to a single task.

``Window.partitionBy(key).orderBy(time)`` sends all rows of a key to one task, or the entire table
if there is no key. This module splits each sequence into consecutive slices of bounded size. The
window runs per slice, each slice is aggregated to one summary row, and a window over the summaries
computes each slice's carry-in value from the other slices.

Use :func:`slice_events` for raw rows with arbitrary skew, and :func:`slice_series` for tables
already aggregated to one row per key and timestamp. Inputs known to be small can use
:func:`single_slice`, which needs neither summaries nor a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode_outer,
    expr,
    floor,
    from_json,
    get,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, TimestampType

from tideline.operators.joins import join_null_safe
from tideline.operators.scans import WindowSpecs, Scan
from tideline.sources.scratch import materialize

SLICE_COLUMN = "_slice"
MIN_ROWS_SETTING = "spark.tideline.slice.minRows"
MAX_ROWS_SETTING = "spark.tideline.slice.maxRows"

_DEFAULT_MIN_ROWS = 50_000
_DEFAULT_MAX_ROWS = 2_000_000
_MAX_SLICES = 65_536
_MIN_SERIES_ROWS_TO_SPLIT = 50
_SAMPLES_PER_SLICE = 256
_MAX_SAMPLES = 32 * _MAX_SLICES
_SERIES_SLICE_MILLIS = 600_000
_KEY_HASH = "_key_hash"
_SORT_KEY = "_sort_key"
_SIDE = "_side"


@dataclass(frozen=True)
class SlicedRows:
    """Rows with a slice ID in ``SLICE_COLUMN`` that is non-decreasing along ``order`` within each key.

    ``order`` must be unique within a key; nulls sort first.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def group(self) -> list[str]:
        """Grouping columns: the keys plus the slice ID."""
        return [*self.keys, SLICE_COLUMN]

    @property
    def within_slice(self) -> WindowSpecs:
        """Window specs partitioned by key and slice, ordered by ``order``."""
        return WindowSpecs(self.group, self.order)

    @property
    def across_slices(self) -> WindowSpecs:
        """Window specs partitioned by key, ordered by slice ID."""
        return WindowSpecs(self.keys, [SLICE_COLUMN])

    def spread(self) -> DataFrame:
        """Return the rows, repartitioned as needed for windows over :attr:`within_slice`."""
        return self.rows

    def cut_rows(self) -> DataFrame:
        """Return the rows of keys that may span slices. Only these keys need carry-in values."""
        return self.rows

    def join_carries(self, rows: DataFrame, carries: DataFrame) -> DataFrame:
        """Left join ``rows`` to ``carries``, which has one row per group of :meth:`cut_rows`."""
        return join_null_safe(rows, carries, self.group, "left")

    def carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the carry-in values for each group of :meth:`cut_rows`, with one column per scan."""
        sort_key = struct(*self.order)
        summary_exprs = [
            scan.summary(sort_key).alias(name) for name, scan in scans.items()
        ]
        carry_exprs = {
            name: scan.carry(col(name), self.across_slices)
            for name, scan in scans.items()
        }
        return (
            self.cut_rows()
            .groupBy(*self.group)
            .agg(*summary_exprs)
            .withColumns(carry_exprs)
        )

    def scan(self, **scans: Scan) -> DataFrame:
        """Return the rows with one column added per scan."""
        return self.scan_keeping_slices(**scans).drop(SLICE_COLUMN)

    def scan_keeping_slices(self, **scans: Scan) -> DataFrame:
        """Like :meth:`scan`, but keep the slice ID for further per-slice processing without another shuffle."""
        return self._inherit(self._scan_within(self.spread(), scans), scans)

    def scan_further(self, scanned: DataFrame, **scans: Scan) -> DataFrame:
        """Apply more scans to a subset of :meth:`scan_keeping_slices` output, materializing it once with no reshuffle."""
        materialized = materialize(self._scan_within(scanned, scans), "scanned")
        return (
            replace(self, rows=materialized)
            ._inherit(materialized, scans)
            .drop(SLICE_COLUMN)
        )

    def _scan_within(self, rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        return rows.withColumns(
            {name: scan.within(self.within_slice) for name, scan in scans.items()}
        )

    def _inherit(self, local_results: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        carry_scans = {f"_carried_{name}": scan for name, scan in scans.items()}
        combined = {
            name: scan.combine(col(name), col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        return (
            self.join_carries(local_results, self.carries(carry_scans))
            .withColumns(combined)
            .drop(*carry_scans)
        )


@dataclass(frozen=True)
class _EvenSlices(SlicedRows):
    """``count`` slices of roughly equal size, one per task. ``is_cut`` matches keys that contain a slice boundary.

    ``is_border`` matches the row at each boundary. It is None if the boundaries may not match their rows exactly.
    """

    count: int
    is_cut: Column
    is_border: Column | None

    def scan(self, **scans: Scan) -> DataFrame:
        """Return the rows with one column added per scan.

        Lag-only or lead-only scans need no summaries. Each boundary row is duplicated into the slices on both
        sides, so any two adjacent rows share a slice. Only the copy in the slice with the required neighbour is kept.
        """
        offsets = {scan.neighbour for scan in scans.values()}
        if self.is_border is None or offsets not in ({-1}, {1}):
            return super().scan(**scans)
        (side_to_keep,), side = offsets, col(_SIDE)
        exploded = self.rows.withColumn(
            _SIDE, explode_outer(when(self.is_border, lit([-1, 1])))
        )
        overlapping = exploded.withColumn(
            SLICE_COLUMN, col(SLICE_COLUMN) + least(side, lit(0))
        )
        scanned = self._scan_within(
            overlapping.repartitionById(self.count, SLICE_COLUMN), scans
        )
        return _combine_without_carry(
            scanned.filter(side.isNull() | (side == side_to_keep)), scans
        ).drop(SLICE_COLUMN, _SIDE)

    def spread(self) -> DataFrame:
        return self.rows.repartitionById(self.count, SLICE_COLUMN)

    def cut_rows(self) -> DataFrame:
        return self.rows.filter(self.is_cut)

    def join_carries(self, rows: DataFrame, carries: DataFrame) -> DataFrame:
        # Safe to broadcast: a slice has at most two boundary keys, so there are at most 2 * _MAX_SLICES carry rows.
        return super().join_carries(rows, broadcast(carries))


@dataclass(frozen=True)
class _SingleSlice(SlicedRows):
    """All rows in a single partition, so no carry-in values are needed."""

    def spread(self) -> DataFrame:
        return self.rows.coalesce(1)

    def _inherit(self, local_results: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        return _combine_without_carry(local_results, scans)


def _combine_without_carry(
    local_results: DataFrame, scans: dict[str, Scan]
) -> DataFrame:
    return local_results.withColumns(
        {name: scan.combine(col(name), lit(None)) for name, scan in scans.items()}
    )


def fits_single_slice(spark: SparkSession, row_count: int) -> bool:
    """Return whether a series of ``row_count`` rows is too small to be worth splitting."""
    return row_count < _MIN_SERIES_ROWS_TO_SPLIT or row_count <= _get_min_rows(spark)


def single_slice(rows: DataFrame, time: str, keys: Sequence[str] = ()) -> SlicedRows:
    """Put all rows in one slice. Use instead of :func:`slice_series` when :func:`fits_single_slice` is true."""
    _require_batch(rows)
    return _SingleSlice(rows.withColumn(SLICE_COLUMN, lit(0)), keys, [time])


def slice_series(rows: DataFrame, time: str, keys: Sequence[str] = ()) -> SlicedRows:
    """Cut a series with one row per key and ``time`` (an instant, or milliseconds) every ten minutes.

    The calendar bounds both levels, whatever the traffic: a slice holds 600 seconds or 3,000 ticks
    of a key, and a year has 52,560 slices. No job runs until the result is used.
    """
    _require_batch(rows)
    millis = unix_millis(time) if _is_timestamp(rows, time) else col(time)
    return SlicedRows(
        rows.withColumn(SLICE_COLUMN, floor(millis / _SERIES_SLICE_MILLIS)),
        keys,
        [time],
    )


def slice_events(
    rows: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
) -> SlicedRows:
    """Range-partition raw rows into slices of roughly equal size, splitting even hot keys and tied timestamps.

    The boundaries are quantiles of a sample of the sort key, which costs one narrow pass over ``rows``.
    Sampling affects only how balanced the slices are, never the result. Unlike those of
    ``repartitionByRange``, the boundaries are literals in the query plan. Every branch of the plan and
    every retried task therefore assigns a row to the same slice, without materializing the input.
    ``rows`` only needs to be deterministic.
    """
    _require_batch(rows)
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    key_hash = xxhash64(*keys, *map(isnull, keys)) if keys else lit(0)
    order_columns = [
        unix_micros(name).alias(name) if _is_timestamp(rows, name) else name
        for name in order_by
    ]
    sort_key = struct(key_hash.alias(_KEY_HASH), *order_columns)
    keyed = rows.withColumns({_SORT_KEY: sort_key, SLICE_COLUMN: lit(0)})
    key_type = keyed.schema[_SORT_KEY].dataType
    hash_by_boundary = _sample_boundaries(keyed.select(_SORT_KEY))
    boundaries = list(hash_by_boundary)
    is_boundary_key = key_hash.isin(sorted(set(hash_by_boundary.values())))
    # Only integers are guaranteed to round-trip through JSON unchanged.
    is_exact = all(isinstance(field.dataType, IntegralType) for field in key_type)
    is_boundary_row = (
        (sort_key == get(_boundary_array(boundaries, key_type), col(SLICE_COLUMN) - 1))
        if is_exact
        else None
    )
    return _EvenSlices(
        _assign_slices(keyed, boundaries).drop(_SORT_KEY),
        keys,
        order_by,
        len(boundaries) + 1,
        is_boundary_key,
        is_boundary_row,
    )


def _require_batch(rows: DataFrame) -> None:
    if rows.isStreaming:
        raise ValueError(
            "expected stored rows; for a stream use the jobs in tideline.streaming"
        )


def _is_timestamp(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, TimestampType)


def _get_min_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))


def _get_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_ROWS_SETTING, str(_DEFAULT_MAX_ROWS)))


def _choose_slice_count(spark: SparkSession, row_count: float) -> int:
    """Choose a slice count that matches the shuffle parallelism, subject to the slice size limits."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_slices = max(
        row_count / _get_max_rows(spark),
        min(num_partitions, row_count / _get_min_rows(spark)),
        1,
    )
    return min(math.ceil(target_slices), _MAX_SLICES)


def _sample_boundaries(sort_keys: DataFrame) -> dict[str, int]:
    """Map the starting sort key (as JSON) of each slice after the first to its key hash, in sort order.

    One pass samples enough keys for the smallest allowed slice size, about 1 in 200 by default. The sample
    is cached on the executors. Its size determines the slice count, and the boundaries are selected from it.
    """
    spark = sort_keys.sparkSession
    fraction = min(
        _SAMPLES_PER_SLICE / min(_get_min_rows(spark), _get_max_rows(spark)), 1.0
    )
    sample = sort_keys.sample(fraction, seed=1).persist()
    try:
        sample_count = sample.count()
        num_slices = _choose_slice_count(spark, sample_count / fraction)
        return (
            _compute_quantile_boundaries(sample, sample_count, num_slices)
            if num_slices > 1
            else {}
        )
    finally:
        sample.unpersist()


def _compute_quantile_boundaries(
    sort_keys: DataFrame, row_count: int, num_slices: int
) -> dict[str, int]:
    # A single task sorts the sample, whose size is capped regardless of the table size.
    fraction = min(num_slices * _SAMPLES_PER_SLICE, _MAX_SAMPLES, row_count) / row_count
    sample = sort_keys.sample(fraction, seed=0).agg(
        sort_array(collect_list(_SORT_KEY)).alias("keys")
    )
    quantiles_expr = f"transform(sequence(1, {num_slices - 1}), n -> keys[int(n / {num_slices} * size(keys))])"
    boundaries = sample.filter("size(keys) > 0").selectExpr(
        f"explode({quantiles_expr}) AS cut"
    )
    return dict(boundaries.selectExpr("to_json(cut)", f"cut.{_KEY_HASH}").collect())


def _boundary_array(boundaries: Sequence[str], key_type: DataType) -> Column:
    return from_json(lit(f"[{','.join(boundaries)}]"), ArrayType(key_type))


def _assign_slices(keyed: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Set ``SLICE_COLUMN`` by binary search: each step compares the sort key with one boundary and yields one bit."""
    key_type = keyed.schema[_SORT_KEY].dataType
    for bit in reversed(range(len(boundaries).bit_length())):
        boundary = get(
            _boundary_array(boundaries[2**bit - 1 :: 2 ** (bit + 1)], key_type),
            SLICE_COLUMN,
        )
        keyed = keyed.withColumn("_cut", boundary).withColumn(
            SLICE_COLUMN, expr(f"2 * {SLICE_COLUMN} + if({_SORT_KEY} >= _cut, 1, 0)")
        )
    return keyed.drop("_cut")
