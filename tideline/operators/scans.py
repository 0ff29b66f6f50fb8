"""Order-dependent columns (lag, row number, running totals) that can be computed per slice.

A :class:`Scan` defines such a column as four functions, which let
:class:`~tideline.operators.slicing.SlicedRows` compute it across many tasks with exactly the same
result as a single window over the whole sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    named_struct,
    row_number,
    when,
    zeroifnull,
)


class WindowSpecs:
    """Unordered, ascending and descending window specs over the same partition columns."""

    def __init__(self, group: Sequence[str], order_by: Sequence[str]):
        self.whole = Window.partitionBy(*group)
        self._order = order_by

    @property
    def forward(self) -> WindowSpec:
        """Window spec in ascending order."""
        return self.whole.orderBy(*self._order)

    @property
    def backward(self) -> WindowSpec:
        """Window spec in descending order. Allows an O(n) growing frame instead of an O(n^2) shrinking one."""
        return self.whole.orderBy(*[desc(name) for name in self._order])


@dataclass(frozen=True)
class Scan:
    """Definition of an order-dependent column that is computed per slice.

    ``within`` computes the local value from the row's own slice. ``summary`` aggregates a slice to one
    value, given the sort key. ``carry`` derives a slice's carry-in value from the summaries of the other
    slices, and ``combine`` merges it with the local value. ``neighbour`` is -1 or 1 if the column
    depends only on the previous or next row, respectively.
    """

    within: Callable[[WindowSpecs], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpecs], Column]
    combine: Callable[[Column, Column], Column]
    neighbour: int | None = None


def cumulative_frame(window: WindowSpec, inclusive: bool = True) -> WindowSpec:
    """Return a frame of all preceding rows, plus the current row if ``inclusive``."""
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )


def _shift_scan(value: Column | str, offset: int) -> Scan:
    shift_fn, boundary_agg = (lag, max_by) if offset < 0 else (lead, min_by)
    # Wrap in a struct to distinguish a null value in the adjacent row from a missing row.
    wrapped = named_struct(lit("value"), value)
    return Scan(
        within=lambda specs: shift_fn(wrapped).over(specs.forward),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda summary, specs: shift_fn(summary).over(specs.forward),
        combine=lambda local, carry: coalesce(local, carry)["value"],
        neighbour=offset,
    )


def previous(value: Column | str) -> Scan:
    """Return a scan for ``value`` in the previous row (lag); null for the first row."""
    return _shift_scan(value, -1)


def following(value: Column | str) -> Scan:
    """Return a scan for ``value`` in the next row (lead); null for the last row."""
    return _shift_scan(value, 1)


def last_known(value: Column) -> Scan:
    """Return a forward-fill scan: the last non-null ``value`` up to and including the current row."""
    return Scan(
        within=lambda specs: last(value, ignorenulls=True).over(
            cumulative_frame(specs.forward)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, specs: last(summary, ignorenulls=True).over(
            cumulative_frame(specs.forward, False)
        ),
        combine=coalesce,
    )


def _cumulative_count_scan(
    within: Callable[[WindowSpecs], Column], slice_total: Column
) -> Scan:
    """Build a scan that offsets a per-slice running count by the totals of the preceding slices."""
    return Scan(
        within=within,
        summary=lambda sort_key: slice_total,
        carry=lambda summary, specs: F.sum(summary).over(
            cumulative_frame(specs.forward, False)
        ),
        combine=lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def position() -> Scan:
    """Return a scan for the 1-based row number, as a 64-bit integer."""
    return _cumulative_count_scan(
        lambda specs: row_number().over(specs.forward), count("*")
    )


def running_sum(value: Column | str) -> Scan:
    """Return a scan that sums ``value`` up to and including the current row, treating nulls as 0."""
    return _cumulative_count_scan(
        lambda specs: F.sum(value).over(cumulative_frame(specs.forward)), F.sum(value)
    )


def remaining_sum(value: Column | str) -> Scan:
    """Return a scan that sums ``value`` over the current and all following rows, treating nulls as 0."""
    return replace(
        running_sum(value),
        within=lambda specs: F.sum(value).over(cumulative_frame(specs.backward)),
        carry=lambda summary, specs: F.sum(summary).over(
            cumulative_frame(specs.backward, False)
        ),
    )


def total(value: Column | str) -> Scan:
    """Return a scan that sums ``value`` over the whole sequence, treating nulls as 0."""
    return Scan(
        within=lambda specs: F.sum(value).over(specs.whole),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, specs: F.sum(summary).over(specs.whole),
        combine=lambda local, carry: coalesce(carry, local, lit(0)),
    )


def running_max(value: Column | str, inclusive: bool = True) -> Scan:
    """Return a scan for the maximum ``value`` over preceding rows, plus the current row if ``inclusive``."""
    return Scan(
        within=lambda specs: F.max(value).over(
            cumulative_frame(specs.forward, inclusive)
        ),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, specs: F.max(summary).over(
            cumulative_frame(specs.forward, False)
        ),
        combine=greatest,
    )


def remaining_min(value: Column | str, inclusive: bool = True) -> Scan:
    """Return a scan for the minimum ``value`` over following rows, plus the current row if ``inclusive``."""
    return Scan(
        within=lambda specs: F.min(value).over(
            cumulative_frame(specs.backward, inclusive)
        ),
        summary=lambda sort_key: F.min(value),
        carry=lambda summary, specs: F.min(summary).over(
            cumulative_frame(specs.backward, False)
        ),
        combine=least,
    )
