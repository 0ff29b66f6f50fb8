"""Finalized window aggregates with a side output for late rows and support for per-partition watermarks.

If neither is needed, use Spark's built-in window aggregation instead:
:func:`~tideline.operators.windows.aggregate_windows` on a stream with a declared watermark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from tideline.functions.times import Duration, timestamp_literal
from tideline.operators.watermarks import is_late
from tideline.operators.windows import WINDOW_BOUNDS, Measure, Windows, assign_windows
from tideline.sources.tables import AppendTable, SnapshotTable
from tideline.streaming.rules import (
    WatermarkStrategy,
    as_watermark_strategy,
    provisional_watermark,
)
from tideline.streaming.sinks import for_each_batch, late_path, output_path


class WindowsWithLateOutput:
    """A windowed aggregation ``job`` and the three tables it writes.

    Each row with an event time goes to exactly one table per window: it is aggregated in ``closed`` (appended
    once, when the watermark reaches the window end), aggregated in ``open``, or stored unaggregated in ``late``.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        windows: Windows,
        delay: Duration | WatermarkStrategy,
        keys: Sequence[str] = (),
        **measures: Measure,
    ):
        self._windows = windows
        self._rule = as_watermark_strategy(delay)
        self._group = [*keys, *WINDOW_BOUNDS]
        self._partials = [
            measure.partial.alias(name) for name, measure in measures.items()
        ]
        self._merges = [
            measure.merge(name).alias(name) for name, measure in measures.items()
        ]
        self._results = {
            name: measure.finish(name) for name, measure in measures.items()
        }

        spark = stream.sparkSession
        windowed_df = self._assign(stream.withColumn("wm", timestamp_literal(None)))
        partial_agg_df = windowed_df.groupBy(*self._group).agg(*self._partials)
        self.late = AppendTable(spark, late_path(folder), windowed_df.schema)
        self.open = SnapshotTable(spark, f"{folder}/open", partial_agg_df.schema)
        self.closed = AppendTable(
            spark, output_path(folder), partial_agg_df.withColumns(self._results).schema
        )
        job = for_each_batch(
            self._rule.watch(stream), folder, self.closed, self._process, reuse=True
        )
        self.job = replace(job, result=self._closed_at_end)

    def closes_at_end(self) -> Column:
        """Return a predicate for ``open`` windows that close if no more rows arrive. The job result includes them."""
        return is_late(
            timestamp_literal(provisional_watermark(self.open.notes())), "window_end"
        )

    def _closed_at_end(self) -> DataFrame:
        return self.closed.read().union(
            self.open.read().filter(self.closes_at_end()).withColumns(self._results)
        )

    def _assign(self, tagged_df: DataFrame) -> DataFrame:
        return assign_windows(tagged_df, self._windows).drop("window_time")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        tagged_df, watermark_state = self._rule.advance(
            batch_df, self.open.notes(batch_id)
        )
        windowed_df = self._assign(self._rule.reusable(tagged_df))
        was_closed = is_late("wm", "window_end")
        is_closed = is_late(
            timestamp_literal(watermark_state["watermark"]), "window_end"
        )
        self.late.append(batch_id, windowed_df.filter(was_closed))

        partial_agg_df = (
            windowed_df.filter(~was_closed).groupBy(*self._group).agg(*self._partials)
        )
        merged_agg_df = (
            partial_agg_df.union(self.open.read(batch_id))
            .groupBy(*self._group)
            .agg(*self._merges)
        )
        # Both filters are pushed down below the aggregates, so no row is aggregated twice.
        self.open.replace(merged_agg_df.filter(~is_closed), batch_id, **watermark_state)
        self.closed.append(
            batch_id, merged_agg_df.filter(is_closed).withColumns(self._results)
        )
