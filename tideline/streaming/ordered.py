"""Order-dependent stream processing: sort, compare each row with the previous one, or take the first N rows.

Spark rejects ``orderBy`` and ``lag`` on streams, and its keyed state would send all rows of a hot
key to one task. Here each batch emits an event-time range later than the previous one, the distributed
batch operators sort that range, and the sort position or each key's last row is carried over as state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import LongType, StructType

from tideline.functions.times import Duration, timestamp_literal
from tideline.operators.changes import row_changes, with_window_diff
from tideline.operators.dedup import latest_per_key
from tideline.operators.filters import filter_not_null
from tideline.operators.ordering import (
    EVENT_ORDER,
    UnsupportedStreamSortError,
    get_first_arrivals,
    with_sort_position,
)
from tideline.operators.windows import top_n_per_window
from tideline.sources.scratch import materialize
from tideline.sources.tables import AppendTable, KeyedTable, empty_table
from tideline.streaming.buffer import ReorderBuffer
from tideline.streaming.job import StreamJob
from tideline.streaming.rules import WatermarkStrategy, as_watermark_strategy
from tideline.streaming.sinks import for_each_batch, output_path


def sort_stream(
    stream: DataFrame,
    folder: str,
    delay: Duration | WatermarkStrategy,
    by: str = "event_time",
) -> StreamJob:
    """Append rows globally sorted by ``event_time`` and ``seq``, as the watermark passes them.

    Adds ``wm``, the watermark on arrival, and a 1-based ``sort_position``. Rows that arrive at or below
    the watermark are too late to sort and go to the job's late table. To wait for every partition
    of a topic, pass a :class:`~tideline.streaming.rules.PerPartitionStrategy` as ``delay``. The job's result then
    also includes rows covered by the provisional watermark, which are not appended until the current second ends.
    """
    if by != "event_time":
        raise UnsupportedStreamSortError(
            f"cannot sort a stream by {by}: only for event_time does the watermark tell when no earlier row can come"
        )
    strategy = as_watermark_strategy(delay)
    buffer = ReorderBuffer(stream, folder, strategy)
    schema = StructType(list(buffer.schema)).add("sort_position", LongType())
    output = AppendTable(stream.sparkSession, output_path(folder), schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows_written = output.notes(batch_id).get("written", 0)
        sorted_df = with_sort_position(
            buffer.release(batch_df, batch_id), first_position=rows_written + 1
        )
        observation = Observation()
        observed_df = sorted_df.observe(observation, F.count("*").alias("row_count"))
        output.append(
            batch_id,
            observed_df,
            written=lambda _: rows_written + observation.get["row_count"],
        )

    def read_result() -> DataFrame:
        if (provisional_df := buffer.due_at_end()) is None:
            return output.read()
        return output.read().union(
            with_sort_position(
                provisional_df, first_position=output.notes().get("written", 0) + 1
            )
        )

    return replace(
        for_each_batch(
            strategy.watch(stream), folder, output, process_batch, reuse=True
        ),
        result=read_result,
    )


class _LagProcessor:
    """Applies a batch operator that depends on the previous row across successive batches of an ordered stream."""

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        compare: Callable[[DataFrame], DataFrame],
    ):
        spark = stream.sparkSession
        self._order = order_by
        self._compare = compare
        self._last_rows = KeyedTable(
            spark, f"{folder}/last-rows", keys, stream.schema, for_lookups=True
        )
        self.output = AppendTable(
            spark,
            output_path(folder),
            compare(empty_table(spark, stream.schema)).schema,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = self._last_of(batch_df)
        compared_df = self._compared(batch_df, latest_df, batch_id)
        self._last_rows.upsert(batch_id, latest_df)
        self.output.append(batch_id, compared_df)

    def preview(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`process` would append next for ``batch_df``."""
        return self._compared(batch_df, self._last_of(batch_df), None)

    def _last_of(self, batch_df: DataFrame) -> DataFrame:
        return filter_not_null(
            latest_per_key(batch_df, self._last_rows.keys, self._order), *self._order
        )

    def _compared(
        self, batch_df: DataFrame, latest_df: DataFrame, batch_id: int | None
    ) -> DataFrame:
        stored_df = filter_not_null(
            self._last_rows.with_stored(latest_df, batch_id, few_keys=True), "stored"
        )
        carryover_df = stored_df.select("stored.*", lit(True).alias("_is_carried"))
        if self._last_rows.last_version(batch_id) is not None:
            # Materialize because the comparison reads its input several times.
            carryover_df = materialize(carryover_df, "carried")
        compared_df = self._compare(
            batch_df.unionByName(carryover_df, allowMissingColumns=True)
        )
        return compared_df.filter(isnull("_is_carried")).drop("_is_carried")


def stream_row_changes(
    stream: DataFrame,
    folder: str,
    delay: Duration | WatermarkStrategy,
    value: str,
    keys: Sequence[str] = (),
    released_by: str | None = None,
) -> StreamJob:
    """Append rows with their :func:`row_changes` in event-time order, as the watermark passes them.

    Each key's last row is kept in state indefinitely, and a batch looks up only its own keys. Late rows go to the
    job's late table. ``released_by`` names an optional output column for the watermark at which the row was emitted.
    """
    strategy = as_watermark_strategy(delay)
    buffer = ReorderBuffer(stream, folder, strategy)

    def with_release_watermark(df: DataFrame, watermark: int | None) -> DataFrame:
        return df.drop("wm").withColumns(
            {released_by: timestamp_literal(watermark)} if released_by else {}
        )

    def compute_changes(df: DataFrame) -> DataFrame:
        return row_changes(df, value, keys)

    processor = _LagProcessor(
        with_release_watermark(stream, None), folder, keys, EVENT_ORDER, compute_changes
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        released_df = buffer.release(batch_df, batch_id)
        processor.process(
            with_release_watermark(released_df, buffer.watermark_after(batch_id)),
            batch_id,
        )

    def read_result() -> DataFrame:
        if (provisional_df := buffer.due_at_end()) is None:
            return processor.output.read()
        return processor.output.read().union(
            processor.preview(with_release_watermark(provisional_df, None))
        )

    return replace(
        for_each_batch(
            strategy.watch(stream), folder, processor.output, process_batch, reuse=True
        ),
        result=read_result,
    )


def stream_window_changes(
    closed_windows: DataFrame,
    folder: str,
    value: str,
    prev_col: str,
    keys: Sequence[str] = (),
) -> StreamJob:
    """Apply :func:`with_window_diff` to final window results, which must have a ``window_time``, and append them.

    Windows close in time order, so no buffering is needed.
    """

    def compute_changes(windows_df: DataFrame) -> DataFrame:
        return with_window_diff(windows_df, value, prev_col, keys)

    processor = _LagProcessor(
        closed_windows, folder, keys, ["window_time"], compute_changes
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            processor.process(batch_df, batch_id)

    return for_each_batch(
        closed_windows, folder, processor.output, process_batch, reuse=True
    )


def stream_top_per_window(
    closed_windows: DataFrame,
    folder: str,
    count: int,
    order_by: Sequence[Column],
    rank_col: str = "rank",
) -> StreamJob:
    """Append the :func:`top_n_per_window` of final window results. All rows of a window arrive in the same batch."""
    spark = closed_windows.sparkSession
    output = AppendTable(
        spark,
        output_path(folder),
        StructType(list(closed_windows.schema)).add(rank_col, LongType()),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.append(batch_id, top_n_per_window(batch_df, count, order_by, rank_col))

    return for_each_batch(closed_windows, folder, output, process_batch)


def copy_first_arrivals(
    stream: DataFrame, folder: str, count: int, divided_by: str | None = None
) -> StreamJob:
    """Append only the first ``count`` rows in arrival order. Unlike ``limit``, this is deterministic across reruns."""
    output = AppendTable(
        stream.sparkSession, output_path(folder), stream.schema, divided_by
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows_written = output.notes(batch_id).get("written", 0)
        if rows_written < count:
            output.append(
                batch_id,
                get_first_arrivals(batch_df, count - rows_written),
                written=rows_written + F.count("*"),
            )

    return for_each_batch(stream, folder, output, process_batch)
