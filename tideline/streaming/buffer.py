"""Buffer streaming rows until the watermark passes their event time.

Each batch emits a later event-time range than the previous one. Only rows ahead of the watermark are
kept in state, so a backlog of any size passes straight through, and nothing is grouped by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tideline.functions.times import timestamp_literal
from tideline.operators.filters import filter_not_null
from tideline.operators.watermarks import is_late
from tideline.sources.tables import AppendTable, SnapshotTable
from tideline.streaming.rules import WatermarkStrategy, provisional_watermark
from tideline.streaming.sinks import late_path

_STATUS_COLUMN = "_fate"
_STATUSES = ("late", "due", "early")


class ReorderBuffer:
    """Buffers rows for the job in ``folder`` and writes those too late to reorder to a separate table."""

    def __init__(self, stream: DataFrame, folder: str, strategy: WatermarkStrategy):
        self.schema = stream.withColumn("wm", timestamp_literal(None)).schema
        self._rule = strategy
        self._held = SnapshotTable(stream.sparkSession, f"{folder}/held", self.schema)
        self._late = AppendTable(stream.sparkSession, late_path(folder), self.schema)

    def release(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Process a batch and return the rows ready to emit, with ``wm``. Rows with a null event time are dropped."""
        watermarked_df, state = self._rule.advance(batch_df, self._held.notes(batch_id))
        is_ready = is_late(timestamp_literal(state["watermark"]))
        status = when(is_late(), "late").when(is_ready, "due").otherwise("early")
        classified_df = self._rule.reusable(
            filter_not_null(watermarked_df, "event_time").withColumn(
                _STATUS_COLUMN, status
            ),
            _STATUS_COLUMN,
            len(_STATUSES),
        )
        late_df, ready_df, pending_df = (
            classified_df.filter(col(_STATUS_COLUMN) == name).drop(_STATUS_COLUMN)
            for name in _STATUSES
        )
        buffered_df = self._held.read(batch_id)
        self._late.append(batch_id, late_df)
        self._held.replace(
            pending_df.unionByName(buffered_df.filter(~is_ready)), batch_id, **state
        )
        return ready_df.unionByName(buffered_df.filter(is_ready))

    def watermark_after(self, batch_id: int) -> int | None:
        """The watermark, in epoch milliseconds, that released the rows of a batch."""
        return self._held.notes(batch_id + 1)["watermark"]

    def due_at_end(self) -> DataFrame | None:
        """Return the buffered rows to emit if no more input arrives, or None if the strategy never leaves any."""
        watermark = provisional_watermark(self._held.notes())
        return (
            None
            if watermark is None
            else self._held.read().filter(is_late(timestamp_literal(watermark)))
        )
