"""Test that each batch is split once into late, ready and buffered rows, and each step scans only its own subset."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.support import FileStreamSource, track_row_reads, make_df, values
from tideline.sources.schemas import KEYED_CLICKS
from tideline.sources.scratch import scratch_scope
from tideline.sources.tables import AppendTable, SnapshotTable, read_result
from tideline.streaming.buffer import ReorderBuffer
from tideline.streaming.ordered import sort_stream
from tideline.streaming.rules import PerPartitionStrategy
from tideline.streaming.sinks import late_path

WATERMARK_STRATEGY = PerPartitionStrategy("5 seconds", [0], "60 seconds")


def _make_clicks(*rows: tuple) -> list[dict]:
    return [
        dict(
            zip(("seq", "arrival_time", "event_time"), row, strict=True), partition_no=0
        )
        for row in rows
    ]


def _count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows read by its scan nodes. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


@pytest.fixture
def release(spark, tmp_path):
    buffer = ReorderBuffer(
        make_df(spark, KEYED_CLICKS.schema, []), str(tmp_path), WATERMARK_STRATEGY
    )
    with scratch_scope():
        yield lambda batch_id, *rows: buffer.release(
            make_df(spark, KEYED_CLICKS.schema, _make_clicks(*rows)), batch_id
        )


def test_each_step_scans_only_its_own_rows(spark, release, monkeypatch):
    rows_scanned = {}
    monkeypatch.setattr(
        AppendTable,
        "append",
        lambda table, version, df: rows_scanned.update(late=_count_scanned_rows(df)),
    )
    monkeypatch.setattr(
        SnapshotTable,
        "replace",
        lambda table, df, *_, **__: rows_scanned.update(held=_count_scanned_rows(df)),
    )
    ready_df = release(0, (1, 0, 10), (2, 1, 1), (3, 2, 11), (4, 3, 20), (5, 4, 21))
    assert (rows_scanned, _count_scanned_rows(ready_df)) == ({"late": 1, "held": 2}, 2)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_preserves_duplicates_and_drops_only_null_event_times(spark, release, tmp_path):
    def read_buffered_rows() -> list[tuple]:
        return values(read_result(spark, f"{tmp_path}/held"), "seq", "event_time")

    assert values(release(0)) == []
    assert values(release(1, (1, 0, None))) == []
    ready_df = release(
        2,
        (2, 1, 10),
        (2, 1, 10),
        (3, 2, 5),
        (3, 2, 5),
        (None, 3, 15),
        (4, 3, 20),
        (4, 3, 20),
        (5, 4, None),
    )
    assert ready_df.columns == [*KEYED_CLICKS.schema.names, "wm"]
    assert values(ready_df, "seq", "event_time", "wm") == [
        (None, 15, 5),
        (2, 10, None),
        (2, 10, None),
    ]
    assert read_buffered_rows() == [(4, 20), (4, 20)]
    assert values(release(3, (6, 5, 30), (7, 6, None)), "seq", "wm") == [(4, 5), (4, 5)]
    assert read_buffered_rows() == [(6, 30)]
    assert values(
        read_result(spark, late_path(str(tmp_path))), "seq", "event_time", "wm"
    ) == [(3, 5, 5), (3, 5, 5)]


def test_sort_positions_continue_across_batches_without_rereading_output(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_move = AppendTable._move_into_place
    monkeypatch.setattr(
        AppendTable,
        "_move_into_place",
        lambda *args: track_row_reads(original_move(*args), rows_read),
    )
    source = FileStreamSource(spark, tmp_path / "clicks", KEYED_CLICKS.schema)
    job = sort_stream(source.stream(), str(tmp_path / "job"), "5 seconds")
    for batch in (
        [],
        [(1, 0, None)],
        [(2, 1, 1), (2, 1, 1), (3, 2, 10)],
        [(4, 3, 11)],
        [],
        [(5, 4, 30)],
    ):
        source.add(_make_clicks(*batch))
        job.run()
    assert values(job.result(), "sort_position", "seq") == [
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert rows_read.value == 0
