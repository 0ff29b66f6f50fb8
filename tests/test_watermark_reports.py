"""Tests for the summary metrics that watermark reports compute while writing their tables."""

from __future__ import annotations

import pytest

from tests.support import track_row_reads, make_df, values
from tideline.jobs.watermark_reports import write_watermark_reports
from tideline.sources.schemas import SHIFTED_CLICKS
from tideline.sources.tables import SnapshotTable, read_result

SUMMARY_METRICS = (
    "total_events",
    "late_events",
    "final_watermark",
    "released_events",
    "held_events",
)


def _report(spark, output_dir, rows):
    clicks = [
        dict(zip(("seq", "event_time", "arrival_time"), row, strict=True))
        for row in rows
    ]
    return write_watermark_reports(
        [(SHIFTED_CLICKS, make_df(spark, SHIFTED_CLICKS.schema, clicks))],
        str(output_dir),
    )


def test_only_sort_rereads_written_table(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = SnapshotTable.read
    monkeypatch.setattr(
        SnapshotTable,
        "read",
        lambda table: track_row_reads(original_read(table), rows_read),
    )
    summary_df = _report(spark, tmp_path, [(i, i, i) for i in range(100)])
    assert values(summary_df, *SUMMARY_METRICS) == [(100, 0, 98, 99, 1)]
    assert rows_read.value == 3 * 100


@pytest.mark.parametrize(
    ("rows", "figures"),
    [
        pytest.param([], (0, 0, None, 0, 0), id="no rows"),
        pytest.param(
            [(1, None, 0), (2, None, 1)], (2, 0, None, 0, 0), id="no event times"
        ),
        pytest.param([(1, 5, 0), (2, 5.5, 1)], (2, 0, 4.5, 0, 2), id="all held"),
        pytest.param(
            [(1, 5, 0), (2, 4, 1), (3, 4.001, 1), (4, None, 2)],
            (4, 1, 4, 1, 2),
            id="at the watermark",
        ),
        pytest.param(
            [(1, 5, 0), (1, 5, 0), (2, 1, 1), (2, 1, 1), (None, 2, 1)],
            (5, 3, 4, 3, 2),
            id="repeats",
        ),
        pytest.param(
            [(1, 5, 0), (2, 99, None)],
            (1, 1, 4, 0, 1),
            id="a row without arrival only moves time on",
        ),
        pytest.param([(1, 5, None)], (0, 0, None, 0, 0), id="no arrivals"),
    ],
)
def test_summary_matches_written_tables_for_edge_cases(spark, tmp_path, rows, figures):
    summary_df = _report(spark, tmp_path, rows)
    assert values(summary_df, *SUMMARY_METRICS) == [figures]
    assert [dtype for _, dtype in summary_df.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "timestamp",
        "bigint",
        "bigint",
    ]
    counts = [
        read_result(spark, f"{tmp_path}/{SHIFTED_CLICKS.name}/{name}").count()
        for name in ("tagged", "released")
    ]
    assert [tuple(counts)] == values(summary_df, "total_events", "released_events")
