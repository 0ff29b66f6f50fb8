"""Tests that incremental queries account for every row when rerun after appends to their input table."""

from __future__ import annotations

import pytest

from tests.support import FileStreamSource, run_cases_concurrently, values
from tideline.plans import get_query_catalog
from tideline.sources.loads import OutOfOrderRowsError
from tideline.sources.schemas import EVENT_SOURCES
from tideline.sources.scratch import scratch_scope

QUERIES = get_query_catalog()

# (event_time, arrival_time) rows appended before each of three runs. The second batch starts in the hour the first ended.
INPUT_BATCHES = [
    [(10, 10)],
    [(5, 20), (4_000, 4_000)],
    [(3_700, 4_100), (8, 4_200), (7_300, 7_300)],
]

EXPECTED = {
    "backfill_late_windows": (
        ["window_start", "order_count", "first_count", "corrections", "last_load"],
        [
            (0, 3, 2, 1, 3_600),
            (3_660, 1, 1, 0, 3_600),
            (3_960, 1, 1, 0, 3_600),
            (7_260, 1, 1, 0, 7_200),
        ],
    ),
    "merge_latest_orders": (
        ["seq", "first_load", "last_load", "version_no"],
        [(7_300, 0, 7_200, 3)],
    ),
    "stream_current_watermark": (
        ["seq", "wm"],
        [(10, None), (20, None), (4_000, 5), (4_100, 5), (4_200, 5), (7_300, 3_995)],
    ),
    "stream_late_totals": (
        ["batch_hour", "total_events", "late_events"],
        [(0, 2, 0), (3_600, 5, 1), (7_200, 6, 1)],
    ),
    "stream_late_count_per_thousand": (["block_no", "late_events"], [(1, 1)]),
    "stream_lateness_profile": (
        ["delay_ms", "batch_hour", "row_count", "late_count"],
        [
            (delay, hour, row_count, int(hour == 3_600 and delay <= 1_000))
            for delay in (0, 1_000, 5_000, 60_000, 600_000)
            for hour, row_count in ((0, 2), (3_600, 3), (7_200, 1))
        ],
    ),
    "stream_latest_order_changelog": (
        ["batch_no", "seq"],
        [(1, 10), (3, 10), (3, 4_000), (5, 4_000), (5, 7_300)],
    ),
    "stream_on_time_clicks": (["seq"], [(10,), (20,), (4_000,), (4_100,), (7_300,)]),
    "stream_watermark_progress": (
        ["batch_hour", "row_count", "wm", "next_wm"],
        [(0, 2, None, 5), (3_600, 3, 5, 3_995), (7_200, 1, 3_995, 7_295)],
    ),
    "stream_window_count_changelog": (
        ["batch_no", "window_start", "order_count"],
        [
            (1, 10, 1),
            (2, 5, 1),
            (3, 4_000, 1),
            (4, 5, 1),
            (4, 5, 2),
            (4, 3_700, 1),
            (5, 7_300, 1),
        ],
    ),
    "stream_windows_with_late_output": (
        ["window_start", "order_count", "diverted_count"],
        [(5, 1, 1), (10, 1, 0), (3_700, 0, 1), (4_000, 1, 0), (7_300, 1, 0)],
    ),
}


class IncrementalQueryHarness:
    """Appends the same rows to every event table and reruns one query using the same job directory."""

    def __init__(self, spark, root, name: str):
        self._spark = spark
        self._root = root
        self._query = QUERIES[name]
        sources = EVENT_SOURCES.values()
        self._tables = [
            FileStreamSource(spark, root / f"{source.name}.parquet", source.schema)
            for source in sources
        ]

    def run_after(self, batch: list[tuple[int, int]]):
        for table in self._tables:
            table.add(
                [
                    {
                        "seq": arrival_time,
                        "event_time": event_time,
                        "arrival_time": arrival_time,
                    }
                    for event_time, arrival_time in batch
                ]
            )
        with scratch_scope():
            return self._query(
                self._spark, str(self._root), folder=str(self._root / "job")
            ).toArrow()


@pytest.fixture(scope="module")
def final_result(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("growing")

    def run_query(name: str):
        harness = IncrementalQueryHarness(spark, root / name, name)
        return [harness.run_after(batch) for batch in [*INPUT_BATCHES, []]][-1]

    yield from run_cases_concurrently(request, run_query)


@pytest.mark.parametrize("name", EXPECTED)
def test_rerun_processes_new_hours_and_rest_of_partial_hour(final_result, name):
    columns, expected_rows = EXPECTED[name]
    assert values(final_result(name=name), *columns) == expected_rows


@pytest.mark.parametrize("name", ["stream_late_totals", "backfill_late_windows"])
def test_new_row_below_high_water_mark_raises(spark, tmp_path, name):
    harness = IncrementalQueryHarness(spark, tmp_path, name)
    harness.run_after([(10, 10)])
    with pytest.raises(OutOfOrderRowsError, match="1 new rows"):
        harness.run_after([(9, 9), (20, 20)])
