"""An empty or stalled partition holds back the watermark until the idle timeout expires."""

from __future__ import annotations

from itertools import pairwise

import pytest

from tests.support import FileStreamSource, make_df, values
from tideline.jobs.shop_streams import counts_with_late_output
from tideline.operators.partitions import (
    find_idle_periods,
    count_late_by_partition,
    observe_partitions,
    evaluate_idle_timeouts,
    watermark_checks,
)
from tideline.sources.schemas import KEYED_CLICKS
from tideline.sources.tables import read_result
from tideline.streaming.ordered import sort_stream, stream_row_changes
from tideline.streaming.partitions import alert_on_idle_partitions
from tideline.streaming.rules import PerPartitionStrategy
from tideline.streaming.sinks import late_path

DELAY = "5 seconds"


def _make_click(
    partition_no: int, arrival_time: float, event_time: float | None = None
) -> dict:
    ts = arrival_time if event_time is None else event_time
    return {
        "seq": round(arrival_time * 1000),
        "partition_no": partition_no,
        "arrival_time": arrival_time,
        "event_time": ts,
    }


# Ten seconds of clicks at 50 per second, all in the first of two partitions.
SINGLE_PARTITION_CLICKS = [_make_click(0, i / 50) for i in range(500)]


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "clicks", KEYED_CLICKS.schema)


def test_rows_are_emitted_only_after_idle_timeout_expires(spark):
    progress = observe_partitions(
        make_df(spark, KEYED_CLICKS.schema, SINGLE_PARTITION_CLICKS), [0, 1]
    )
    assert values(
        evaluate_idle_timeouts(
            progress, DELAY, ["0 seconds", "10 seconds", "60 seconds"]
        )
    ) == [
        (0, None, None, 0, 0, 500),
        (10_000, 10, 4.98, 0, 250, 250),
        (60_000, None, None, 0, 0, 500),
    ]


def test_watermark_does_not_regress_when_slow_partition_resumes(spark):
    clicks = [
        _make_click(0, 0),
        _make_click(1, 0.5),
        _make_click(0, 30),
        _make_click(1, 31, event_time=2),
        _make_click(0, 35),
        _make_click(0, 50),
    ]
    progress = observe_partitions(make_df(spark, KEYED_CLICKS.schema, clicks), [0, 1])
    checks_df = watermark_checks(progress, DELAY, ["10 seconds"])
    expected = [(1, 0, -5), (31, 1, 25), (32, 0, 25), (36, 0, 25), (51, 1, 45)]
    assert values(checks_df, "check_time", "idle_partitions", "wm") == expected


def test_gap_equal_to_timeout_counts_as_idle(spark):
    clicks = [
        _make_click(0, 0),
        _make_click(0, 10),
        _make_click(0, 19.999),
        _make_click(9, 99),
    ]
    progress = observe_partitions(make_df(spark, KEYED_CLICKS.schema, clicks), [0, 1])
    assert values(find_idle_periods(progress, ["10 seconds"])) == [
        (10_000, 0, 10, 10),
        (10_000, 1, 10, None),
    ]
    with pytest.raises(ValueError, match="shorter than the check interval"):
        find_idle_periods(progress, ["999 milliseconds"])


def test_stream_without_idle_timeout_waits_for_empty_partition(inbox, tmp_path):
    def run_job() -> list[tuple]:
        job = sort_stream(
            inbox.stream(),
            str(tmp_path / "job"),
            PerPartitionStrategy(DELAY, [0, 1], "0 seconds"),
        )
        return values(job.drain(), "sort_position", "event_time")

    inbox.add(SINGLE_PARTITION_CLICKS)
    assert run_job() == []
    inbox.add(
        [_make_click(1, 600, event_time=-1), _make_click(1, 601, event_time=5.02)]
    )
    assert run_job() == [(1, -1), (2, 0), (3, 0.02)]


def test_rows_from_idle_partition_are_late_after_timeout(spark, inbox, tmp_path):
    job_dir = str(tmp_path / "job")
    # The first batch extends past the check at second 10. The second has an arrival time before the first batch ends.
    for batch in (
        [*SINGLE_PARTITION_CLICKS, _make_click(0, 10, event_time=9)],
        [_make_click(1, 3.001, event_time=1)],
    ):
        inbox.add(batch)
        assert (
            sort_stream(
                inbox.stream(),
                job_dir,
                PerPartitionStrategy(DELAY, [0, 1], "10 seconds"),
            )
            .drain()
            .count()
            == 250
        )
    assert values(read_result(spark, late_path(job_dir)), "event_time", "wm") == [
        (1, 4.98)
    ]


@pytest.mark.parametrize("cuts", [(), (2,), (1, 2, 3)])
def test_subsecond_batch_boundaries_do_not_affect_result(spark, inbox, tmp_path, cuts):
    clicks = [
        _make_click(0, 100, 60),
        _make_click(0, 100.1, 100),
        _make_click(0, 100.6, 50),
        _make_click(0, 110, 200),
    ]
    job = sort_stream(
        inbox.stream(),
        str(tmp_path / "job"),
        PerPartitionStrategy(DELAY, [0], "60 seconds"),
    )
    for start, end in pairwise([0, *cuts, None]):
        inbox.add(clicks[start:end])
        job.run()
    assert values(job.result(), "sort_position", "event_time", "wm") == [
        (1, 50, None),
        (2, 60, None),
        (3, 100, None),
    ]
    assert values(read_result(spark, f"{job.folder}/output"), "event_time") == [
        (50,),
        (60,),
    ]
    assert values(read_result(spark, late_path(job.folder))) == []


def test_heartbeat_triggers_idle_timeout_after_last_click(spark, inbox, tmp_path):
    heartbeats = FileStreamSource(spark, tmp_path / "beats", KEYED_CLICKS.schema)
    strategy = PerPartitionStrategy(DELAY, [0, 1], "60 seconds", heartbeats.stream())
    job = sort_stream(inbox.stream(), str(tmp_path / "job"), strategy)
    inbox.add(SINGLE_PARTITION_CLICKS)
    for now, expected_count in [(59.999, 0), (3_600, 250)]:
        heartbeats.add([{"arrival_time": now}])
        assert job.drain().count() == expected_count


def test_empty_partition_keeps_windows_open_until_idle(spark, inbox, tmp_path):
    heartbeats = FileStreamSource(spark, tmp_path / "beats", KEYED_CLICKS.schema)
    strategy = PerPartitionStrategy(
        "1 second", [0, 1], "60 seconds", heartbeats.stream()
    )
    counts = counts_with_late_output(inbox.stream(), str(tmp_path / "job"), strategy)
    inbox.add(SINGLE_PARTITION_CLICKS)
    assert values(counts.job.drain()) == []
    heartbeats.add([{"arrival_time": 60}])
    assert values(counts.job.drain()) == [(0, 5, 250)]
    inbox.add([_make_click(1, 61, event_time=4.999), _make_click(1, 62, event_time=5)])
    assert values(counts.job.drain()) == [(0, 5, 250)]
    assert values(counts.open.read()) == [(5, 10, 251)]
    assert values(counts.late.read(), "event_time", "wm") == [(4.999, 8.98)]


def test_row_changes_wait_for_slowest_partition(inbox, tmp_path):
    strategy = PerPartitionStrategy("0 seconds", [0, 1], "0 seconds")
    job = stream_row_changes(inbox.stream(), str(tmp_path / "job"), strategy, "seq")
    inbox.add([_make_click(0, 1), _make_click(1, 2), _make_click(0, 9)])
    assert values(job.drain(), "event_time", "previous_seq") == [(1, None), (2, 1_000)]
    inbox.add([_make_click(1, 20, event_time=3), _make_click(1, 21, event_time=10)])
    assert values(job.drain(), "event_time", "previous_seq") == [
        (1, None),
        (2, 1_000),
        (3, 2_000),
        (9, 20_000),
    ]


def test_partitions_can_be_added_and_removed_between_observations(spark):
    previous_state = observe_partitions(
        make_df(spark, KEYED_CLICKS.schema, [_make_click(0, 0), _make_click(1, 4)]),
        [0, 1],
    ).standings()
    progress = observe_partitions(
        make_df(spark, KEYED_CLICKS.schema, [_make_click(0, 20)]),
        [0, 2],
        earlier=previous_state,
    )
    assert values(find_idle_periods(progress, ["10 seconds"])) == [
        (10_000, 0, 10, 20),
        (10_000, 2, 14, None),
    ]


def test_heartbeat_triggers_alerts_when_entire_topic_is_idle(spark, inbox, tmp_path):
    heartbeats = FileStreamSource(spark, tmp_path / "beats", KEYED_CLICKS.schema)

    def run_job() -> list[tuple]:
        job = alert_on_idle_partitions(
            inbox.stream(),
            str(tmp_path / "job"),
            [0, 1],
            "10 seconds",
            heartbeats.stream(),
        )
        return values(job.drain(), "alert_time", "partition_no", "alert")

    inbox.add([_make_click(0, 0), _make_click(0, 4)])
    assert run_job() == []
    heartbeats.add([{"arrival_time": 20}])
    assert run_job() == [(10, 1, "idle"), (14, 0, "idle")]
    inbox.add([_make_click(0, 19)])
    assert run_job() == [(10, 1, "idle"), (14, 0, "idle"), (20, 0, "resumed")]


def test_idle_alerts_reject_zero_timeout(inbox, tmp_path):
    with pytest.raises(ValueError, match="at least 1 second"):
        alert_on_idle_partitions(inbox.stream(), str(tmp_path), [0], "0 seconds")


def test_stalled_partition_has_extra_late_rows_when_fastest_partition_drives_watermark(
    spark,
):
    clicks = [
        _make_click(0, 0),
        _make_click(1, 1),
        _make_click(0, 60),
        _make_click(1, 61, event_time=2),
        _make_click(1, 62, event_time=-3),
    ]
    progress = observe_partitions(make_df(spark, KEYED_CLICKS.schema, clicks), [0, 1])
    assert values(count_late_by_partition(progress, DELAY)) == [
        (0, 2, 0, 0),
        (1, 3, 2, 1),
    ]
