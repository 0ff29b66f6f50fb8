"""Tests for watermarks and late data using ten out-of-order clicks, in batch mode and as four micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import BASE_TIME, FileStreamSource, make_df, values
from tideline.functions.draws import jitter
from tideline.jobs import shop_streams
from tideline.operators import lateness
from tideline.operators.dedup import latest_per_key
from tideline.operators.ordering import UnsupportedStreamSortError, get_first_arrivals
from tideline.operators.sketches import distinct_estimate
from tideline.operators.watermarks import with_watermark
from tideline.operators.windows import Measure, hop, tumble
from tideline.sources.generators import generate_arrivals
from tideline.sources.schemas import SHIFTED_CLICKS
from tideline.sources.tables import read_result
from tideline.streaming.job import UpdatingInputError, StreamJob
from tideline.streaming.ordered import sort_stream
from tideline.streaming.sinks import late_path
from tideline.streaming.watermarks import (
    count_late_per_block,
    divert_late_rows,
    publish_late_totals,
    tag_with_watermark,
    try_delays,
)
from tideline.streaming.windows import WindowsWithLateOutput

DELAY = "1 second"
_EVENT_TIMES = [[110, 100], [109, 108, 112], [109, 111, 110.5, 120], [130]]
_SEQ = count()
EVENT_BATCHES = [
    [
        {
            "seq": next(_SEQ),
            "user_id": 1,
            "event_time": time,
            "arrival_time": 200 + batch_index,
        }
        for time in times
    ]
    for batch_index, times in enumerate(_EVENT_TIMES)
]
EXPECTED_WATERMARKS = list(
    enumerate([None, None, 109, 109, 109, 111, 111, 111, 111, 119])
)
EXPECTED_LATE_EVENTS = [(2, 0), (3, 1_000), (5, 2_000), (6, 0), (7, 500)]
EXPECTED_TOTALS = [(2, 0), (5, 2), (9, 5), (10, 5)]


@pytest.fixture
def clicks(spark):
    return make_df(
        spark, SHIFTED_CLICKS.schema, [row for batch in EVENT_BATCHES for row in batch]
    )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "clicks", SHIFTED_CLICKS.schema)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def play(inbox, folder):
    """Provide a function that rebuilds and runs a job for each micro-batch, then returns the final result."""

    def run_batches(build_job: Callable[..., StreamJob], *args) -> DataFrame:
        for batch in EVENT_BATCHES:
            inbox.add(batch)
            result_df = build_job(inbox.stream(), folder, *args).drain()
        return result_df

    return run_batches


def test_watermark_starts_null_and_advances_per_batch(clicks):
    assert values(with_watermark(clicks, DELAY), "seq", "wm") == EXPECTED_WATERMARKS


def test_row_exactly_at_watermark_is_late(clicks):
    on_time_df, late_df = lateness.split_late(with_watermark(clicks, DELAY))
    assert values(late_df, "seq", "late_ms") == EXPECTED_LATE_EVENTS
    assert values(on_time_df, "seq") == [(0,), (1,), (4,), (8,), (9,)]


def test_running_late_totals_in_batch_mode(clicks):
    assert (
        values(
            lateness.compute_running_late_totals(clicks, DELAY),
            "total_events",
            "late_events",
        )
        == EXPECTED_TOTALS
    )


@pytest.mark.parametrize(("first", "expected"), [(2, []), (5, [(2,)])])
def test_count_late_returns_no_row_when_count_is_zero(clicks, first, expected):
    assert (
        values(
            lateness.count_late(
                with_watermark(get_first_arrivals(clicks, first), DELAY)
            )
        )
        == expected
    )


def test_finds_minimum_delay_that_meets_target(clicks):
    delays_df = lateness.find_min_watermark_delays(clicks, [500, 501, 900, 1000])
    assert values(delays_df, "target_per_mille", "delay_ms", "late_events") == [
        (500, 0, 5),
        (501, 1_001, 3),
        (900, 2_001, 1),
        (1000, 3_001, 0),
    ]


def test_sort_buffers_rows_above_watermark(clicks):
    expected = []
    for delay in (0, 2, 10):
        for batch_index in range(len(_EVENT_TIMES)):
            seen_times = [
                ts for times in _EVENT_TIMES[: batch_index + 1] for ts in times
            ]
            expected.append(
                (
                    delay * 1000,
                    200 + batch_index,
                    sum(ts > max(seen_times) - delay for ts in seen_times),
                )
            )
    assert (
        values(
            lateness.count_buffered_rows(
                clicks, ["0 seconds", "2 seconds", "10 seconds"]
            )
        )
        == expected
    )


def test_late_rate_is_about_two_thirds_live_and_near_zero_on_replay(spark):
    arrivals_df = generate_arrivals(spark, 100_000, BASE_TIME)
    jittered_df = arrivals_df.withColumn(
        "event_time", jitter("event_time", col("seq"), 5)
    )
    rates_df = lateness.compute_late_rates(
        jittered_df, [DELAY, "5 seconds"], ["200 milliseconds", "200 seconds", "1 hour"]
    )
    late_pct = {
        (delay, tick): rate
        for delay, tick, rate in values(rates_df, "delay_ms", "tick_ms", "late_percent")
    }
    assert 62 < late_pct[1_000, 200] < 67
    assert 0 < late_pct[1_000, 200_000] < 1
    assert late_pct[1_000, 3_600_000] == late_pct[5_000, 200] == 0


def test_streaming_watermarks_match_batch_mode(play):
    assert values(play(tag_with_watermark, DELAY), "seq", "wm") == EXPECTED_WATERMARKS


def test_streaming_late_rows_match_batch_mode(spark, play, folder):
    assert values(play(divert_late_rows, DELAY), "seq") == [
        (0,),
        (1,),
        (4,),
        (8,),
        (9,),
    ]
    assert (
        values(read_result(spark, late_path(folder)), "seq", "late_ms")
        == EXPECTED_LATE_EVENTS
    )


@pytest.mark.parametrize(
    ("limit", "expected"), [(None, EXPECTED_TOTALS), (3, [(2, 0), (3, 1)])]
)
def test_stream_publishes_totals_after_each_batch(play, limit, expected):
    assert (
        values(play(publish_late_totals, DELAY, limit), "total_events", "late_events")
        == expected
    )


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(None, [(1, 1), (2, 2), (3, 2)]), (4, [(1, 1), (2, 1)]), (2, [])],
)
def test_late_counts_per_block_span_batches_and_omit_zeros(play, limit, expected):
    assert values(play(count_late_per_block, DELAY, 3, limit)) == expected


def test_counts_late_rows_for_each_candidate_delay(play):
    late_counts_df = play(try_delays, ["2 seconds", DELAY, "1000 milliseconds"]).filter(
        "late_count > 0"
    )
    expected = [(1_000, 201, 2), (1_000, 202, 3), (2_000, 201, 1), (2_000, 202, 1)]
    assert values(late_counts_df, "delay_ms", "first_arrival", "late_count") == expected


def test_stream_sort_accounts_for_every_row(spark, play, folder):
    assert values(play(sort_stream, DELAY), "sort_position", "event_time") == [
        (1, 100),
        (2, 110),
        (3, 112),
        (4, 120),
    ]
    assert values(read_result(spark, late_path(folder)), "seq") == [
        (seq,) for seq, _ in EXPECTED_LATE_EVENTS
    ]
    assert values(read_result(spark, f"{folder}/held"), "event_time") == [(130,)]


def test_closed_windows_are_emitted_once_and_evicted_from_state(spark, play, folder):
    closed_windows_df = play(shop_streams.final_counts, DELAY)
    assert values(closed_windows_df, "window_start", "order_count") == [
        (100, 1),
        (105, 2),
        (110, 4),
        (120, 1),
    ]
    state_df = spark.read.format("statestore").load(f"{folder}/checkpoint")
    assert values(state_df, "key.window_start") == [(130,)]


def test_updating_counts_include_late_rows(play):
    assert values(play(shop_streams.updating_counts)) == [
        (100, 1),
        (105, 3),
        (110, 4),
        (120, 1),
        (130, 1),
    ]


def test_windows_with_late_output_merge_sketches_across_batches(spark, play, folder):
    def build_job(stream: DataFrame, job_dir: str) -> StreamJob:
        measures = {
            "users": distinct_estimate("user_id"),
            "clicks": distinct_estimate("seq"),
        }
        return WindowsWithLateOutput(
            stream, job_dir, tumble("5 seconds"), DELAY, **measures
        ).job

    closed_windows = values(play(build_job), "window_start", "users", "clicks")
    assert closed_windows == [(100, 1, 1), (105, 1, 2), (110, 1, 4), (120, 1, 1)]
    assert values(read_result(spark, late_path(folder)), "seq") == [(5,)]


def test_row_is_routed_to_late_output_only_for_closed_windows(spark, play, folder):
    def build_job(stream: DataFrame, job_dir: str) -> StreamJob:
        windows = hop("10 seconds", "5 seconds")
        return WindowsWithLateOutput(
            stream, job_dir, windows, DELAY, clicks=Measure(F.count("*"))
        ).job

    assert values(play(build_job), "window_end", "clicks") == [
        (105, 1),
        (110, 3),
        (115, 7),
        (120, 4),
        (125, 1),
    ]
    assert values(read_result(spark, late_path(folder)), "seq", "window_end") == [
        (5, 110)
    ]


def test_stream_sort_supports_only_event_time(inbox, folder):
    with pytest.raises(UnsupportedStreamSortError, match="cannot sort a stream by url"):
        sort_stream(inbox.stream(), folder, DELAY, by="url")


def test_watermark_tagging_requires_append_only_input(inbox, folder):
    with pytest.raises(UpdatingInputError, match="append-only"):
        tag_with_watermark(
            latest_per_key(inbox.stream(), ["user_id"]), folder, DELAY
        ).run()


def test_batch_and_streaming_apis_reject_mismatched_input(clicks, inbox, folder):
    with pytest.raises(ValueError, match="expected stored rows"):
        with_watermark(inbox.stream(), DELAY)
    with pytest.raises(ValueError, match="expected a stream"):
        tag_with_watermark(clicks, folder, DELAY)
