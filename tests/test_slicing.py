"""Order-dependent operators match a sequential pass over each key and distribute skewed keys evenly."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import make_df, settings, values
from tideline.jobs.watermark_reports import write_sorted
from tideline.operators import scans
from tideline.operators.asof import asof_join
from tideline.operators.ordering import (
    EVENT_ORDER,
    UnsupportedStreamSortError,
    get_first_arrivals,
    with_sort_position,
)
from tideline.operators.runs import sessionize, find_consecutive_runs
from tideline.operators.slicing import (
    MAX_ROWS_SETTING,
    MIN_ROWS_SETTING,
    slice_events,
    slice_series,
)
from tideline.operators.smoothing import with_exponential_moving_average
from tideline.sources.datasets import read_stream
from tideline.sources.schemas import CLICKS

SCHEMA = "seq bigint, key string, event_time timestamp, value double"


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, {MAX_ROWS_SETTING: "19"}):
        yield


def _generate_rows(event_times: list[float | None]) -> list[tuple]:
    rng = Random(5)
    keys = ["hot", "hot", "hot", "", None, *"abc"]
    amounts = [None, None, *map(float, range(-3, 9))]
    return [
        (seq, rng.choice(keys), time, rng.choice(amounts))
        for seq, time in enumerate(event_times)
    ]


def _group_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2] is not None, row[2], row[0])):
        rows_by_key[row[1]].append(row)
    return list(rows_by_key.values())


def _build_all_scans() -> dict[str, scans.Scan]:
    value = col("value")
    return {
        "position": scans.position(),
        "previous": scans.previous(value),
        "following": scans.following(value),
        "last_known": scans.last_known(value),
        "running_sum": scans.running_sum(value),
        "total": scans.total(value),
        "max_so_far": scans.running_max(value),
        "max_before": scans.running_max(value, inclusive=False),
        "min_from_here": scans.remaining_min(value),
        "min_after": scans.remaining_min(value, inclusive=False),
    }


def _compute_expected_scans(rows: list[tuple]) -> list[tuple]:
    def drop_nulls(amounts: list[float | None]) -> list[float]:
        return [amount for amount in amounts if amount is not None]

    expected = []
    for key_rows in _group_rows_by_key(rows):
        amounts = [None, *[row[3] for row in key_rows], None]
        for position, row in enumerate(key_rows, 1):
            non_null_prefix = drop_nulls(amounts[: position + 1])
            scan_values = (
                position,
                amounts[position - 1],
                amounts[position + 1],
                non_null_prefix[-1] if non_null_prefix else None,
                sum(non_null_prefix),
                sum(drop_nulls(amounts)),
                max(non_null_prefix, default=None),
                max(drop_nulls(amounts[:position]), default=None),
                min(drop_nulls(amounts[position:]), default=None),
                min(drop_nulls(amounts[position + 1 :]), default=None),
            )
            expected.append(row + scan_values)
    return sorted(expected)


def test_event_scans_handle_tied_and_null_timestamps(spark):
    rows = _generate_rows(
        Random(1).choices([None, 5, 5, 5, 5.001, -60, *range(10)], k=200)
    )
    scanned_df = slice_events(make_df(spark, SCHEMA, rows), EVENT_ORDER, ["key"]).scan(
        **_build_all_scans()
    )
    assert values(scanned_df) == _compute_expected_scans(rows)


@pytest.mark.parametrize("max_rows", ["1", "19"])
@pytest.mark.parametrize("name", ["previous", "following"])
def test_lag_and_lead_cross_slice_boundaries_without_join(spark, name, max_rows):
    rows = _generate_rows(Random(7).choices([None, 5, 5, 5.001, -60, *range(4)], k=60))
    column_index = 4 + list(_build_all_scans()).index(name)
    with settings(spark, {MAX_ROWS_SETTING: max_rows}):
        scanned_df = slice_events(
            make_df(spark, SCHEMA, rows), EVENT_ORDER, ["key"]
        ).scan(found=_build_all_scans()[name])
    assert values(scanned_df) == [
        (*row[:4], row[column_index]) for row in _compute_expected_scans(rows)
    ]
    assert "Join" not in scanned_df._jdf.queryExecution().optimizedPlan().toString()


def test_lag_distinguishes_composite_keys_by_null_position(spark):
    df = spark.range(100).selectExpr(
        "id AS seq", "if(id % 2 = 0, 1, NULL) AS a", "if(id % 2 = 1, 1, NULL) AS b"
    )
    scanned_df = slice_events(df, ["seq"], ["a", "b"]).scan(
        before=scans.previous("seq")
    )
    assert values(scanned_df, "seq", "before") == [
        (0, None),
        (1, None),
        *zip(range(2, 100), range(98)),
    ]


def test_lag_handles_invalid_utf8_sort_keys(spark):
    # Synthetic test data with deliberately invalid UTF-8.
    df = spark.range(100).selectExpr(
        "id AS seq", "concat(string(X'FF'), id + 100) AS text"
    )
    scanned_df = slice_events(df, ["text"]).scan(before=scans.previous("seq"))
    assert values(scanned_df, "seq", "before") == [
        (0, None),
        *zip(range(1, 100), range(99)),
    ]


def test_lag_reads_input_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(200, numPartitions=2).mapInArrow(count_rows, "id long")
    assert (
        len(values(slice_events(df, ["id"]).scan(before=scans.previous("id")))) == 200
    )
    assert rows_read.value == 400


def test_slices_are_sized_from_small_sample(spark):
    df = spark.range(400_000).selectExpr(
        "id AS seq", "if(id % 3 = 0, -1, id % 5000) AS key"
    )
    with settings(spark, {MIN_ROWS_SETTING: "50000", MAX_ROWS_SETTING: "50000"}):
        scanned_df = slice_events(df, ["seq"], ["key"]).scan(
            before=scans.previous("seq")
        )
    partition_stats = values(
        scanned_df.groupBy(spark_partition_id()).agg(F.count("*"), F.count("before"))
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 65_000
    assert sum(lag_count for _, _, lag_count in partition_stats) == 400_000 - 5_001


def test_series_scans_span_multiple_calendar_slices(spark):
    rows = _generate_rows(Random(2).sample(range(-9_000, 9_000, 60), 200))
    scanned_df = slice_series(make_df(spark, SCHEMA, rows), "event_time", ["key"]).scan(
        **_build_all_scans()
    )
    assert values(scanned_df) == _compute_expected_scans(rows)


def test_skewed_key_with_identical_timestamps_is_partitioned_evenly(spark):
    df = spark.range(120_000).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, -1, id % 5000) AS key",
        "timestamp_millis(if(id % 3 = 0, 0, id)) AS event_time",
    )
    with settings(spark, {MAX_ROWS_SETTING: "10000"}):
        scanned_df = slice_events(df, EVENT_ORDER, ["key"]).scan(place=scans.position())
    partition_stats = values(
        scanned_df.groupBy(spark_partition_id()).agg(F.count("*"), F.max("place"))
    )
    assert len(partition_stats) == 12
    assert max(row_count for _, row_count, _ in partition_stats) < 13_000
    assert max(position for _, _, position in partition_stats) == 40_000


def test_strings_sort_in_utf8_byte_order(spark):
    texts = [
        None,
        "",
        " ",
        '"',
        "\\",
        "\n",
        "\0",
        "B",
        "a",
        "a ",
        "é",
        "é",
        "￮",
        "\U0001f600",
    ] * 9
    sorted_df = with_sort_position(
        make_df(spark, "seq bigint, text string", enumerate(texts)), ["text", "seq"]
    )
    expected = sorted(
        range(len(texts)),
        key=lambda seq: (texts[seq] is not None, (texts[seq] or "").encode(), seq),
    )
    assert values(sorted_df, "sort_position", "seq") == list(enumerate(expected, 1))


def test_sort_handles_extreme_timestamps_and_64_bit_positions(spark):
    df = spark.range(-50, 50).selectExpr(
        "-id AS seq", "timestamp_micros(id * 9000000000000001) AS event_time"
    )
    sorted_df = with_sort_position(df, first_position=2**40)
    assert values(sorted_df, "sort_position", "seq") == list(
        enumerate(range(50, -50, -1), 2**40)
    )


def test_filter_preserves_sort_positions(spark):
    sorted_df = with_sort_position(
        spark.range(100).selectExpr("99 - id AS seq"), ["seq"]
    )
    assert values(sorted_df.filter("seq IN (7, 50)")) == [(7, 8), (50, 51)]


def test_write_sorted_preserves_order_across_files(spark, tmp_path):
    rows = _generate_rows(Random(3).choices([None, *range(30)], k=200))
    write_sorted(make_df(spark, SCHEMA, rows), str(tmp_path))
    files = sorted(Path(tmp_path).glob("*/*.parquet"))
    assert len(files) > 1
    assert [
        pos
        for file in files
        for pos in pq.read_table(file)["sort_position"].to_pylist()
    ] == [*range(1, 201)]


def test_global_sort_rejects_streaming_input(spark, awkward_dir):
    with pytest.raises(UnsupportedStreamSortError, match="click_id.*bounded input"):
        with_sort_position(read_stream(spark, awkward_dir, CLICKS), ["click_id", "seq"])


@pytest.mark.parametrize(
    ("tasks", "count"), [(2, 5), (30, 5), (4, 40), (4, 200), (4, 0)]
)
@pytest.mark.parametrize("seq", ["id", "id * 37 % 100"])
def test_first_arrivals_are_independent_of_partitioning_and_row_order(
    spark, tasks, count, seq
):
    df = spark.range(0, 100, numPartitions=tasks).selectExpr(f"{seq} AS seq")
    assert values(get_first_arrivals(df, count)) == [
        (i,) for i in range(min(count, 100))
    ]


def test_consecutive_runs_span_slice_boundaries(spark):
    amounts = (
        [1.0] * 70 + [2.0, 1.0, 1.0] + [3.0] * 45 + Random(4).choices([1.0, 2.0], k=60)
    )
    rows = [
        (seq, "hot" if seq % 9 else None, seq // 4, amount)
        for seq, amount in enumerate(amounts)
    ]
    expected = set()
    for key_rows in _group_rows_by_key(rows):
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[3])]
        for run_no, run in enumerate(runs, 1):
            next_seq = runs[run_no][0][0] if run_no < len(runs) else None
            expected.add((run[0][1], run_no, len(run), run[0][0], run[-1][0], next_seq))
    actual = find_consecutive_runs(
        make_df(spark, SCHEMA, rows), ["key"], "value", lambda prev, curr: prev == curr
    )
    actual = values(
        actual, "key", "run_no", "row_count", "first.seq", "last.seq", "next.seq"
    )
    assert (len(actual), set(actual)) == (len(expected), expected)


@pytest.mark.parametrize("alpha", [0.001, 0.1, 1.0])
def test_ema_uses_full_history_across_slices_and_batches(spark, alpha):
    rows = _generate_rows(Random(6).choices(range(40), k=200))
    expected = {}
    for key_rows in _group_rows_by_key([row for row in rows if row[3] is not None]):
        ema = key_rows[0][3]
        for seq, _, _, amount in key_rows:
            ema = expected[seq] = alpha * amount + (1 - alpha) * ema
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        smoothed_df = with_exponential_moving_average(
            make_df(spark, SCHEMA, rows), ["key"], "value", alpha
        )
        assert dict(values(smoothed_df, "seq", "smoothed_value")) == pytest.approx(
            expected, rel=1e-12, abs=1e-12
        )


def test_ema_of_constant_series_is_exact(spark):
    df = make_df(spark, SCHEMA, [(seq, "hot", seq, 19.99) for seq in range(100)])
    assert set(
        values(
            with_exponential_moving_average(df, ["key"], "value", 0.1), "smoothed_value"
        )
    ) == {(19.99,)}


def test_asof_join_finds_latest_match_across_slices(spark):
    clicks = [
        (1, "a", 0, None),
        (3, "a", 10, None),
        (2, "a", 10, None),
        (4, None, 10, None),
        (5, "a", None, None),
    ]
    orders = [
        (0, "a", 10, None),
        (1, "a", 610, None),
        (2, "a", 610.001, None),
        (3, "a", -0.001, None),
    ]
    orders += [
        (4, None, 10, None),
        (5, "a", None, None),
        *[(seq, "a", 9.999, None) for seq in range(6, 100)],
    ]
    joined_df = asof_join(
        make_df(spark, SCHEMA, orders),
        make_df(spark, SCHEMA, clicks),
        "key",
        "key",
        "10 minutes",
    )
    assert [click for _, click in values(joined_df, "seq", "match.seq")] == [
        3,
        3,
        None,
        None,
        None,
        None,
        *[1] * 94,
    ]


def test_session_ends_only_when_gap_is_exceeded(spark):
    times = [0, 300, 600, 900.001, 1199, 1200, None, 9_000]
    sessions_df = sessionize(
        make_df(spark, SCHEMA, [(i, "a", ts, None) for i, ts in enumerate(times)]),
        ["key"],
        "5 minutes",
    )
    assert values(sessions_df, "first.seq", "last.seq", "row_count") == [
        (0, 2, 3),
        (3, 5, 3),
        (7, 7, 1),
    ]
