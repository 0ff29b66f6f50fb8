"""Tests for windowing, change detection and deduplication against hand-computed results."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_millis, unix_millis

from tests.support import (
    BASE_TIME,
    FileStreamSource,
    assert_tables_equal,
    make_df,
    values,
)
from tideline.jobs import order_analytics
from tideline.jobs.order_analytics import (
    CUMULATING_WINDOW,
    TUMBLING_WINDOW,
    HOPPING_WINDOW,
)
from tideline.operators.changes import find_traffic_gaps
from tideline.operators.windows import (
    Measure,
    aggregate_panes,
    aggregate_windows,
    assign_windows,
    cascade_windows,
    cumulate,
    hop,
    tumble,
)
from tideline.sources.schemas import ORDERS
from tideline.streaming.sinks import append_to_table
from tideline.streaming.watermarks import declare_watermark

_COLUMNS = ("event_time", "customer_id", "product_id", "price")
_ORDERS = [
    (0.0, 3000, "1000", 10.00),
    (0.4, 3001, "1001", 20.00),
    (1.0, 3000, "1000", 12.50),
    (4.999, 3005, "1000", 11.25),
    (5.0, 3001, "1001", 25.00),
    (5.0, 3001, "1000", 30.00),
    (15.0, 3004, "1100", 99.75),
    (59.999, 3000, "1000", 50.00),
    (60.0, 3500, "1050", 100.00),
    (None, 3000, "1000", 1.00),
]
ROWS = [
    dict(zip(_COLUMNS, order, strict=True), seq=seq)
    for seq, order in enumerate(_ORDERS)
]


@pytest.fixture
def orders(spark):
    return make_df(spark, ORDERS.schema, ROWS)


@pytest.mark.parametrize(
    ("windows", "expected"),
    [
        (TUMBLING_WINDOW, [(0, 60, 59.999)]),
        (
            HOPPING_WINDOW,
            [(-30, 30, 29.999), (-15, 45, 44.999), (0, 60, 59.999), (15, 75, 74.999)],
        ),
        (CUMULATING_WINDOW, [(0, 30, 29.999), (0, 45, 44.999), (0, 60, 59.999)]),
    ],
)
def test_assigns_windows_to_order_on_boundary(orders, windows, expected):
    windowed_df = assign_windows(orders.filter("seq = 6"), windows)
    assert values(windowed_df, "window_start", "window_end", "window_time") == expected


def test_assigns_cumulating_windows_ending_after_event_time(orders):
    counts = values(assign_windows(orders, CUMULATING_WINDOW).groupBy("seq").count())
    assert counts == list(enumerate([4, 4, 4, 4, 4, 4, 3, 1, 4]))


@pytest.mark.parametrize(
    "windows", [TUMBLING_WINDOW, HOPPING_WINDOW, CUMULATING_WINDOW]
)
def test_streaming_window_assignment_matches_batch(spark, tmp_path, windows):
    source = FileStreamSource(spark, tmp_path / "orders", ORDERS.schema)
    source.add(ROWS)
    actual_df = append_to_table(
        assign_windows(source.stream(), windows), str(tmp_path / "job")
    ).drain()
    assert_tables_equal(actual_df, assign_windows(source.table(), windows))


@pytest.mark.parametrize(
    "windows", [hop("26 seconds", "11 seconds"), cumulate("26 seconds", "13 seconds")]
)
def test_cascaded_streaming_windows_are_aligned_before_and_after_epoch(
    spark, tmp_path, windows
):
    source = FileStreamSource(spark, tmp_path / "orders", ORDERS.schema)
    epoch = -BASE_TIME.timestamp()
    source.add(
        [
            {"event_time": epoch + seconds}
            for seconds in (-(10**9), -26, -13.001, -0.001, 0, 10.999, 11, 13)
        ]
    )
    expected = aggregate_windows(source.table(), windows, orders=F.count("*")).toArrow()
    source.add([{"event_time": 0}])
    panes = cascade_windows(
        declare_watermark(source.stream(), "5 seconds"),
        tumble(windows.pane),
        orders=F.count("*"),
    )
    actual_df = append_to_table(
        aggregate_windows(panes, windows, orders=F.sum("orders")), str(tmp_path / "job")
    ).drain()
    assert_tables_equal(actual_df, expected)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-40, 40), min_size=5),
    st.integers(1, 9),
    st.integers(0, 12),
    st.booleans(),
)
def test_pane_aggregation_matches_brute_force_counts(
    spark, timestamps, step, extra, cumulative
):
    size = step * (1 + extra % 4) if cumulative else step + extra
    if cumulative:
        bounds = [
            (start, start + n)
            for start in range(-50 * size, 50, size)
            for n in range(step, size + 1, step)
        ]
    else:
        bounds = [(start, start + size) for start in range(-70 * step, 50, step)]
    expected = Counter(
        (start, end) for ts in timestamps for start, end in bounds if start <= ts < end
    )

    df = make_df(spark, "ms bigint", [(ts,) for ts in timestamps]).select(
        timestamp_millis("ms").alias("event_time")
    )
    windows = (cumulate if cumulative else hop)(
        timedelta(milliseconds=size), timedelta(milliseconds=step)
    )
    counts_df = aggregate_panes(df, windows, count=Measure(F.count("*")))
    actual = values(
        counts_df.select(
            unix_millis("window_start"), unix_millis("window_end"), "count"
        )
    )
    assert actual == sorted((*window, count) for window, count in expected.items())


def test_rejects_invalid_window_parameters():
    with pytest.raises(ValueError, match="positive"):
        tumble("0 seconds")
    with pytest.raises(ValueError, match="longer than the size"):
        hop("10 seconds", "11 seconds")
    with pytest.raises(ValueError, match="multiple of the step"):
        cumulate("1 minute", "25 seconds")


def test_empty_windows_are_omitted_from_counts_and_reported_as_gaps(orders):
    counts = values(
        order_analytics.window_counts(orders), "window_start", "order_count"
    )
    assert counts == [(0, 4), (5, 2), (15, 1), (55, 1), (60, 1)]
    assert values(find_traffic_gaps(orders, "5 seconds")) == [
        (10, 15, 1, 2, 1),
        (20, 55, 7, 1, 1),
    ]


def test_count_diff_uses_previous_non_empty_window(orders):
    assert values(
        order_analytics.count_changes(orders), "window_time", "order_count", "diff"
    ) == [
        (0.999, 2, None),
        (1.999, 1, -1),
        (4.999, 1, 0),
        (5.999, 2, 1),
        (15.999, 1, -1),
        (59.999, 1, 0),
        (60.999, 1, 0),
    ]


def test_first_price_has_null_previous_price_and_default_diff(orders):
    changes_df = order_analytics.price_changes(orders).filter("product_id = '1000'")
    assert values(changes_df, "seq", "previous_price", "diff", "diff_default") == [
        (0, None, None, 10.0),
        (2, 10.0, 2.5, 2.5),
        (3, 12.5, -1.25, -1.25),
        (5, 11.25, 18.75, 18.75),
        (7, 30.0, 20.0, 20.0),
    ]


def test_first_and_latest_orders_break_ties_by_arrival(orders):
    filtered_df = orders.filter("customer_id < 3005")
    assert values(order_analytics.first_orders(filtered_df), "customer_id", "seq") == [
        (3000, 0),
        (3001, 1),
        (3004, 6),
    ]
    assert values(order_analytics.latest_orders(filtered_df), "customer_id", "seq") == [
        (3000, 7),
        (3001, 5),
        (3004, 6),
    ]
