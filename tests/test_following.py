"""Tests that count_following matches a brute-force range join."""

from __future__ import annotations

import random
import re

import pytest

from tests.support import track_row_reads, make_df, get_physical_plan, settings, values
from tideline.operators.asof import count_following
from tideline.operators.slicing import MAX_ROWS_SETTING

CLICKS_SCHEMA = "seq bigint, user_id bigint, event_time timestamp, url string"
ORDERS_SCHEMA = "seq bigint, user_id bigint, event_time timestamp"


def _count_following_orders(spark, clicks, orders):
    return count_following(
        make_df(spark, CLICKS_SCHEMA, clicks),
        make_df(spark, ORDERS_SCHEMA, orders),
        "user_id",
        "10 seconds",
    )


def test_full_rows_are_shuffled_and_sorted_once(spark):
    plan = get_physical_plan(
        _count_following_orders(
            spark, [(seq, 1, seq, "/") for seq in range(20)], [(1, 1, 5)]
        )
    )
    for operator in ("Exchange", "Sort"):
        assert (
            len(
                re.findall(
                    rf"^\(\d+\) {operator}\nInput.*\b(?:url|row)#", plan, re.MULTILINE
                )
            )
            == 1
        )


def test_left_rows_are_read_once_in_each_of_four_passes(spark):
    read_count = spark.sparkContext.accumulator(0)
    clicks_df = track_row_reads(
        make_df(spark, CLICKS_SCHEMA, [(seq, 1, seq, "/") for seq in range(50)]),
        read_count,
    )
    assert (
        len(
            values(
                count_following(
                    clicks_df,
                    make_df(spark, ORDERS_SCHEMA, [(1, 1, 5)]),
                    "user_id",
                    "10 seconds",
                )
            )
        )
        == 50
    )
    assert read_count.value == 4 * 50


@pytest.mark.parametrize("within_ms", [1, 7])
def test_counts_are_exact_across_hot_key_slices_with_sub_millisecond_timestamps(
    spark, within_ms
):
    rng = random.Random(within_ms)

    def generate_events(count: int) -> list[tuple]:
        timestamps_us = (
            1_000 * rng.randrange(-20, 20) + rng.choice([0, 0, 1, 500, 999])
            for _ in range(count)
        )
        return [
            (seq, rng.choice([1, 1, 1, 2, 3, None]), time_us)
            for seq, time_us in enumerate(timestamps_us)
        ]

    def make_events_df(rows: list[tuple]):
        raw_df = make_df(spark, "seq bigint, user_id bigint, micros bigint", rows)
        return raw_df.selectExpr(
            "seq", "user_id", "timestamp_micros(micros) AS event_time"
        )

    clicks = generate_events(200)
    orders = generate_events(150)
    expected = []
    for seq, user_id, start_us in clicks:
        end_us = (start_us // 1_000 + within_ms) * 1_000
        matches = [
            (time_us, order_seq)
            for order_seq, buyer_id, time_us in orders
            if user_id and buyer_id == user_id and start_us <= time_us < end_us
        ]
        expected.append((seq, len(matches), min(matches)[1] if matches else None))
    with settings(spark, {MAX_ROWS_SETTING: "40"}):
        result_df = count_following(
            make_events_df(clicks),
            make_events_df(orders),
            "user_id",
            f"{within_ms} milliseconds",
        )
        assert values(result_df, "seq", "match_count", "first_match.seq") == expected


@pytest.mark.parametrize(
    ("clicks", "orders", "expected"),
    [
        pytest.param([], [(1, 1, 5)], [], id="no clicks"),
        pytest.param([(1, 1, 0, "/")], [], [(1, "/", 0, None)], id="no orders"),
        pytest.param(
            [(1, None, 0, None)], [(1, None, 5)], [(1, None, 0, None)], id="null keys"
        ),
        pytest.param(
            [(1, 1, None, "")],
            [(1, 1, None), (2, 1, 5)],
            [(1, "", 0, None)],
            id="null times",
        ),
        pytest.param(
            [(1, 1, 0, "/")],
            [(7, 1, 5), (7, 1, 5)],
            [(1, "/", 2, 7)],
            id="an order twice",
        ),
        pytest.param(
            [(1, 1, 0, "/"), (2, 1, 0, "/")],
            [(7, 1, 5)],
            [(1, "/", 1, 7), (2, "/", 1, 7)],
            id="a resend",
        ),
        pytest.param(
            [(1, 1, 0, "/"), (1, 1, 0, "/")],
            [(7, 1, 5)],
            [(1, "/", 2, 7)],
            id="a click twice",
        ),
        pytest.param(
            [(1, 1, 0, "/"), (1, 2, 3, "/")],
            [(7, 1, 5), (8, 2, 4)],
            [(1, "/", 2, 8)],
            id="a seq twice",
        ),
        pytest.param(
            [(None, 1, 0, "/"), (None, 1, 1, "/")],
            [(7, 1, 5)],
            [(None, "/", 2, 7)],
            id="null seq",
        ),
    ],
)
def test_handles_empty_inputs_nulls_and_duplicates(spark, clicks, orders, expected):
    assert (
        values(
            _count_following_orders(spark, clicks, orders),
            "seq",
            "url",
            "match_count",
            "first_match.seq",
        )
        == expected
    )
