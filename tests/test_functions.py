"""Tests for time arithmetic, deterministic random values and event generators."""

from __future__ import annotations

import math
import uuid
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis, unix_millis

from tests.support import BASE_TIME, make_df, values
from tideline.functions.bitsets import get_bitmap_bucket, count_distinct_in_bucket
from tideline.functions.draws import jitter, random_integer
from tideline.functions.times import (
    floor_time,
    millis_between,
    period_number,
    to_positive_millis,
    to_millis,
)
from tideline.sources import generators


@pytest.mark.parametrize(
    ("duration", "millis"),
    [
        ("0 seconds", 0),
        ("200 milliseconds", 200),
        (" 1 MINUTE ", 60_000),
        ("2 days", 172_800_000),
        (timedelta(seconds=1.5), 1_500),
    ],
)
def test_to_millis_parses_durations(duration, millis):
    assert to_millis(duration) == millis


@pytest.mark.parametrize(
    "duration",
    [
        "",
        "5",
        "-1 second",
        "1.5 seconds",
        "1 month",
        timedelta(microseconds=1),
        timedelta(seconds=-1),
    ],
)
def test_to_millis_rejects_invalid_durations(duration):
    with pytest.raises(ValueError, match="duration"):
        to_millis(duration)


def test_to_positive_millis_rejects_zero():
    with pytest.raises(ValueError, match="positive"):
        to_positive_millis("0 seconds")


def test_timestamps_round_down_before_and_after_epoch(spark):
    df = make_df(
        spark,
        "ms bigint",
        [(-5_001,), (-5_000,), (-1,), (0,), (4_999,), (5_000,), (None,)],
    )
    timestamp_col = timestamp_millis("ms")
    rounded_df = df.select(
        "ms",
        unix_millis(floor_time(timestamp_col, "5 seconds")),
        period_number(timestamp_col, "5 seconds"),
    )
    assert values(rounded_df) == [
        (None, None, None),
        (-5_001, -10_000, -2),
        (-5_000, -5_000, -1),
        (-1, -5_000, -1),
        (0, 0, 0),
        (4_999, 0, 0),
        (5_000, 5_000, 1),
    ]


def test_bitmap_distinct_count_is_exact(spark):
    numbers = [
        -(2**63),
        -65,
        -64,
        -1,
        *range(200),
        *range(60, 70),
        2**40 + 63,
        2**63 - 1,
        None,
    ]
    number_col = col("number")
    df = make_df(spark, "number bigint", [(value,) for value in numbers])
    bucket_counts_df = df.groupBy(get_bitmap_bucket(number_col)).agg(
        count_distinct_in_bucket(number_col).alias("distinct")
    )
    assert values(bucket_counts_df.agg(F.sum("distinct"))) == [
        (len(set(numbers) - {None}),)
    ]


def test_jitter_is_uniform_and_independent_of_partitioning(spark):
    num_rows = 12_000
    df = generators.generate_arrivals(spark, num_rows, BASE_TIME)
    shift_col = millis_between("event_time", jitter("event_time", col("seq"), 5)).alias(
        "shift"
    )
    assert values(df.select("seq", shift_col)) == values(
        df.repartition(5).select("seq", shift_col)
    )
    shift_counts = dict(values(df.groupBy(shift_col).count()))
    assert list(shift_counts) == [0, 1_000, 2_000, 3_000, 4_000, 5_000]
    assert all(
        abs(count - num_rows / 6) <= 2 * math.sqrt(num_rows)
        for count in shift_counts.values()
    )


def test_random_integer_rejects_empty_range(spark):
    with pytest.raises(ValueError, match="at least 1"):
        random_integer(col("seq"), 0)


def test_generated_orders_cover_value_ranges_at_expected_rate(spark):
    orders = generators.with_order_payload(
        generators.generate_arrivals(spark, 10_000, BASE_TIME)
    ).toArrow()
    assert (
        len({uuid.UUID(order_id) for order_id in orders["order_id"].to_pylist()})
        == 10_000
    )
    assert set(orders["customer_id"].to_pylist()) == set(range(3000, 3501))
    assert set(orders["product_id"].to_pylist()) == set(map(str, range(1000, 1101)))
    assert all(
        10 <= price <= 100 and round(price, 2) == price
        for price in orders["price"].to_pylist()
    )
    assert values(orders, "seq", "event_time")[50] == (50, 1)


def test_generated_clicks_cover_all_users_and_pages(spark):
    clicks = generators.with_click_payload(
        generators.generate_arrivals(spark, 3_000, BASE_TIME), ["/x", "/y"]
    ).toArrow()
    assert set(clicks["user_id"].to_pylist()) == set(range(1, 101))
    assert set(clicks["url"].to_pylist()) == {"/x", "/y"}
