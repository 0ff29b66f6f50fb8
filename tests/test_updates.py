"""Tests for the state of updating tables between batches and after a failed load."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from tests.support import BASE_TIME, FileStreamSource, make_df, values
from tideline.jobs import shop_streams
from tideline.jobs.hourly_loads import LatestOrders
from tideline.sources.datasets import stream_files
from tideline.sources.schemas import ORDERS
from tideline.streaming.changelog import change_sign
from tideline.streaming.sinks import output_path, upsert_to_table


def _order(
    seq: int,
    customer_id: int,
    event_time: float,
    product_id: str | None = "a",
    price: float | None = 1.0,
):
    fields = {
        "customer_id": customer_id,
        "event_time": event_time,
        "product_id": product_id,
        "price": price,
    }
    return {"seq": seq, **fields}


@pytest.fixture
def after(spark, tmp_path):
    """Provide a function that rebuilds a job, processes one batch of orders, and returns the current table."""
    source = FileStreamSource(spark, tmp_path / "orders", ORDERS.schema)

    def run_batch(build_job, *orders: dict):
        source.add(orders)
        return build_job(source.stream(), str(tmp_path / "job")).drain()

    return run_batch


@pytest.mark.parametrize(
    ("build", "winner"),
    [(shop_streams.first_orders, 2), (shop_streams.latest_orders, 1)],
)
def test_late_older_order_replaces_first_order_but_not_latest(after, build, winner):
    assert values(after(build, _order(1, 7, 50)), "seq") == [(1,)]
    assert values(after(build, _order(2, 7, -9_000)), "seq") == [(winner,)]


def test_superseded_orders_are_retracted_exactly_from_totals(after):
    def compute_totals(*orders: dict) -> list[tuple]:
        return values(
            after(shop_streams.latest_products, *orders),
            "product_id",
            "row_count",
            "total",
        )

    first_batch = [
        _order(1, 1, 0, "a", 0.1),
        _order(2, 2, 0, "a", 1e9),
        _order(3, 3, 0, None, 5.0),
    ]
    assert compute_totals(*first_batch) == [(None, 1, 5.0), ("a", 2, 1e9 + 0.1)]
    second_batch = [
        _order(4, 2, 1, "b", None),
        _order(5, 3, 1, "b", None),
        _order(6, 1, -1, "b", 7.0),
    ]
    assert compute_totals(*second_batch) == [("a", 1, 0.1), ("b", 2, None)]


def test_changelog_retracts_replaced_rows_and_skips_unchanged_rows(after):
    after(
        shop_streams.latest_order_changelog,
        _order(1, 7, 10, None, None),
        _order(2, None, 10),
    )
    after(shop_streams.latest_order_changelog, _order(3, 7, 5), _order(4, None, 10))
    changelog_df = after(shop_streams.latest_order_changelog, _order(5, 7, 11))
    assert values(changelog_df, "batch_no", "change", "customer_id", "seq") == [
        (1, "insert", None, 2),
        (1, "insert", 7, 1),
        (2, "update_after", None, 4),
        (2, "update_before", None, 2),
        (3, "update_after", 7, 5),
        (3, "update_before", 7, 1),
    ]


def test_changelog_consumer_maintains_upstream_table_totals(spark, tmp_path, after):
    def compute_totals(*orders: dict) -> list[tuple]:
        changelog_df = after(shop_streams.count_changelog, *orders)
        change_stream = stream_files(
            spark, output_path(str(tmp_path / "job")), changelog_df.schema
        )
        signed_df = change_stream.withColumn("sign", change_sign())
        totals_df = signed_df.selectExpr(
            "sum(sign) AS windows", "sum(sign * order_count) AS orders"
        )
        return values(
            upsert_to_table(totals_df, str(tmp_path / "follower"), []).drain()
        )

    assert compute_totals(_order(1, 7, 0), _order(2, 7, 1), _order(3, 7, 60)) == [
        (2, 3)
    ]
    assert compute_totals(_order(4, 7, 2), _order(5, 7, -60)) == [(3, 5)]


def test_deduplicates_by_order_id_regardless_of_delay_or_payload(after):
    first_batch = [
        {"seq": 3, "order_id": "x", "price": 3.0},
        {"seq": 2, "order_id": "x"},
        {"seq": 4},
    ]
    assert values(after(shop_streams.unique_orders, *first_batch), "seq") == [
        (2,),
        (4,),
    ]
    second_batch = [
        {"seq": 5, "order_id": "x", "event_time": 10**6},
        {"seq": 6, "order_id": "X"},
        {"seq": 7},
    ]
    assert values(after(shop_streams.unique_orders, *second_batch), "seq") == [
        (2,),
        (4,),
        (6,),
        (7,),
    ]


def test_load_is_atomic_and_retries_are_idempotent(spark, tmp_path):
    base_hour = int(BASE_TIME.timestamp()) // 3_600

    def load_orders(orders_df, hour: int) -> None:
        LatestOrders(spark, str(tmp_path)).apply(orders_df, hour)

    def read_stored_rows() -> list[tuple]:
        return values(
            LatestOrders(spark, str(tmp_path)).table.read(),
            "customer_id",
            "seq",
            "version_no",
        )

    load_orders(make_df(spark, ORDERS.schema, [_order(1, 7, 0)]), base_hour)
    updates_df = make_df(spark, ORDERS.schema, [_order(2, 7, 1), _order(3, 8, 1)])
    with pytest.raises(SparkRuntimeException):
        load_orders(
            updates_df.withColumn(
                "price", expr("if(seq < 3, price, raise_error('unreadable'))")
            ),
            base_hour + 1,
        )
    assert read_stored_rows() == [(7, 1, 1)]
    for _ in range(2):
        load_orders(updates_df, base_hour + 1)
    assert read_stored_rows() == [(7, 2, 2), (8, 3, 1)]
