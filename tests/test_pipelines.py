"""Tests for multi-stream, filtered and chained streaming jobs."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import FileStreamSource, values
from tideline.jobs import pipelines, shop_streams
from tideline.sources.schemas import CLICKS, ORDERS
from tideline.sources.tables import read_result
from tideline.streaming.sinks import append_batches, append_to_table, late_path


@pytest.fixture
def clicks(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "clicks", CLICKS.schema)


@pytest.fixture
def orders(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "orders", ORDERS.schema)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def _make_events(*timestamps: float, **fields) -> list[dict]:
    return [
        {"seq": round(ts * 1000), "event_time": ts, "arrival_time": ts, **fields}
        for ts in timestamps
    ]


def test_windows_close_after_restart_when_only_slower_stream_advances(
    clicks, orders, folder
):
    def run_job() -> list[tuple]:
        job = shop_streams.conversion(clicks.stream(), orders.stream(), folder)
        return values(
            job.drain(),
            "window_start",
            "click_count",
            "order_count",
            "orders_per_click",
        )

    clicks.add(_make_events(10, 11, 70, 130, 400))
    orders.add(_make_events(10, 70))
    assert run_job() == [(0, 2, 1, 0.5)]
    orders.add(_make_events(130, 400))
    assert run_job() == [(0, 2, 1, 0.5), (60, 1, 1, 1.0), (120, 1, 1, 1.0)]


def test_order_with_null_product_closes_window_for_other_products(orders, folder):
    orders.add(_make_events(10, product_id="1") + _make_events(11, 12, 100))
    ranked_df = shop_streams.top_products(orders.stream(), folder).drain()
    assert values(ranked_df, "window_start", "product_id", "product_rank") == [
        (0, "1", 1)
    ]


def test_other_products_advance_watermark_for_idle_product(orders, folder):
    def run_job() -> list[tuple]:
        job = shop_streams.watched_prices(orders.stream(), folder, "1000")
        return values(job.drain(), "event_time", "diff", "released_wm")

    orders.add(
        _make_events(1, product_id="1000", price=10.0)
        + _make_events(7, product_id="1000", price=12.5)
    )
    assert run_job() == [(1, None, 2)]
    orders.add(_make_events(60, product_id="1000 ", price=1.0))
    assert run_job() == [(1, None, 2), (7, 2.5, 55)]


def test_click_conversions_are_emitted_after_both_streams_pass_join_interval(
    spark, clicks, orders, folder
):
    def run_job() -> list[tuple]:
        job = shop_streams.click_conversions(clicks.stream(), orders.stream(), folder)
        return values(
            job.drain(), "event_time", "match_count", "first_match.event_time"
        )

    clicks.add(_make_events(0, 100, 2_000, user_id=1) + _make_events(1))
    orders.add(
        _make_events(-1, 0, 599.999, 600, customer_id=1) + _make_events(2, 604.999)
    )
    assert run_job() == []
    orders.add(_make_events(606))
    assert run_job() == [(0, 2, 0), (1, 0, None)]
    orders.add(_make_events(5, 150, 900, customer_id=1))
    assert run_job() == [(0, 2, 0), (1, 0, None), (100, 3, 150)]
    assert values(read_result(spark, late_path(folder)), "event_time") == [(5,), (150,)]
    assert min(values(read_result(spark, f"{folder}/held"), "event_time")) == (599.999,)


@pytest.mark.parametrize(
    ("idle_timeout", "released"), [("0 seconds", 0), ("10 seconds", 250)]
)
def test_copy_and_sort_emits_only_after_empty_partition_is_idle(
    spark, clicks, folder, idle_timeout, released
):
    clicks.add(_make_events(*(i / 50 for i in range(2_000))))
    sorted_df = pipelines.copy_and_sort(
        clicks.stream(), folder, idle_timeout, limit=500
    ).drain()
    assert values(sorted_df, "sort_position", "event_time") == [
        (i + 1, i / 50) for i in range(released)
    ]
    [(_, copied_count)] = values(
        read_result(spark, f"{folder}/keyed-clicks/output")
        .groupBy("partition_no")
        .count()
    )
    assert copied_count == 500


def test_chained_jobs_preserve_batch_boundaries_with_large_seq(spark, clicks, folder):
    for batch_index, ts in enumerate([100, 10, 200]):
        clicks.add(
            [
                {
                    "seq": 2**63 - 9 + batch_index,
                    "event_time": ts,
                    "arrival_time": batch_index,
                }
            ]
        )
    stream_df = (
        spark.readStream.schema(CLICKS.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(clicks.path))
    )
    assert values(
        pipelines.disorder_and_count(stream_df, folder).drain(), "total_events"
    ) == [(1,), (2,), (3,)]


def test_outbox_is_cleared_and_new_downstream_job_is_rejected(clicks, folder, tmp_path):
    def build_chain(downstream_name: str):
        upstream_job = append_batches(clicks.stream(), folder)
        return upstream_job.feeding(
            append_to_table(upstream_job.appended(), f"{folder}/{downstream_name}")
        )

    for ts in (1, 2):
        clicks.add(_make_events(ts))
        assert build_chain("next").drain().count() == ts
    assert list((tmp_path / "job/output/_staged/outbox").iterdir()) == []
    with pytest.raises(ValueError, match="has missed batches"):
        build_chain("newcomer")


def test_no_downstream_query_runs_during_outbox_cleanup(
    spark, clicks, folder, monkeypatch
):
    upstream_job = append_batches(clicks.stream(), folder)
    active_query_counts = []
    original_release = upstream_job.sink.output.release

    def release_spy(version: int) -> None:
        active_query_counts.append(len(spark.streams.active))
        original_release(version)

    monkeypatch.setattr(upstream_job.sink.output, "release", release_spy)
    clicks.add(_make_events(1))
    assert (
        upstream_job.feeding(append_to_table(upstream_job.appended(), f"{folder}/next"))
        .drain()
        .count()
        == 1
    )
    assert active_query_counts == [1]


def test_downstream_job_reads_other_input_while_upstream_is_idle(
    spark, clicks, folder, tmp_path
):
    upstream_job = append_batches(clicks.stream(), folder)
    (heartbeat_dir := tmp_path / "beats").mkdir()
    union_df = (
        upstream_job.appended()
        .select("seq")
        .union(spark.readStream.schema("id long").parquet(str(heartbeat_dir)))
    )
    chain = upstream_job.feeding(append_batches(union_df, f"{folder}/next"))
    clicks.add(_make_events(1))
    with chain.running("0 seconds") as upstream_query:
        upstream_query.processAllAvailable()
        pq.write_table(pa.table({"id": [7]}), tmp_path / "beat.parquet")
        (tmp_path / "beat.parquet").rename(heartbeat_dir / "beat.parquet")
        (downstream_query,) = (
            query for query in spark.streams.active if query.id != upstream_query.id
        )
        downstream_query.processAllAvailable()
    assert chain.result().count() == 2
    assert spark.streams.active == []


def test_chain_requires_append_batches_and_cannot_start_as_single_query(clicks, folder):
    with pytest.raises(ValueError, match="can be followed"):
        append_to_table(clicks.stream(), folder).appended()
    upstream_job = append_batches(clicks.stream(), folder)
    with pytest.raises(ValueError, match="several queries"):
        upstream_job.feeding(
            append_to_table(upstream_job.appended(), f"{folder}/next")
        ).start()
