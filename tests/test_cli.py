"""Tests for the CLI and the batch jobs it runs: output tables, validation and reruns."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.datasets import generate_edge_case_tables
from tests.support import (
    FileStreamSource,
    assert_tables_equal,
    at,
    data_dir,
    run_cases_concurrently,
    run_sql,
    values,
)
from tideline.cli import main
from tideline.jobs.hourly_loads import MinuteTotals
from tideline.operators.windows import aggregate_open_windows
from tideline.plans import get_query_catalog, get_sql_definition
from tideline.sources.datasets import read_table, table_path
from tideline.sources.records import decode
from tideline.sources.schemas import (
    CLICKS,
    KEYED_CLICKS,
    ORDERS,
    SHIFTED_CLICKS,
    TOPIC_LOG,
)
from tideline.sources.tables import read_result
from tideline.sources.topics import open_topic

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments) -> None:
    main(list(map(str, arguments)))


def run_reference_sql(input_dir: str, query_name: str):
    return run_sql(input_dir, get_sql_definition(get_query_catalog()[query_name]))


def test_list_prints_all_queries(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_query_catalog()
    )


def test_sql_resolves_tables_by_name(awkward_dir, capsys):
    run("sql", "SELECT count(*) AS n FROM order_events", "--data", awkward_dir)
    assert "|300|" in capsys.readouterr().out


def test_every_click_is_written_to_on_time_or_late_table(spark, awkward_dir, tmp_path):
    run(
        "query",
        "split_late_clicks",
        "--data",
        awkward_dir,
        "--folder",
        tmp_path,
        "--output",
        tmp_path / "a",
    )
    run("read", tmp_path / "on_time", "--output", tmp_path / "b")
    combined_df = spark.read.schema("seq bigint").parquet(
        str(tmp_path / "a"), str(tmp_path / "b")
    )
    assert values(combined_df) == values(
        read_table(spark, awkward_dir, SHIFTED_CLICKS), "seq"
    )


def test_schema_mismatch_fails_before_writing_output(
    spark, awkward_dir, tmp_path, capsys
):
    orders_df = read_table(spark, awkward_dir, ORDERS)
    orders_df.drop("order_id").withColumn(
        "price", col("price").cast("string")
    ).write.parquet(str(tmp_path / "wrong"))
    with pytest.raises(SystemExit):
        run(
            "order-analytics",
            "--input",
            tmp_path / "wrong",
            "--output",
            tmp_path / "out",
        )
    assert (
        "order_id should be string but is missing; price should be double but is string"
        in capsys.readouterr().err
    )

    valid_args = ("--source", CLICKS.name, table_path(awkward_dir, CLICKS))
    invalid_args = ("--source", SHIFTED_CLICKS.name, tmp_path / "wrong")
    with pytest.raises(SystemExit):
        run(
            "watermark-reports",
            *valid_args,
            *invalid_args,
            "--output",
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


def test_merge_defers_incomplete_hour_and_is_idempotent(spark, awkward_dir, tmp_path):
    totals_df = MinuteTotals(spark, str(tmp_path)).apply_all(
        read_table(spark, awkward_dir, ORDERS), at(3_599)
    )
    assert set(values(totals_df, "last_load")) == {(-3_600,)}
    for _ in range(2):
        run(
            "merge",
            "minute-totals",
            "--input",
            table_path(awkward_dir, ORDERS),
            "--output",
            tmp_path,
        )
    assert_tables_equal(
        read_result(spark, str(tmp_path)),
        run_reference_sql(awkward_dir, "backfill_late_windows"),
    )


def test_validate_decodes_valid_records_and_quarantines_invalid_ones_as_raw_bytes(
    spark, awkward_dir, tmp_path
):
    run(
        "validate",
        ORDERS.name,
        "--input",
        f"{table_path(awkward_dir, TOPIC_LOG)}#orders",
        "--output",
        tmp_path,
    )
    join_keys = ["partition_no", "log_offset"]
    verdicts_df = spark.createDataFrame(
        run_reference_sql(awkward_dir, "validate_order_log")
    )
    decoded_df = spark.createDataFrame(
        run_reference_sql(awkward_dir, "ingest_order_log")
    )
    raw_df = (
        read_table(spark, awkward_dir, TOPIC_LOG).filter("topic = 'orders'").distinct()
    )
    assert_tables_equal(
        read_result(spark, f"{tmp_path}/valid"),
        decoded_df.join(verdicts_df.filter("verdict = 'ok'"), join_keys, "semi"),
    )
    rejected_df = raw_df.join(verdicts_df.filter("verdict != 'ok'"), join_keys).select(
        *raw_df.columns, "verdict"
    )
    assert_tables_equal(read_result(spark, f"{tmp_path}/quarantine"), rejected_df)


def test_clicks_round_trip_through_publish_relay_and_ingest(
    spark, awkward_dir, tmp_path
):
    clicks_path, web_topic, mirror_topic = (
        table_path(awkward_dir, CLICKS),
        f"{tmp_path}/first#web",
        f"{tmp_path}/second#mirror",
    )
    run(
        "publish",
        CLICKS.name,
        "--input",
        clicks_path,
        "--to",
        web_topic,
        "--partitions",
        4,
        "--folder",
        tmp_path / "publish",
    )
    run(
        "relay",
        "--input",
        web_topic,
        "--to",
        mirror_topic,
        "--folder",
        tmp_path / "relay",
    )
    run("ingest", CLICKS.name, "--input", mirror_topic, "--folder", tmp_path / "ingest")
    run(
        "stream",
        "copy",
        CLICKS.name,
        "--input",
        mirror_topic,
        "--folder",
        tmp_path / "copy",
    )
    columns = [*CLICKS.payload.names, "event_time"]
    expected = values(spark.read.parquet(clicks_path), *columns)
    for job in ("ingest", "copy"):
        assert (
            values(read_result(spark, f"{tmp_path}/{job}/output"), *columns) == expected
        )


def test_clicks_pass_through_three_topics_regardless_of_offsets(spark, tmp_path):
    clicks_df = spark.read.parquet(table_path(data_dir("sf0.001"), CLICKS))
    source = table_path(data_dir("sf0.001"), CLICKS)
    for hop in range(3):
        target, job_dir = f"{tmp_path}/log{hop}#clicks", tmp_path / f"hop{hop}"
        options = ("--partitions", 3, "--jitter", 5, "--folder", job_dir)
        run("publish", CLICKS.name, "--input", source, "--to", target, *options)
        source = target
    run(
        "stream",
        "late-totals",
        CLICKS.name,
        "--input",
        source,
        "--folder",
        tmp_path / "totals",
    )
    assert values(read_result(spark, f"{tmp_path}/totals/output"), "total_events") == [
        (clicks_df.count(),)
    ]
    assert values(open_topic(source).read(spark).agg(F.max("log_offset"))) == [
        (clicks_df.count(),)
    ]


def test_topic_jobs_count_duplicate_records_once(spark, awkward_dir, tmp_path):
    topic = f"{table_path(awkward_dir, TOPIC_LOG)}#orders"
    run(
        "stream",
        "updating-counts",
        ORDERS.name,
        "--input",
        topic,
        "--folder",
        tmp_path / "one",
    )
    run("order-streams", "--input", topic, "--folder", tmp_path / "all")
    orders_df = spark.createDataFrame(
        run_reference_sql(awkward_dir, "ingest_order_log")
    )
    expected = aggregate_open_windows(orders_df, "5 seconds", order_count=count("*"))
    for job in ("one", "all/updating_count"):
        assert_tables_equal(read_result(spark, f"{tmp_path}/{job}/output"), expected)


def test_downstream_job_reads_upstream_output_incrementally(spark, tmp_path):
    file_source = FileStreamSource(spark, tmp_path / "orders", ORDERS.schema)
    upstream_dir = tmp_path / "first"
    counts_dir = tmp_path / "counts"
    for event_times, expected in [
        ([1, 7], [(0, 1), (5, 1)]),
        ([12, 2, 3], [(0, 2), (5, 1), (10, 1)]),
    ]:
        file_source.add(
            [
                {"seq": seq, "event_time": event_time}
                for seq, event_time in enumerate(event_times, len(event_times) * 10)
            ]
        )
        run(
            "stream",
            "copy-first",
            ORDERS.name,
            "--count",
            4,
            "--input",
            file_source.path,
            "--folder",
            upstream_dir,
        )
        run(
            "stream",
            "updating-counts",
            ORDERS.name,
            "--input",
            upstream_dir / "output",
            "--folder",
            counts_dir,
        )
        assert values(read_result(spark, f"{counts_dir}/output")) == expected


def test_publish_supports_constant_partition_key_and_jitter(
    spark, awkward_dir, tmp_path
):
    clicks_path, address = (
        table_path(awkward_dir, CLICKS),
        f"{tmp_path}/log#{KEYED_CLICKS.topic}",
    )
    options = (
        "--as",
        KEYED_CLICKS.name,
        "--set",
        "partition_key",
        1,
        "--jitter",
        5,
        "--partitions",
        2,
    )
    run(
        "publish",
        CLICKS.name,
        "--input",
        clicks_path,
        "--to",
        address,
        "--folder",
        tmp_path / "job",
        *options,
    )
    published_df = decode(open_topic(address).read(spark), KEYED_CLICKS)
    assert set(values(published_df, "partition_key", "partition_no")) in (
        {(1, 0)},
        {(1, 1)},
    )
    expected = run_reference_sql(awkward_dir, "shift_clicks_to_log")
    assert_tables_equal(published_df.select(expected.column_names), expected)


def test_generate_publishes_orders_until_stopped(spark, tmp_path):
    address = f"{tmp_path}/log#orders"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run,
            "generate",
            ORDERS.name,
            "--to",
            address,
            "--rate",
            20,
            "--folder",
            tmp_path / "job",
        )
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "job/checkpoint/commits/1").exists() and not future.done()
        ):
            if time.monotonic() > deadline:
                break
            time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
        future.result()
    offsets = values(
        decode(open_topic(address).read(spark), ORDERS).dropna(), "log_offset"
    )
    assert len(offsets) >= 20
    assert offsets == [(offset,) for offset in range(len(offsets))]


CLICK_JOBS = {"page-counts", "sort", "copy-and-sort", "disorder-and-count"}

# Maps each job to the catalog query it must match when processing a single backlog.
JOB_TO_QUERY = {
    "cumulated-revenue": "stream_cumulate_revenue",
    "final-counts": "stream_window_count_final",
    "first-orders": "stream_first_order_per_customer",
    "latest-orders": "stream_latest_order_per_customer",
    "minute-peaks": "stream_minute_peaks",
    "page-counts": "stream_hop_url_counts",
    "price-changes": "stream_price_change",
    "sort": "stream_event_time_sort",
    "top-products": "stream_top_products",
    "unique-orders": "stream_drop_resent_orders",
    "updating-counts": "stream_window_count_updating",
}


@pytest.fixture(scope="module")
def table_written(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("jobs")

    def run_job(job: str):
        source = CLICKS if job in CLICK_JOBS else ORDERS
        options = (
            "--partitions",
            3,
            "--idle-timeout",
            "10 seconds",
            "--delay",
            "5 seconds",
            "--count",
            3,
        )
        options += (
            "--statement",
            "SELECT seq FROM order_events",
            "--keys",
            "seq",
            "--value",
            "price",
        )
        options += ("--delays", "1 second", "1 minute", "--product", "1000")
        path = table_path(awkward_dir, source)
        if job not in JOB_TO_QUERY:
            # Use two micro-batches, since no row can be late within a single batch.
            file_source = FileStreamSource(spark, root / f"{job}-input", source.schema)
            rows = generate_edge_case_tables()[source.name]
            file_source.add(rows[:100])
            file_source.add(rows[100:])
            path = file_source.path
            options = (*options, "--count", 200, "--option", "maxFilesPerTrigger", 1)
        run(
            "stream",
            job,
            source.name,
            "--input",
            path,
            "--folder",
            root / job,
            *options,
        )
        return read_result(spark, str(root / job / "output")).toArrow()

    yield from run_cases_concurrently(request, run_job)


def test_job_reports_missing_required_options(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(
            "stream",
            "sort-partitioned",
            CLICKS.name,
            "--input",
            tmp_path,
            "--folder",
            tmp_path,
        )
    assert "needs --partitions and --idle-timeout" in capsys.readouterr().err
