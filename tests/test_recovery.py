"""Incremental queries end with the same table however their input is cut, and wherever they crash.

Input comes in three portions and the query is built anew for each. During the second, it dies right
after every single commit and is started again, so it passes through each half-finished state.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests.datasets import generate_edge_case_tables, write_tables
from tests.support import (
    FileStreamSource,
    assert_tables_equal,
    run_cases_concurrently,
    run_sql,
)
from tideline.plans import Query, get_query_catalog, get_sql_definition
from tideline.sources.files import Files
from tideline.sources.schemas import EVENT_SOURCES, TABLES, TOPIC_LOG
from tideline.sources.scratch import scratch_scope

QUERIES = get_query_catalog()


def _get_batch_index(seconds: float, cuts: tuple[int, int]) -> int:
    return sum(seconds >= cut for cut in cuts)


def scattered(row: dict, number: int) -> int:
    """No order at all, with copies of a record in different portions."""
    return number % 3


def by_arrival(row: dict, number: int) -> int:
    """In order, but cut within an hour and, for the partitioned clicks, within a second."""
    return _get_batch_index(number, (71, 222))


def by_arrival_hour(row: dict, number: int) -> int:
    """For queries that append what an hour's watermark releases, and so cannot take more of that hour as if in time."""
    return _get_batch_index(row["arrival_time"], (0, 3_600))


def never_late(row: dict, number: int) -> int:
    """By event time, blurred by less than the watermark delay."""
    return _get_batch_index(
        (row.get("event_time") or row.get("record_time") or 0) + number % 5,
        (300, 7_900),
    )


BATCH_ASSIGNERS: dict[str, Callable[[dict, int], int]] = {
    "copy_clicks_to_keyed_log": scattered,
    "ingest_click_log": scattered,
    "ingest_order_log": scattered,
    "publish_click_log": scattered,
    "relay_broker_topic": scattered,
    "shift_clicks_to_log": scattered,
    "stream_customers_by_latest_product": scattered,
    "stream_first_order_per_customer": scattered,
    "stream_latest_order_per_customer": scattered,
    "stream_partition_watermarks": scattered,
    "stream_window_count_updating": scattered,
    "backfill_late_windows": by_arrival,
    "merge_latest_orders": by_arrival,
    "stream_copy_and_sort_clicks": by_arrival,
    "stream_copy_first_clicks": by_arrival,
    "stream_current_watermark": by_arrival,
    "stream_drop_resent_orders": by_arrival,
    "stream_idle_partition_alerts": by_arrival,
    "stream_late_count_per_thousand": by_arrival,
    "stream_late_totals": by_arrival,
    "stream_lateness_profile": by_arrival,
    "stream_on_time_clicks": by_arrival,
    "stream_shift_and_count_late_clicks": by_arrival,
    "stream_sort_with_idle_timeout": by_arrival,
    "stream_watermark_progress": by_arrival,
    "stream_windows_with_idle_timeout": by_arrival,
    "stream_latest_order_changelog": by_arrival_hour,
    "stream_watched_product_prices": by_arrival_hour,
    "stream_window_count_changelog": by_arrival_hour,
    "stream_windows_with_late_output": by_arrival_hour,
    "run_order_streams": never_late,
    "stream_click_conversions": never_late,
    "stream_clicks_and_orders_per_minute": never_late,
    "stream_cumulate_revenue": never_late,
    "stream_event_time_sort": never_late,
    "stream_hop_url_counts": never_late,
    "stream_minute_peaks": never_late,
    "stream_orders_per_second_change": never_late,
    "stream_price_change": never_late,
    "stream_top_products": never_late,
    "stream_window_count_final": never_late,
}

# These write through Spark's own file sink, so they are only stopped and restarted.
COMMITTED_BY_SPARK = {
    "copy_clicks_to_keyed_log",
    "publish_click_log",
    "relay_broker_topic",
    "shift_clicks_to_log",
    "stream_cumulate_revenue",
    "stream_hop_url_counts",
    "stream_minute_peaks",
    "stream_window_count_final",
}


class PlannedCrash(Exception):
    """The failure that the test injects."""


@pytest.fixture(scope="module")
def doomed_folders():
    """A set of job folders. Jobs in them die right after each commit."""
    doomed: set[str] = set()
    write_json = Files.write_json

    def write_and_die(files: Files, name: str, value) -> None:
        write_json(files, name, value)
        if files.root.startswith(tuple(doomed)):
            raise PlannedCrash(PlannedCrash.__name__)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Files, "write_json", write_and_die)
        yield doomed


def _run_until_done(
    query: Query, spark, data: Path, folder: str
) -> tuple[pa.Table, int]:
    for crashes in range(20):
        try:
            with scratch_scope():
                return query(spark, str(data), folder=folder).toArrow(), crashes
        except (PlannedCrash, StreamingQueryException) as error:
            if PlannedCrash.__name__ not in str(error):
                raise
    raise AssertionError("the query repeats commits that it has made")


@pytest.fixture(scope="module")
def result_after_crashes(request, spark, tmp_path_factory, doomed_folders):
    root = tmp_path_factory.mktemp("recovery")
    tables = generate_edge_case_tables()

    def portion_of(name: str, table: str, row: dict, number: int) -> int:
        grows = table in EVENT_SOURCES or (
            table == TOPIC_LOG.name and BATCH_ASSIGNERS[name] in (scattered, never_late)
        )
        return BATCH_ASSIGNERS[name](row, number) if grows else 0

    def run(name: str) -> tuple[pa.Table, int]:
        data = root / name / "data"
        folder = str(root / name / "job")
        inboxes = {
            table.name: FileStreamSource(
                spark, data / f"{table.name}.parquet", table.schema
            )
            for table in TABLES
        }
        all_crashes = 0
        for portion in range(3):
            for table, rows in tables.items():
                inboxes[table].add(
                    [
                        row
                        for n, row in enumerate(rows)
                        if portion_of(name, table, row, n) == portion
                    ]
                )
            if portion == 1:
                doomed_folders.add(folder)
            result, crashes = _run_until_done(QUERIES[name], spark, data, folder)
            all_crashes += crashes
            doomed_folders.discard(folder)
        return result, all_crashes

    yield from run_cases_concurrently(request, run)


@pytest.mark.parametrize("name", BATCH_ASSIGNERS)
def test_result_survives_batch_cuts_restarts_and_crashes(
    result_after_crashes, spark, awkward_dir, name
):
    result, crashes = result_after_crashes(name=name)
    assert (crashes == 0) == (name in COMMITTED_BY_SPARK)
    sql = get_sql_definition(QUERIES[name])
    assert_tables_equal(
        result, run_sql(awkward_dir, sql) if sql else QUERIES[name](spark, awkward_dir)
    )


@pytest.mark.parametrize("name", ["publish_order_log", "shift_and_count_late_clicks"])
def test_a_publisher_can_be_repeated_in_its_folder_also_on_a_grown_table(
    spark, awkward_dir, tmp_path, name
):
    begun = write_tables(
        tmp_path / "begun",
        {table: rows[:100] for table, rows in generate_edge_case_tables().items()},
    )
    for tables in (begun, awkward_dir, awkward_dir):
        result = QUERIES[name](spark, tables, folder=str(tmp_path / "job")).toArrow()
    assert_tables_equal(result, QUERIES[name](spark, awkward_dir))
