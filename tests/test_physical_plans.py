"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan, run_cases_concurrently, settings
from tideline.operators.slicing import MIN_ROWS_SETTING
from tideline.plans import get_query_catalog
from tideline.sources.datasets import read_table
from tideline.sources.records import decode, validate
from tideline.sources.schemas import ORDERS, TOPIC_LOG
from tideline.sources.scratch import scratch_scope

QUERIES = get_query_catalog()
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("orders_of_product", "EqualTo(product_id,1000)"),
        ("orders_of_customer_range", "LessThan(customer_id,3005)"),
        ("tumble_assign", "IsNotNull(event_time)"),
        ("hop_assign", ""),
        ("cumulate_assign", ""),
    ],
)
def test_narrow_queries_avoid_shuffle_and_push_down_filters(
    spark, awkward_dir, name, pushed
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert _count("Exchange", plan) == 0
    assert pushed in plan


def test_window_count_reads_only_event_time_column(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["window_count_delta"](spark, awkward_dir))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {"struct<event_time:timestamp>"}


def test_deduplication_uses_partial_aggregation_and_single_shuffle(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["latest_order_per_customer"](spark, awkward_dir))
    assert (_count("Exchange", plan), _count("Window", plan)) == (1, 0)
    assert "partial_max_by" in plan


@pytest.mark.parametrize(
    "name",
    ["hop_product_totals", "cumulate_product_totals", "approx_users_per_hop_window"],
)
def test_panes_are_expanded_to_windows_after_last_shuffle(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert len(shuffle_inputs) == 2
    assert not any("window_end#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "name", ["hop_product_totals", "stream_hop_url_counts", "stream_cumulate_revenue"]
)
def test_overlapping_windows_run_without_codegen_fallback(spark, awkward_dir, name):
    session = spark.newSession()
    with settings(session, {"spark.sql.codegen.fallback": "false"}), scratch_scope():
        assert QUERIES[name](session, awkward_dir).toArrow().num_rows > 0


def test_global_sort_shuffles_full_rows_once(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["sort_clicks_by_id"](spark, awkward_dir))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert sum("url#" in columns for columns in shuffle_inputs) == 1


@pytest.mark.parametrize("read", [decode, validate])
def test_complete_records_are_parsed_once_and_topic_filter_is_pushed_down(
    spark, awkward_dir, read
):
    plan = get_physical_plan(
        read(read_table(spark, awkward_dir, TOPIC_LOG), ORDERS).filter("price > 10")
    )
    null_guard_pattern = (
        r"isnotnull\(\S+\)+ OR \(from_json|isnull\(\S+\) AND isnotnull\(from_json"
    )
    null_guarded_parses = re.findall(null_guard_pattern, plan)
    assert plan.count("from_json") - len(null_guarded_parses) == 1
    assert "EqualTo(topic,orders)" in plan


def test_offset_scan_reads_log_once_and_pushes_down_topic_and_offset_filters(
    spark, awkward_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(QUERIES["log_scan_from_offsets"](spark, awkward_dir))
    [pushed_filters] = re.findall(r"topic_log.parquet\]\nPushedFilters: (.*)", plan)
    assert "In(topic, " in pushed_filters
    assert "GreaterThanOrEqual(log_offset,101)" in pushed_filters


def test_late_count_first_clicks_does_not_use_scratch_table(spark, awkward_dir):
    [input_file] = QUERIES["late_count_first_clicks"](spark, awkward_dir).inputFiles()
    assert input_file.endswith("shifted_clicks.parquet")


def test_watermarks_are_broadcast_only_below_threshold(spark, awkward_dir):
    assert "Broadcast" in get_physical_plan(
        QUERIES["current_watermark"](spark, awkward_dir)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_physical_plan(
            QUERIES["current_watermark"](spark, awkward_dir)
        )


@pytest.fixture(scope="module")
def result_as_if_large(request, spark, awkward_dir):
    def run_query(name: str):
        session = spark.newSession()
        with settings(session, LARGE_TABLE_CONF), scratch_scope():
            return QUERIES[name](session, awkward_dir).toArrow()

    yield from run_cases_concurrently(request, run_query)


@pytest.fixture(scope="module")
def result_in_one_slice(request, spark, awkward_dir):
    def run_query(name: str):
        session = spark.newSession()
        with settings(session, {MIN_ROWS_SETTING: "50000"}), scratch_scope():
            return QUERIES[name](session, awkward_dir).toArrow()

    yield from run_cases_concurrently(request, run_query)
