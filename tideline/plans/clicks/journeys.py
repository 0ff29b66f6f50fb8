"""User journey queries: sessions, page transitions and last-click attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct

from tideline.functions.times import Duration, millis_between
from tideline.operators.asof import asof_join
from tideline.operators.filters import filter_not_null
from tideline.operators.navigation import page_rank, with_next_click
from tideline.operators.runs import sessionize
from tideline.sources.datasets import read_table
from tideline.sources.schemas import CLICKS, ORDERS


def user_sessions(
    spark: SparkSession, data_dir: str, gap: Duration = "5 minutes"
) -> DataFrame:
    """Return each user's sessions, split on inactivity longer than ``gap``, with their entry and exit pages."""
    clicks = filter_not_null(read_table(spark, data_dir, CLICKS), "user_id")
    return sessionize(clicks, ["user_id"], gap, describe=["url"]).select(
        "user_id",
        col("first.event_time").alias("session_start"),
        col("last.event_time").alias("session_end"),
        col("row_count").alias("click_count"),
        col("first.url").alias("entry_url"),
        col("last.url").alias("exit_url"),
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition count, distinct users and mean time between clicks for each pair of pages."""
    transitions = filter_not_null(
        with_next_click(read_table(spark, data_dir, CLICKS)), "next_url"
    )
    return transitions.groupBy(
        col("url").alias("from_url"), col("next_url").alias("to_url")
    ).agg(
        count("*").alias("move_count"),
        count_distinct("user_id").alias("user_count"),
        avg(millis_between("event_time", "next_time")).alias("mean_gap_ms"),
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each page from observed page transitions."""
    return page_rank(with_next_click(read_table(spark, data_dir, CLICKS)))


def order_last_click(
    spark: SparkSession, data_dir: str, lookback: Duration = "10 minutes"
) -> DataFrame:
    """Return every order with the customer's last click at or before it within ``lookback``, if any."""
    orders = read_table(spark, data_dir, ORDERS).select(
        "seq", "customer_id", "event_time"
    )
    clicks = read_table(spark, data_dir, CLICKS).select(
        "seq", "user_id", "url", "event_time"
    )
    return asof_join(orders, clicks, "customer_id", "user_id", lookback).select(
        *orders.columns,
        col("match.seq").alias("click_seq"),
        "match.url",
        millis_between("match.event_time", "event_time").alias("gap_ms"),
    )
