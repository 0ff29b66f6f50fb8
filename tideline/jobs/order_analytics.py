"""Standard order analyses, each written to its own table."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tideline.jobs.together import run_concurrently
from tideline.operators.changes import row_changes, with_window_diff
from tideline.operators.dedup import first_per_key, latest_per_key
from tideline.operators.filters import filter_not_null
from tideline.operators.windows import (
    aggregate_windows,
    assign_windows,
    cumulate,
    hop,
    tumble,
    window_time,
)
from tideline.sources.schemas import ORDERS, validate_schema
from tideline.sources.tables import write_snapshot

SECONDS = tumble("1 second")
TUMBLING_WINDOW = tumble("1 minute")
HOPPING_WINDOW = hop("1 minute", "15 seconds")
CUMULATING_WINDOW = cumulate("1 minute", "15 seconds")
COUNT_WINDOW = "5 seconds"


def window_counts(orders: DataFrame) -> DataFrame:
    """Return ``order_count`` per non-empty five-second window of a table or watermarked stream."""
    return aggregate_windows(orders, tumble(COUNT_WINDOW), order_count=count("*"))


def count_orders_per_second(orders: DataFrame) -> DataFrame:
    """Return ``window_time`` and ``order_count`` per non-empty second of a table or watermarked stream."""
    counts = aggregate_windows(orders, SECONDS, order_count=count("*"))
    return counts.select(window_time().alias("window_time"), "order_count")


def count_changes(orders: DataFrame) -> DataFrame:
    """Count orders per second and add the change from the previous non-empty second."""
    return with_window_diff(
        count_orders_per_second(orders), "order_count", "previous_count"
    )


def select_prices(orders: DataFrame) -> DataFrame:
    """Select the price comparison columns from a table or stream, dropping rows with a null ``event_time``."""
    return filter_not_null(orders, "event_time").select(
        "seq", "event_time", "product_id", "price"
    )


def price_changes(orders: DataFrame) -> DataFrame:
    """Compare each order's price with the previous price of the same product."""
    return row_changes(select_prices(orders), "price", ["product_id"])


def _deduplicate_by_customer(
    orders: DataFrame, dedup_fn: Callable[..., DataFrame]
) -> DataFrame:
    valid_df = filter_not_null(orders, "event_time").select(
        "customer_id", "seq", "order_id", "product_id", "price", "event_time"
    )
    deduped_df = dedup_fn(valid_df, ["customer_id"])
    return deduped_df.withColumns(
        {"order_time": col("event_time"), "row_num": lit(1).cast("long")}
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's earliest order. Streaming input produces an updating result."""
    return _deduplicate_by_customer(orders, first_per_key)


def latest_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's latest order. Streaming input produces an updating result."""
    return _deduplicate_by_customer(orders, latest_per_key)


ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "tumble": lambda orders: assign_windows(orders, TUMBLING_WINDOW),
    "hop": lambda orders: assign_windows(orders, HOPPING_WINDOW),
    "cumulate": lambda orders: assign_windows(orders, CUMULATING_WINDOW),
    "window_count": window_counts,
    "count_delta": count_changes,
    "price_change": price_changes,
    "first_order": first_orders,
    "latest_order": latest_orders,
}


def write_order_analytics(orders: DataFrame, output_dir: str) -> DataFrame:
    """Validate the schema of ``orders`` and write each analysis to the snapshot table ``<output_dir>/<name>``.

    A rerun overwrites every table, and a failed write leaves the previous snapshot intact. Returns each
    ``output_name`` with the ``row_count`` of the written table.
    """
    validated_df = validate_schema(orders, ORDERS.schema, ORDERS.name)

    def write_analysis(name: str) -> DataFrame:
        snapshot_df = write_snapshot(
            ANALYSES[name](validated_df), f"{output_dir}/{name}"
        )
        return snapshot_df.agg(
            lit(name).alias("output_name"), count("*").alias("row_count")
        )

    return reduce(
        DataFrame.union, run_concurrently(orders.sparkSession, write_analysis, ANALYSES)
    )
