"""Long-running streaming jobs for the shop.

Each job takes a stream of typed events, from files or a broker, and a folder. It stores its
checkpoint and tables in that folder and resumes from there on restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc, min_by, struct, try_divide

from tideline.functions.times import Duration, floor_time, period_number
from tideline.jobs import order_analytics
from tideline.jobs.order_analytics import (
    COUNT_WINDOW,
    CUMULATING_WINDOW,
    TUMBLING_WINDOW,
    HOPPING_WINDOW,
    SECONDS,
)
from tideline.operators.filters import filter_not_null
from tideline.operators.windows import (
    Measure,
    aggregate_open_windows,
    aggregate_windows,
    cascade_windows,
    tumble,
    window_time,
)
from tideline.sources.schemas import CLICKS, ORDERS
from tideline.streaming.changelog import append_changes
from tideline.streaming.dedup import deduplicate_stream
from tideline.streaming.job import StreamJob
from tideline.streaming.joins import stream_following_counts
from tideline.streaming.logs import count_records
from tideline.streaming.ordered import (
    stream_row_changes,
    stream_top_per_window,
    stream_window_changes,
)
from tideline.streaming.retractions import aggregate_latest_rows
from tideline.streaming.rules import (
    INPUT,
    RowFilterStrategy,
    PerInputStrategy,
    WatermarkStrategy,
    union_streams,
)
from tideline.streaming.sinks import append_to_table, upsert_to_table
from tideline.streaming.watermarks import declare_watermark
from tideline.streaming.windows import WindowsWithLateOutput


def final_counts(
    orders: DataFrame, folder: str, delay: Duration = ORDERS.delay
) -> StreamJob:
    """Append the order count of each five-second window once, when the watermark closes the window."""
    return append_to_table(
        order_analytics.window_counts(declare_watermark(orders, delay)), folder
    )


def _write_updating_counts(
    orders: DataFrame, folder: str, sink: Callable[..., StreamJob]
) -> StreamJob:
    counts = aggregate_open_windows(orders, COUNT_WINDOW, order_count=F.count("*"))
    return sink(
        counts, folder, ["window_start"], segment=period_number("window_start", "1 day")
    )


def updating_counts(orders: DataFrame, folder: str) -> StreamJob:
    """Upsert the order count of each five-second window, including arbitrarily late orders."""
    return _write_updating_counts(orders, folder, upsert_to_table)


def count_changelog(orders: DataFrame, folder: str) -> StreamJob:
    """Append the changelog of :func:`updating_counts`, including retracted counts."""
    return _write_updating_counts(orders, folder, append_changes)


def counts_with_late_output(
    orders: DataFrame, folder: str, delay: Duration | WatermarkStrategy = ORDERS.delay
) -> WindowsWithLateOutput:
    """Like :func:`final_counts`, but route orders that arrive after their window closes to a late-data table."""
    return WindowsWithLateOutput(
        orders, folder, tumble(COUNT_WINDOW), delay, order_count=Measure(F.count("*"))
    )


def cumulated_revenue(
    orders: DataFrame, folder: str, delay: Duration = ORDERS.delay
) -> StreamJob:
    """Append the cumulative order count and revenue within each minute as each 15-second step closes."""
    watermarked_df = declare_watermark(orders, delay)
    totals = aggregate_windows(
        watermarked_df,
        CUMULATING_WINDOW,
        order_count=F.count("*"),
        revenue=F.sum("price"),
    )
    return append_to_table(totals, folder)


def minute_peaks(
    orders: DataFrame, folder: str, delay: Duration = ORDERS.delay
) -> StreamJob:
    """Roll up final per-second counts and append each minute with its peak second (the earliest on a tie)."""
    per_second_df = cascade_windows(
        declare_watermark(orders, delay), SECONDS, orders=F.count("*")
    )
    per_minute_df = aggregate_windows(
        per_second_df,
        TUMBLING_WINDOW,
        order_count=F.sum("orders"),
        active_seconds=F.count("*"),
        peak_count=F.max("orders"),
        peak_second=floor_time(
            min_by("event_time", struct(-col("orders"), "event_time")), SECONDS.size
        ),
    )
    return append_to_table(per_minute_df.drop("window_end"), folder)


def top_products(
    orders: DataFrame, folder: str, delay: Duration = ORDERS.delay, count: int = 3
) -> StreamJob:
    """Append the best-selling products of each minute as it closes, breaking ties by lowest product ID.

    Orders with a null product also advance the watermark. They are filtered out by their count of 0, because
    Catalyst would push a filter on ``product_id`` down below the watermark.
    """
    watermarked_df = declare_watermark(orders, delay)
    totals = aggregate_windows(
        watermarked_df,
        TUMBLING_WINDOW,
        ["product_id"],
        order_count=F.count("product_id"),
    )
    counts = totals.filter("order_count > 0")
    return stream_top_per_window(
        counts, folder, count, [desc("order_count"), asc("product_id")], "product_rank"
    )


def count_changes(
    orders: DataFrame, folder: str, delay: Duration = ORDERS.delay
) -> StreamJob:
    """Append each second's order count as it closes, with the change from the previous non-empty second."""
    per_second_df = order_analytics.count_orders_per_second(
        declare_watermark(orders, delay)
    )
    return stream_window_changes(per_second_df, folder, "order_count", "previous_count")


def count_changes_from_records(records: DataFrame, folder: str) -> StreamJob:
    """Like :func:`count_changes`, but read raw log records, which may be malformed or redelivered."""
    counts = count_records(records, ORDERS, SECONDS)
    per_second_df = counts.select(
        window_time().alias("window_time"), col("record_count").alias("order_count")
    )
    return stream_window_changes(per_second_df, folder, "order_count", "previous_count")


def price_changes(
    orders: DataFrame, folder: str, delay: Duration = ORDERS.delay
) -> StreamJob:
    """Append each order's change from the product's previous price once the watermark passes the order."""
    return stream_row_changes(
        order_analytics.select_prices(orders), folder, delay, "price", ["product_id"]
    )


def watched_prices(
    orders: DataFrame, folder: str, product: str, delay: Duration = ORDERS.delay
) -> StreamJob:
    """Like :func:`price_changes` for one ``product``, adding ``released_wm``, the watermark across all products."""
    strategy = RowFilterStrategy(col("product_id") == product, delay)
    return stream_row_changes(
        order_analytics.select_prices(orders),
        folder,
        strategy,
        "price",
        released_by="released_wm",
    )


def first_orders(orders: DataFrame, folder: str) -> StreamJob:
    """Upsert each customer's earliest order, replacing it if an earlier order arrives late."""
    return upsert_to_table(
        order_analytics.first_orders(orders), folder, ["customer_id"]
    )


def latest_orders(orders: DataFrame, folder: str) -> StreamJob:
    """Upsert each customer's latest order. A late-arriving older order does not replace it."""
    return upsert_to_table(
        order_analytics.latest_orders(orders), folder, ["customer_id"]
    )


def latest_order_changelog(orders: DataFrame, folder: str) -> StreamJob:
    """Append the changelog of :func:`latest_orders`, including retracted orders."""
    return append_changes(
        order_analytics.latest_orders(orders).drop("order_time", "row_num"),
        folder,
        ["customer_id"],
    )


def latest_products(orders: DataFrame, folder: str) -> StreamJob:
    """Maintain customer count and revenue per product over each customer's latest order, retracting older ones."""
    return aggregate_latest_rows(
        filter_not_null(orders, "customer_id", "event_time"),
        folder,
        "customer_id",
        "product_id",
        "price",
    )


def unique_orders(orders: DataFrame, folder: str) -> StreamJob:
    """Deduplicate orders by ``order_id``, appending the first occurrence of each."""
    return deduplicate_stream(
        orders.select("seq", *ORDERS.payload.names, "event_time"), folder, "order_id"
    )


def page_counts(
    clicks: DataFrame, folder: str, delay: Duration = CLICKS.delay
) -> StreamJob:
    """Append click counts per page over a one-minute window that hops every 15 seconds of event time."""
    counts = aggregate_windows(
        declare_watermark(clicks, delay),
        HOPPING_WINDOW,
        ["url"],
        click_count=F.count("*"),
    )
    return append_to_table(counts, folder)


def conversion(clicks: DataFrame, orders: DataFrame, folder: str) -> StreamJob:
    """Append each minute's click count, order count, revenue and orders per click once both watermarks pass it."""
    events = union_streams(
        clicks=clicks.select("event_time"), orders=orders.select("event_time", "price")
    )
    order_count = count_if(col(INPUT) == "orders")
    return WindowsWithLateOutput(
        events,
        folder,
        TUMBLING_WINDOW,
        PerInputStrategy({"clicks": CLICKS.delay, "orders": ORDERS.delay}),
        click_count=Measure(count_if(col(INPUT) == "clicks")),
        order_count=Measure(order_count),
        revenue=Measure(F.sum("price")),
        orders_per_click=Measure(
            order_count, finish=lambda count: try_divide(count, "click_count")
        ),
    ).job


def click_conversions(
    clicks: DataFrame, orders: DataFrame, folder: str, within: Duration = "10 minutes"
) -> StreamJob:
    """Append each click with its user's order count and first order in the following ``within``, once final."""
    click_events = clicks.select("seq", "user_id", "url", "event_time")
    user_orders = orders.withColumnRenamed("customer_id", "user_id")
    return stream_following_counts(
        click_events,
        user_orders,
        folder,
        "user_id",
        within,
        (CLICKS.delay, ORDERS.delay),
    )
