"""Demand forecasts, backtested on the most recent orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis, zeroifnull

from tideline.functions.times import period_number, to_millis
from tideline.models.demand import DemandModel
from tideline.operators.filters import filter_not_null
from tideline.sources.datasets import read_table
from tideline.sources.schemas import ORDERS
from tideline.sources.scratch import materialize

_MINUTE = "1 minute"


def forecast_order_counts(
    spark: SparkSession, data_dir: str, test_minutes: int = 60
) -> DataFrame:
    """Return actual and forecast order counts per product and minute, holding out the last ``test_minutes``."""
    orders = filter_not_null(
        read_table(spark, data_dir, ORDERS), "product_id", "event_time"
    )
    minute = period_number("event_time", _MINUTE).alias("minute")
    counts = materialize(
        orders.groupBy(col("product_id").alias("key"), minute).count(), "minute-counts"
    )
    start_minute, end_minute = counts.agg(
        zeroifnull(F.min("minute")), zeroifnull(F.max("minute") + 1)
    ).first()
    test_range = range(end_minute - test_minutes, end_minute)
    model = DemandModel.fit(
        counts, range(min(start_minute, test_range.start), test_range.start)
    )
    return model.forecast(counts, test_range).select(
        col("key").alias("product_id"),
        timestamp_millis(col("minute") * to_millis(_MINUTE)).alias("window_start"),
        col("count").alias("order_count"),
        "forecast",
    )
