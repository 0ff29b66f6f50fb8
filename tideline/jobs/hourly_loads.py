"""Incrementally update order tables from hourly loads.

Each load is identified by its epoch hour and committed atomically as one table version, together with
the source read position. A failed load therefore leaves the table intact, replaying a load is a no-op,
and the next run resumes from the first unmerged order.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull
from pyspark.sql.types import StructType

from tideline.functions.times import (
    floor_time,
    timestamp_literal,
    period_number,
    to_millis,
)
from tideline.operators.dedup import latest_per_key, filter_newer_than_stored
from tideline.operators.filters import filter_not_null
from tideline.operators.windows import aggregate_open_windows
from tideline.sources.loads import LOAD_COLUMN, ReadPosition, find_pending_loads
from tideline.sources.schemas import ORDERS, validate_schema
from tideline.sources.scratch import scratch_path, scratch_scope
from tideline.sources.tables import KeyedTable

_HOUR = "1 hour"

# Each hour's version numbers start at a multiple of this, reserving a range for later partial loads of that hour.
_PARTS_PER_HOUR = 10**7


def _get_hour_start(epoch_hour: int) -> Column:
    return timestamp_literal(epoch_hour * to_millis(_HOUR))


def _is_new_load(load_time: Column) -> Column:
    """Return 1 if an earlier load last updated the stored row, 0 if an earlier part of this load did, else null."""
    return (col("stored.last_load") < load_time).cast("long")


class IncrementalTable(ABC):
    """Base class for upserting hourly order loads into a keyed ``table``. Subclasses define the merge logic."""

    table: KeyedTable
    INPUT: ClassVar[tuple[str, ...]]

    def apply(self, orders: DataFrame, epoch_hour: int) -> None:
        """Merge an hour's single load, skipping it if already committed. Loads must be applied in order."""
        max_seq, row_count = orders.agg(F.max("seq"), count("*")).first()
        if row_count:
            position = self._position().after(
                max_seq, (epoch_hour + 1) * to_millis(_HOUR) - 1, row_count
            )
            reduced_df = self._reduce(
                filter_not_null(orders, "event_time").select(*self.INPUT)
            )
            self._merge(reduced_df, epoch_hour * _PARTS_PER_HOUR, position)

    def apply_all(
        self, orders: DataFrame, complete_until: datetime | None = None
    ) -> DataFrame:
        """Merge all pending orders, one arrival hour at a time, and return the updated table.

        If a previous run stopped mid-hour, the remainder is merged with the same result as a single complete
        load. Hours ending after ``complete_until`` are deferred to a later run. All hours are pre-aggregated
        in one pass, so only one row per key and hour is staged in scratch space.
        """
        orders = validate_schema(orders, ORDERS.schema, ORDERS.name)
        position = self._position()
        if complete_until is not None:
            orders = orders.filter(
                col("arrival_time") < floor_time(lit(complete_until), _HOUR)
            )
        if pending_loads := find_pending_loads(orders, position, _HOUR):
            pending_df = filter_not_null(
                orders.filter(position.is_ahead()), "event_time"
            )
            reduced_df = self._reduce(
                pending_df.select(
                    *self.INPUT, position.load_number(_HOUR).alias(LOAD_COLUMN)
                ),
                LOAD_COLUMN,
            )
            with scratch_scope():
                staging_dir = scratch_path(orders.sparkSession, "loads")
                reduced_df.write.partitionBy(LOAD_COLUMN).parquet(staging_dir)
                staged_df = orders.sparkSession.read.schema(reduced_df.schema).parquet(
                    staging_dir
                )
                for epoch_hour, end_position in pending_loads.items():
                    version = max(
                        [
                            epoch_hour * _PARTS_PER_HOUR,
                            *(v + 1 for v in self.table.commits.versions),
                        ]
                    )
                    self._merge(
                        staged_df.filter(col(LOAD_COLUMN) == epoch_hour).drop(
                            LOAD_COLUMN
                        ),
                        version,
                        end_position,
                    )
        return self.table.read()

    def _position(self) -> ReadPosition:
        return ReadPosition(*self.table.notes().get("position", ()))

    def _merge(
        self, reduced_df: DataFrame, version: int, position: ReadPosition
    ) -> None:
        if not self.table.has(version):
            with scratch_scope():
                updates_df = self._changed_rows(
                    reduced_df, _get_hour_start(version // _PARTS_PER_HOUR)
                )
                self.table.upsert(version, updates_df, position=position)

    @abstractmethod
    def _reduce(self, orders: DataFrame, *extra_keys: str) -> DataFrame:
        """Reduce ``orders`` to one row per combination of the table keys and ``extra_keys``."""

    @abstractmethod
    def _changed_rows(self, reduced_df: DataFrame, load_time: Column) -> DataFrame:
        """Return the rows to upsert for a reduced load."""


class LatestOrders(IncrementalTable):
    """Latest order per customer. A late-arriving older order never overwrites a newer one.

    ``first_load`` is the load that inserted the row, ``last_load`` is the load that last changed it,
    and ``version_no`` counts the loads that inserted or updated it.
    """

    INPUT = ("customer_id", "seq", "order_id", "product_id", "price", "event_time")

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            "customer_id bigint, seq bigint, order_id string, product_id string, price double, event_time timestamp, "
            "first_load timestamp, last_load timestamp, version_no bigint"
        )
        self.table = KeyedTable(spark, path, ["customer_id"], schema)

    def _reduce(self, orders: DataFrame, *extra_keys: str) -> DataFrame:
        return latest_per_key(orders, [*self.table.keys, *extra_keys])

    def _changed_rows(self, reduced_df: DataFrame, load_time: Column) -> DataFrame:
        return filter_newer_than_stored(self.table.with_stored(reduced_df)).withColumns(
            {
                "first_load": coalesce("stored.first_load", load_time),
                "last_load": load_time,
                "version_no": coalesce(
                    col("stored.version_no") + _is_new_load(load_time), lit(1)
                ),
            }
        )


class MinuteTotals(IncrementalTable):
    """Order count and revenue per product and minute, corrected when late orders arrive.

    The table is partitioned by event hour, and each load reads and writes only the affected partitions.
    ``first_count`` is the order count from the row's first load, and ``corrections`` counts later loads that updated it.
    """

    INPUT = ("product_id", "price", "event_time")

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            "product_id string, window_start timestamp, order_count bigint, revenue double, "
            "first_count bigint, corrections bigint, last_load timestamp"
        )
        event_hour = period_number("window_start", _HOUR)
        self.table = KeyedTable(
            spark, path, ["product_id", "window_start"], schema, segment=event_hour
        )

    def _reduce(self, orders: DataFrame, *extra_keys: str) -> DataFrame:
        keys = ["product_id", *extra_keys]
        return aggregate_open_windows(
            orders, "1 minute", keys, orders=count("*"), sales=F.sum("price")
        )

    def _changed_rows(self, reduced_df: DataFrame, load_time: Column) -> DataFrame:
        order_count = zeroifnull("stored.order_count") + col("orders")
        corrections = zeroifnull(col("stored.corrections") + _is_new_load(load_time))
        # Only late orders touch existing hourly partitions, so the join matches few stored rows.
        return self.table.with_stored(reduced_df, few_keys=True).withColumns(
            {
                "order_count": order_count,
                "revenue": coalesce(
                    col("stored.revenue") + col("sales"), "stored.revenue", "sales"
                ),
                "first_count": when(corrections == 0, order_count).otherwise(
                    col("stored.first_count")
                ),
                "corrections": corrections,
                "last_load": load_time,
            }
        )
