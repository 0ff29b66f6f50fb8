"""Convert an updating result into an append-only changelog.

An upserted table exposes only its current state and cannot be read as a stream. Its changelog records
every change in a regular append-only table, which can be audited or consumed by downstream jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tideline.sources.scratch import materialize
from tideline.sources.tables import AppendTable, KeyedTable
from tideline.streaming.job import StreamJob
from tideline.streaming.sinks import for_each_batch, output_path

INSERT = "insert"
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"


def change_sign(change_col: str = "change") -> Column:
    """Return -1 for a retraction, otherwise 1. Changelog sums weighted by this sign equal sums over the table."""
    return when(col(change_col) == UPDATE_BEFORE, -1).otherwise(1)


def _to_changelog(
    changed_df: DataFrame, columns: Sequence[str], batch_no: int
) -> DataFrame:
    """Emit a change record for each row in ``changed_df``, plus a retraction of its ``stored`` row, if any."""
    change_type = when(isnull("stored"), INSERT).otherwise(UPDATE_AFTER)
    before_image = struct(
        lit(UPDATE_BEFORE).alias("change"), col("stored").alias("row")
    )
    after_image = struct(change_type.alias("change"), struct(*columns).alias("row"))
    exploded_df = changed_df.select(inline(array(before_image, after_image))).filter(
        isnotnull("row")
    )
    return exploded_df.select(
        lit(batch_no).cast("long").alias("batch_no"), "change", "row.*"
    )


def append_changes(
    stream: DataFrame, folder: str, keys: Sequence[str], segment: Column | None = None
) -> StreamJob:
    """Append each batch's changes to a changelog, for an updating stream that is unique by ``keys``.

    Each row starts with the columns ``batch_no`` (1-based) and ``change``. A new key emits an ``insert``. An updated
    key emits its old row as ``update_before`` and its new row as ``update_after``. Rows that Spark re-emits
    unchanged are skipped. The latest state is stored in the job's ``current`` table.
    """
    spark = stream.sparkSession
    row_schema = stream.schema.toNullable()
    state_table = KeyedTable(
        spark,
        f"{folder}/current",
        keys,
        row_schema,
        segment,
        for_lookups=segment is None,
    )
    log_schema = _to_changelog(
        stream.withColumn("stored", lit(None).cast(row_schema)), stream.columns, 0
    ).schema
    output = AppendTable(spark, output_path(folder), log_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize instead of caching: Spark cannot use a cached batch twice in one plan
        # if an aggregation left it sorted.
        updates_df = materialize(batch_df, "updates")
        matched_df = state_table.with_stored(updates_df, batch_id, few_keys=True)
        changed_df = matched_df.filter(
            ~struct(*updates_df.columns).eqNullSafe(col("stored"))
        )
        state_table.upsert(batch_id, updates_df)
        output.append(
            batch_id, _to_changelog(changed_df, updates_df.columns, batch_id + 1)
        )

    return for_each_batch(stream, folder, output, process_batch, mode="update")
