"""Results do not change when tasks fail midway and are retried, as happens after executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.support import assert_tables_equal
from tideline.functions.draws import jitter
from tideline.operators.changes import row_changes
from tideline.operators.ordering import with_sort_position
from tideline.operators.watermarks import with_watermark
from tideline.sources.datasets import read_table
from tideline.sources.schemas import ORDERS
from tideline.sources.scratch import scratch_scope
from tideline.sources.tables import AppendTable

OPERATORS = {
    "sort": with_sort_position,
    "previous row": lambda df: row_changes(df, "price", ["product_id"]),
    "watermark": lambda df: with_watermark(df, "5 seconds"),
    "random shift": lambda df: df.withColumn(
        "event_time", jitter("event_time", col("seq"), 5)
    ),
}


def _fail_first_attempt(df: DataFrame) -> DataFrame:
    """Fail each task's first attempt after half a batch. The retry emits all rows, with each batch reversed."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise RuntimeError("executor lost")
            yield batch[::-1]

    return df.mapInArrow(inject_failure, df.schema.toNullable())


@pytest.mark.parametrize("name", OPERATORS)
def test_written_result_is_unchanged_after_task_retries(
    spark, awkward_dir, tmp_path, name
):
    operator = OPERATORS[name]
    orders_df = read_table(spark, awkward_dir, ORDERS)
    table = AppendTable(spark, str(tmp_path))
    with scratch_scope():
        table.append(
            0,
            _fail_first_attempt(
                operator(_fail_first_attempt(orders_df.repartition(2, "seq")))
            ),
        )
        assert_tables_equal(table.read(), operator(orders_df))
