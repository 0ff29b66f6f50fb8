"""Approximate aggregations using mergeable, fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
)

from tideline.operators.windows import Measure

_MERGE_GROUPS = 256
# The count error of a frequent-items sketch tracking k items is at most this factor times n / k.
_FREQUENT_ITEMS_ERROR = 3.5


def distinct_estimate(column: str, precision: int = 14) -> Measure:
    """Estimate distinct non-null values per window with HyperLogLog (standard error ``1.04 / sqrt(2 ** precision)``)."""
    return Measure(
        hll_sketch_agg(column, precision), hll_union_agg, hll_sketch_estimate
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], share: float, slack: float
) -> DataFrame:
    """Find values that account for at least ``share`` of a column's non-null rows, for all ``columns`` in one pass.

    Returns ``key_name``, ``key_value`` as a string, ``approx_count`` and the exact ``total_count``. Values with a
    frequency below ``share - slack`` are never reported, and the count error is at most ``slack / 2`` of the total.
    """
    if not 0 < slack < share <= 1:
        raise ValueError(
            f"expected 0 < slack < share <= 1, got slack {slack} and share {share}"
        )
    max_tracked = math.ceil(2 * _FREQUENT_ITEMS_ERROR / slack)
    top_k = min(math.ceil(1 / (share - slack)), max_tracked)
    unpivoted = rows.select([col(name).cast("string") for name in columns]).unpivot(
        [], columns, "key_name", "key_value"
    )
    # Merge in two stages so that a single reducer does not receive the sketches of every input task.
    partial_sketches = (
        unpivoted.dropna()
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("key_name", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key_value, {max_tracked})").alias("sketch"),
            count("*").alias("count"),
        )
    )
    merged = partial_sketches.groupBy("key_name").agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("count").alias("total_count"),
    )
    top_items = merged.select(
        "key_name",
        inline(expr(f"approx_top_k_estimate(sketch, {top_k})")),
        "total_count",
    )
    return top_items.filter(
        col("count") >= (share - slack / 2) * col("total_count")
    ).withColumnsRenamed({"item": "key_value", "count": "approx_count"})
