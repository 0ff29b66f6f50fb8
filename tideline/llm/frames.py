"""DataFrame building blocks that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.session import apply_defaults
from tideline.sources.scratch import scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}

# The 4,096 largest keys of a join are salted, so any other key has less than 1/4,096 of the rows.
_MAX_HOT_KEYS = 4096
_MAX_SALTS = 4096
_ROWS_PER_SALT = 128


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table, free the shuffle files that led to it, and return the table."""
    spark = rows.sparkSession
    borrowed = apply_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        rows.write.parquet(path)
    finally:
        for name in borrowed:
            spark.conf.unset(name)
    return spark.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Save ``rows`` in the shared scratch space, which cuts their lineage in a way that survives lost executors."""
    return save(rows, scratch_path(rows.sparkSession, label))


def stores_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Make an operator on ``docs`` return a stored table, and remove the scratch tables that it wrote on the way."""

    @wraps(operator)
    def run(docs: DataFrame, *arguments, **options) -> DataFrame:
        path = scratch_path(docs.sparkSession, operator.__name__)
        with scratch_scope():
            return save(operator(docs, *arguments, **options), path)

    return run


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    """A table of a few rows. It goes through Arrow, because a list would start Python workers on the executors."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def deduplicate_by_key(rows: DataFrame, key: str, content: str) -> DataFrame:
    """Leave out rows without ``key``, and of rows that share one keep that with the greatest ``content``.

    A pass over the keys alone comes first, so that the content is shuffled only if some key does repeat.
    """
    keyed = rows.where(col(key).isNotNull())
    if keyed.groupBy(key).count().where("count > 1").isEmpty():
        return keyed
    whole = keyed.select(key, content, struct("*").alias("row"))
    return (
        whole.groupBy(key)
        .agg(max_by("row", struct(content, to_json("row"))).alias("row"))
        .select("row.*")
    )


def limit_arrow_batch_bytes(rows: DataFrame) -> DataFrame:
    """``rows``, after limiting the bytes that their session hands to Python at once, unless it has its own limit.

    Spark's 10,000 rows are tens of megabytes of text, of which both sides hold several copies. The setting
    stays, because ``rows`` may be computed at any later time.
    """
    apply_defaults(rows.sparkSession, _ARROW_BATCH_CONF)
    return rows


def prepare_texts(docs: DataFrame) -> DataFrame:
    """A corpus as the operators see it: a unique ``doc_id`` and a ``text`` that is never null."""
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    return deduplicate_by_key(limit_arrow_batch_bytes(texts), "doc_id", "text")


def filter_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns in their order, for each ``doc_id`` in ``kept``."""
    unique = deduplicate_by_key(docs, "doc_id", "text").alias("docs")
    ids = kept.select("doc_id").alias("ids")
    return unique.join(ids, col("docs.doc_id") == col("ids.doc_id"), "left_semi")


def replicate_documents(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each row of ``docs``, with all its columns in their order, as often as ``counts`` has ``copies`` for its id."""
    unique = deduplicate_by_key(docs, "doc_id", "text").select(
        "doc_id", struct("*").alias("row")
    )
    wanted = unique.join(counts.where("copies > 0"), "doc_id")
    return wanted.select(
        "row", explode(sequence(lit(1), col("copies").cast("int")))
    ).select("row.*")


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, spread_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Join each of ``rows`` to its key's one row in ``groups``, whose column ``size`` counts the key's rows.

    The rows of a large key are dealt over many tasks by ``spread_by``, and its group row is copied to each.
    Only a fixed number of keys is broadcast, so they must be of fixed width. ``groups`` is read twice.
    """
    salts = least(ceil(col("size") / _ROWS_PER_SALT), lit(_MAX_SALTS))
    largest = (
        groups.where(col("size") > _ROWS_PER_SALT)
        .orderBy(desc("size"), key)
        .limit(_MAX_HOT_KEYS)
    )
    hot = broadcast(largest.select(key, salts.alias("salts")))
    count = coalesce("salts", lit(1))
    dealt = rows.join(hot, key, "left").withColumn(
        "salt", pmod(xxhash64(*spread_by), count)
    )
    copied = groups.join(hot, key, "left").withColumn(
        "salt", explode(sequence(lit(0), count - 1))
    )
    return dealt.drop("salts").join(copied.drop("salts"), [key, "salt"]).drop("salt")


def get_bucket_index(value: Column, cuts: Sequence[int]) -> Column:
    """How many of the ascending ``cuts`` are at or below an integer that is never null."""
    ordered = np.array(cuts, np.int64)

    @arrow_udf("int")
    def search_cuts(values: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(ordered, values.to_numpy(), "right"), pa.int32()
        )

    # A join on a column that may be null gets a filter, which would run the search again in a second worker.
    return zeroifnull(search_cuts(value))


def with_exclusive_prefix_sum(
    rows: DataFrame, name: str, value: Column, key: str, order: Sequence[str]
) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same ``key``, without giving a key to one task.

    ``rows`` has a column ``bucket`` that cuts each key into stretches of the unique ``order``. One window
    runs within the buckets and another over their totals. ``rows`` is read twice.
    """
    totals = rows.groupBy(key, "bucket").agg(F.sum(value).alias("total"))
    carry = F.sum("total").over(Window.partitionBy(key).orderBy("bucket")) - col(
        "total"
    )
    within = (
        F.sum(value).over(Window.partitionBy(key, "bucket").orderBy(*order)) - value
    )
    carried = rows.join(
        totals.select(key, "bucket", carry.alias("carry")), [key, "bucket"]
    )
    return carried.withColumn(name, col("carry") + within).drop("bucket", "carry")
