"""Scratch storage for intermediate tables, under the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tideline.session import apply_defaults, is_local
from tideline.sources.files import Files, OwnFolder

_active_scope: ContextVar[list[OwnFolder] | None] = ContextVar(
    "open_scope", default=None
)

# Parquet's default row group size, which is buffered in memory for each open file.
_ROW_GROUP_BYTES = 128 * 2**20


@cache
def _local_root() -> str:
    root = tempfile.mkdtemp(prefix="tideline-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file:{root}"


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``. Only local mode may leave that setting unset."""
    directory = Files(spark, _shared_root(spark)).new_folder(f"tideline-{label}")
    scope = _active_scope.get()
    if scope is not None:
        scope.append(directory)
    return directory.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this context on exit. Save any results before exiting."""
    created_dirs: list[OwnFolder] = []
    token = _active_scope.set(created_dirs)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for directory in created_dirs:
            directory.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so a later join broadcasts the result only if it is actually small.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_partitioned(
    df: DataFrame, label: str, partition_col: str, max_partitions: int
) -> DataFrame:
    """Like :func:`materialize`, but partition the output by ``partition_col`` to enable partition pruning.

    ``partition_col`` should have low cardinality, with at most ``max_partitions`` values. Each task keeps one
    writer open per value to avoid Spark's pre-write sort. Together they buffer no more than one default writer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    # Add one because Spark falls back to sorting as soon as it reaches this limit.
    applied_keys = apply_defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_partitions + 1)}
    )
    try:
        df.write.option(
            "parquet.block.size", _ROW_GROUP_BYTES // max_partitions
        ).parquet(path, partitionBy=partition_col)
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
