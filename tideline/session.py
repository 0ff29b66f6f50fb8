"""SparkSession setup for standalone use. All library functions also work with an externally created session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing each column's call site adds several JVM calls in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch can generate more classes than the default cache size of 100, forcing the next to recompile them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_TABLE_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Store streaming state on disk instead of on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for a metric, and tracking it requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_streaming_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default config for streaming jobs, used for keys the session has not set.

    Each shuffle partition has its own state store, so the default of 200 is too many in local mode.
    """
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    return _STATE_DEFAULTS | shuffle_conf


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` for config keys the session has not set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Arguments override the master and SQL settings from ``spark-submit``."""
    builder = SparkSession.builder.appName("tideline").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, _TABLE_DEFAULTS | get_streaming_defaults(spark))
    return spark
