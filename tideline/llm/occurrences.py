"""Find keys shared by many documents, and the first occurrence of each, with one sort and a streaming scan."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, inline, posexplode, size, when
from pyspark.sql.types import ArrayType, LongType, StructType

from tideline.llm.arrays import (
    Batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mark_run_starts,
)
from tideline.llm.frames import salted_join, store

# Spark reads 4,096 rows per batch regardless of array length, so cap the number of occurrences per row.
_OCCURRENCES_PER_ROW = 128


def find_shared_occurrences(
    occurrences: DataFrame, min_documents: int, with_size: bool = False
) -> DataFrame:
    """Return the occurrences whose ``key`` appears in at least ``min_documents`` documents.

    Each input row has a fixed-width ``key``, a ``doc_id``, a ``position`` and any other columns, all
    non-null. The output adds a ``first`` struct holding the key's first occurrence, ordered by document
    and position. ``with_size`` also adds ``size``, the key's occurrence count.

    Rows are range-partitioned on all three columns, so a hot key is spread across as many tasks as it needs.
    Sorted rows are streamed in batches, and each run of equal keys is stored as short arrays. Interior runs are
    filtered within their batch. The two boundary runs may continue in other batches, so they are aggregated by key.
    """
    sort_cols = ["key", "doc_id", "position"]
    input_df = occurrences.select(
        *sort_cols, *(name for name in occurrences.columns if name not in sort_cols)
    )
    location_schema = input_df.drop("key").schema
    schema = (
        StructType([input_df.schema["key"]])
        .add("first", location_schema)
        .add("places", ArrayType(location_schema))
    )
    schema.add("size", LongType()).add("witnesses", ArrayType(LongType()))

    def scan_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _find_candidate_runs(batch, min_documents)
            for batch in batches
            if len(batch)
        )

    sorted_df = input_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    runs = store(sorted_df.mapInArrow(scan_runs, schema), "runs")
    interior_runs = runs.filter("size(witnesses) = 0").drop("witnesses")
    shared_runs = interior_runs.union(
        _resolve_boundary_runs(runs.filter("size(witnesses) > 0"), min_documents)
    )
    return shared_runs.select(
        "key", inline("places"), "first", *(["size"] if with_size else [])
    )


def _find_candidate_runs(batch: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    """Return the runs in a sorted batch that meet ``min_documents`` or touch a batch boundary.

    Long runs are split across rows. Only boundary runs have ``witnesses``: a sample of distinct document ids
    just large enough to check the threshold.
    """
    is_new_key = mark_run_starts(batch["key"])
    is_new_doc = is_new_key | mark_run_starts(batch["doc_id"])
    run_offsets = np.append(np.flatnonzero(is_new_key), len(batch))
    doc_offsets = lengths_to_offsets(is_new_doc)[run_offsets]
    doc_counts = np.diff(doc_offsets)
    is_boundary = (run_offsets[:-1] == 0) | (run_offsets[1:] == len(batch))
    row_counts = -(-np.diff(run_offsets) // _OCCURRENCES_PER_ROW) * (
        is_boundary | (doc_counts >= min_documents)
    )
    run_ids = lengths_to_segment_ids(row_counts)
    starts = run_offsets[run_ids] + _OCCURRENCES_PER_ROW * concat_ranges(0, row_counts)
    sizes = np.minimum(run_offsets[run_ids + 1] - starts, _OCCURRENCES_PER_ROW)
    sample_sizes = (is_boundary * np.minimum(doc_counts, max(min_documents, 1)))[
        run_ids
    ]
    locations = batch.drop_columns("key").to_struct_array()
    sample_doc_ids = (
        batch["doc_id"]
        .filter(is_new_doc)
        .take(concat_ranges(doc_offsets[run_ids], sample_sizes))
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(run_offsets[run_ids]),
            "first": locations.take(run_offsets[run_ids]),
            "places": pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), locations.take(concat_ranges(starts, sizes))
            ),
            "size": np.diff(run_offsets)[run_ids],
            "witnesses": pa.ListArray.from_arrays(
                lengths_to_offsets(sample_sizes), sample_doc_ids
            ),
        }
    )


def _resolve_boundary_runs(boundary_runs: DataFrame, min_documents: int) -> DataFrame:
    """Keep boundary runs whose key meets ``min_documents`` across all batches, and attach its global ``first``."""
    doc_samples = boundary_runs.select(
        "key", "first", size("places").alias("size"), posexplode("witnesses")
    )
    key_stats = doc_samples.groupBy("key").agg(
        count_distinct("col").alias("documents"),
        F.min("first").alias("first"),
        F.sum(when(col("pos") == 0, col("size"))).alias("size"),
    )
    shared_keys = store(
        key_stats.filter(col("documents") >= min_documents), "edge-keys"
    )
    runs = boundary_runs.select("key", col("first").alias("head"), "places")
    return salted_join(runs, shared_keys, "key", ["head"]).select(
        "key", "first", "places", "size"
    )
