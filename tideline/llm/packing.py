"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tideline.llm.arrays import (
    Batches,
    lengths_to_offsets,
    columns,
    lengths_to_segment_ids,
    pack_segments,
    split_batches_by_bytes,
    concat_ranges,
    get_run_slices,
    rebatch_by_key,
)
from tideline.llm.frames import limit_arrow_batch_bytes, store
from tideline.llm.tokenizing import Encoder


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split the result into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Null or empty text yields only the EOS token. Rows with null or duplicate
    ids are kept, because source mixing repeats documents on purpose. Other columns are ignored.
    ``tokenizer_file`` is read on the machine that submits the job.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in split_batches_by_bytes(batches, size=2 << 20):
            encoder = encoder or Encoder(tokenizer_json)
            token_ids, offsets = encoder.encode(batch["text"])
            yield _cut(
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                capacity,
            )

    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    texts = limit_arrow_batch_bytes(docs).select(
        col("doc_id").cast("long"), text.alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    group_size: int = 20_000,
    min_fill_ratio: float = 0.99,
    fan_in: int = 16,
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to chunks with a ``length`` from 1 to ``capacity``.

    A full-length chunk becomes its own sequence and skips the shuffle. The rest are hashed into groups of
    about ``group_size``, and each group is bin-packed using best-fit decreasing. Bins that reach
    ``min_fill_ratio`` are final. Underfilled bins become the items of the next level, which merges up to
    ``fan_in`` groups while staying near ``group_size``. This repeats until one group remains or none can merge.

    Duplicate chunks are each placed once. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are replaced. Empty input returns no rows. Which chunks share a sequence depends on
    the input partitioning.
    """
    row = struct("*").alias("row")
    indexed_chunks = chunks.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("item"), "length", row
    )
    stored_chunks = store(indexed_chunks, "pieces")
    if not stored_chunks.filter(
        f"length IS NULL OR length < 1 OR length > {capacity}"
    ).isEmpty():
        raise ValueError(f"the length of every piece must be from 1 to {capacity}")
    short_chunks = stored_chunks.filter(col("length") < capacity)
    assignments = _place(
        short_chunks.select("item", col("length").cast("long")),
        capacity,
        group_size,
        min_fill_ratio,
        fan_in,
    )
    packed = short_chunks.join(assignments, "item").select(
        "row.*", col("bin").alias("sequence_id"), "offset"
    )
    return packed.union(
        stored_chunks.filter(col("length") == capacity).select(
            "row.*", "item", lit(0).cast("long")
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ordered ``doc_ids`` and ``lengths`` and concatenated token ``ids``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths):
        bin_id, free_space = item_idx, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return bin_ids, offsets


def _cut(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = lengths_to_segment_ids(chunk_counts)
    chunk_idx = concat_ranges(0, chunk_counts)
    ends = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pack_segments(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
            ),
        }
    )


def _place(
    items: DataFrame, capacity: int, group_size: int, min_fill_ratio: float, fan_in: int
) -> DataFrame:
    """Compute the final ``bin`` and ``offset`` of each ``item`` by hierarchical bin packing."""
    num_groups = max(1, math.ceil(items.count() / group_size))
    items = items.withColumn(
        "group", pmod(xxhash64("item"), lit(num_groups)).cast("int")
    )
    levels = [store(_pack_groups(items, num_groups, capacity), "bins")]
    while num_groups > 1:
        underfilled_bins = levels[-1].filter(
            (col("item") == col("bin")) & (col("fill") < min_fill_ratio * capacity)
        )
        num_parents = max(
            math.ceil(num_groups / fan_in),
            math.ceil(underfilled_bins.count() / group_size),
        )
        if num_parents >= num_groups:
            break
        parent_group = expr(f"int(bigint(`group`) * {num_parents} div {num_groups})")
        items = underfilled_bins.select(
            "item", col("fill").alias("length"), parent_group.alias("group")
        )
        num_groups = num_parents
        levels.append(store(_pack_groups(items, num_groups, capacity), "bins"))
    return reduce(
        _merge_nested_bins,
        reversed([level.select("item", "bin", "offset") for level in levels]),
    )


def _pack_groups(items: DataFrame, num_groups: int, capacity: int) -> DataFrame:
    """Pack each group independently, returning each item's ``bin``, ``offset`` and the bin's ``fill``."""

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for group in (
            batch[run]
            for batch in rebatch_by_key(batches, "group")
            for run in get_run_slices(batch["group"])
        ):
            item_ids, lengths = columns(group, "item", "length")
            bin_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
            fill = np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids]
            yield pa.record_batch(
                {
                    "group": group["group"],
                    "item": item_ids,
                    "bin": item_ids[bin_ids],
                    "offset": offsets,
                    "fill": fill,
                }
            )

    num_partitions = min(
        num_groups, int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sorted_items = items.repartitionById(num_partitions, "group").sortWithinPartitions(
        "group", desc("length"), xxhash64("item")
    )
    return sorted_items.mapInArrow(
        pack_partition, "group int, item long, bin long, offset long, fill long"
    )


def _merge_nested_bins(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Remap the items of each ``inner`` bin using that bin's assignment and offset in ``outer``."""
    joined = inner.join(outer.toDF("bin", "outer_bin", "shift"), "bin", "left")
    offset = col("offset") + coalesce("shift", lit(0))
    return joined.select(
        "item", coalesce("outer_bin", "bin").alias("bin"), offset.alias("offset")
    )
