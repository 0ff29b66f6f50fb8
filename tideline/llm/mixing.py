"""Mix sources to target weights, interleaved so that any contiguous range approximates those weights."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tideline.llm.arrays import split_batches_by_bytes
from tideline.llm.frames import (
    limit_arrow_batch_bytes,
    deduplicate_by_key,
    get_bucket_index,
    create_small_df,
    store,
    with_exclusive_prefix_sum,
)
from tideline.llm.words import split_words

Source = str | None

# Planning a mix collects one row per source to the driver, so inputs with more sources are rejected.
MAX_SOURCES = 100_000


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialised table of ``doc_id``, ``source`` and ``size``, the word count of the full text.

    A null text has size 0, and a null source is treated as a separate source. Rows are deduplicated by id
    and null ids are dropped. Other columns are ignored.
    """

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            split_words(batch["text"]).counts
            for batch in split_batches_by_bytes([pa.record_batch({"text": texts})])
        ]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    df = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        col("source").cast("string"),
    )
    deduped = deduplicate_by_key(limit_arrow_batch_bytes(df), "doc_id", "text")
    return store(
        deduped.select("doc_id", "source", count_words("text").alias("size")), "sizes"
    )


def collect_source_sizes(sizes: DataFrame) -> dict[Source, int]:
    """Collect word totals per source from ``compute_document_sizes``, ordered by code point with null last."""
    totals = sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def allocate_word_budget(
    available: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``budget`` words by weight, capping each source at ``max_epochs`` times its available words.

    Any excess is redistributed among the other sources by weight, until none exceeds its cap. A source
    without a weight gets zero. If every source is capped, the targets fall short of the budget.
    """
    if budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the budget and the weights must not be negative")
    shares = {
        source: Fraction(weights[source]) for source in available if weights.get(source)
    }
    targets = dict.fromkeys(available, 0.0)
    budget_left = Fraction(budget)
    weight_left = sum(shares.values())
    # Process sources in the order they would reach their caps, so a single pass is enough.
    for source in sorted(shares, key=lambda source: available[source] / shares[source]):
        target = min(
            budget_left * shares[source] / weight_left, max_epochs * available[source]
        )
        targets[source], budget_left, weight_left = (
            float(target),
            budget_left - target,
            weight_left - shares[source],
        )
    return targets


def build_source_schedule(
    spark: SparkSession, block_counts: Sequence[int]
) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and that source's next ``block``, according to ``block_counts``.

    Slot ``i`` of ``n`` maps to the point ``i * step mod n``, where ``step / n`` approximates the inverse golden
    ratio, and is assigned the source whose range of the cumulative counts contains that point. Since ``step``
    is coprime to ``n``, each point occurs once and the counts are exact.
    """
    num_slots = sum(block_counts)
    golden_step = (math.isqrt(5 * num_slots * num_slots) - num_slots) // 2
    step = next(step for step in count(golden_step) if math.gcd(step, num_slots) == 1)
    point = pmod(col("id").cast("decimal(19, 0)") * step, lit(max(num_slots, 1))).cast(
        "long"
    )
    assignments = spark.range(num_slots).select(
        col("id").alias("slot"),
        get_bucket_index(point, list(accumulate(block_counts))).alias("source_no"),
        expr(f"id div {math.isqrt(num_slots) + 1}").alias("bucket"),
    )
    return with_exclusive_prefix_sum(
        assignments, "block", lit(1), "source_no", ["slot"]
    )


def mix_sources(
    sizes: DataFrame,
    targets: Mapping[Source, float],
    block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Build a mix from ``compute_document_sizes`` in which each source supplies its target, rounded to a whole word.

    A source's documents are reshuffled for each required epoch, concatenated and split into blocks of
    ``block_size`` words; only its last block may be shorter. ``build_source_schedule`` assigns each block a slot.

    Returns one row per document segment in a block: ``slot``, ``offset`` (in the block), ``source``,
    ``epoch``, ``doc_id``, ``start`` (in the document) and ``length``, with positions and lengths in words.
    Documents without words and sources without a target are omitted. The result depends on the seed,
    not on partitioning.
    """
    spark = sizes.sparkSession
    rounded_targets = [
        (source, round(target)) for source, target in targets.items() if round(target)
    ]
    quotas = create_small_df(spark, rounded_targets, "name string, quota long")
    eligible = sizes.filter("size > 0").join(
        broadcast(quotas), col("source").eqNullSafe(col("name"))
    )
    totals = eligible.groupBy("source", "quota").agg(
        F.count("*").alias("documents"), F.sum("size").alias("words")
    )
    sources = totals.orderBy("source").collect()
    plan_rows = [
        (
            row.source,
            source_no,
            row.quota,
            -(-row.quota // row.words),
            math.isqrt(row.documents),
        )
        for source_no, row in enumerate(sources)
    ]
    plan_df = create_small_df(
        spark,
        plan_rows,
        "name string, source_no int, quota long, epochs int, buckets long",
    )
    segments = _split_into_blocks(
        _build_shuffled_streams(sizes, plan_df, seed), block_size
    )
    schedule = build_source_schedule(
        spark, [-(-row.quota // block_size) for row in sources]
    )
    return segments.join(schedule, ["source_no", "block"]).select(
        "slot", "offset", "source", "epoch", "doc_id", "start", "length"
    )


def _build_shuffled_streams(
    sizes: DataFrame, plan_df: DataFrame, seed: int
) -> DataFrame:
    """Return one row per document and epoch, with ``place`` as its word offset in the source's shuffled stream."""
    sort_key = xxhash64("doc_id", "epoch", lit(seed))
    doc_epochs = (
        sizes.filter("size > 0")
        .join(broadcast(plan_df), col("source").eqNullSafe(col("name")))
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumns(
            {
                "draw": sort_key,
                "bucket": col("epoch") * col("buckets") + pmod(sort_key, "buckets"),
            }
        )
        .drop("name", "epochs", "buckets")
    )
    return with_exclusive_prefix_sum(
        doc_epochs, "place", col("size"), "source_no", ["draw", "doc_id"]
    )


def _split_into_blocks(streams: DataFrame, block_size: int) -> DataFrame:
    """Split documents at block boundaries and truncate each stream at its source's quota."""
    block_start = col("block") * block_size
    segment_start = greatest("place", block_start)
    return (
        streams.filter("place < quota")
        .withColumn("stop", least(col("place") + col("size"), "quota"))
        .withColumn(
            "block",
            explode(
                expr(f"sequence(place div {block_size}, (stop - 1) div {block_size})")
            ),
        )
        .withColumns(
            {
                "offset": segment_start - block_start,
                "start": segment_start - col("place"),
                "length": least("stop", block_start + block_size) - segment_start,
            }
        )
    )
