"""Substring deduplication: find passages that are exact or near duplicates of text in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tideline.llm.arrays import (
    Batches,
    columns,
    pack_segments,
    split_batches_by_bytes,
    mark_run_starts,
    rebatch_by_key,
)
from tideline.llm.compact_windows import (
    CANDIDATE_SCHEMA,
    MATCH_SCHEMA,
    ANCHOR_SCHEMA,
    WINDOW_SCHEMA,
    CompactWindows,
)
from tideline.llm.frames import (
    salted_join,
    store,
    stores_only_its_result,
    prepare_texts,
)
from tideline.llm.occurrences import find_shared_occurrences
from tideline.llm.words import split_words

# An anchor initially probes about this many of its token's postings; each pass scales that by the growth factor.
_INITIAL_POSTINGS = 8
_POSTINGS_GROWTH_FACTOR = 16
_POSTINGS_PER_ROW = 8


@stores_only_its_result
def repeated_passages(
    docs: DataFrame, search: CompactWindows = CompactWindows()
) -> DataFrame:
    """Find spans that duplicate text from a document with a smaller id. ``CompactWindows`` defines a match.

    Returns disjoint spans: ``doc_id``, ``start_word`` (zero-based), ``end_word`` (exclusive), ``source_doc_id`` (the
    smallest id that any part of the span was verified against) and ``similarity`` (the minimum over its passages).

    Each window is first joined to the earliest window with the same MinHash, which resolves most duplicates in
    linear time. Where that window may be a false positive, as with common phrases in a large corpus, fingerprints
    find every exact duplicate. Any passage still uncovered is then compared with each earlier passage that overlaps
    it enough, until one matches. A third document therefore cannot mask a duplicate that shares enough MinHash
    values with its source.

    Words are compared after ASCII lowercasing. Duplicates within a document, first occurrences, and null, empty or
    short texts produce no rows. Among identical texts, the smallest id is the source. Rows with a null id are
    dropped and the rest are deduplicated by id. Other columns are ignored.
    """
    texts = prepare_texts(docs)
    windows = find_shared_occurrences(
        texts.mapInArrow(search.cut, WINDOW_SCHEMA), min_documents=2
    )
    candidates = store(
        _partition_by_document(windows).mapInArrow(
            search.join_intervals, CANDIDATE_SCHEMA
        ),
        "candidates",
    )
    texts = _materialize_candidate_texts(candidates, texts)
    match_results = store(
        _join_candidate_texts(candidates, texts).mapInArrow(
            search.verify, MATCH_SCHEMA
        ),
        "findings",
    )

    anchors = store(
        texts.join(_find_shared_tokens(match_results), "doc_id").mapInArrow(
            search.leads, ANCHOR_SCHEMA
        ),
        "leads",
    )
    fingerprints = anchors.filter("fingerprint IS NOT NULL").selectExpr(
        "fingerprint AS key", "doc_id", "start_word AS position"
    )
    exact_matches = (
        find_shared_occurrences(fingerprints, min_documents=2)
        .filter("doc_id != first.doc_id")
        .select(
            "doc_id",
            "position",
            col("position") + search.min_words,
            "first.doc_id",
            lit(1.0),
        )
    )
    spans = store(
        _merge_spans(_filter_verified_matches(match_results).union(exact_matches)),
        "spans",
    )
    return _add_near_duplicate_spans(
        spans, anchors.filter("key IS NOT NULL").drop("fingerprint"), texts, search
    )


def remove_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with the words in ``spans`` and their trailing whitespace removed."""

    def remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words, texts = (
                split_words(batch["text"]),
                batch["text"].cast(pa.binary()).to_pylist(),
            )
            for row, span_bounds in enumerate(batch["edges"].to_pylist()):
                if span_bounds:
                    starts = (
                        words.starts[words.bounds[row] : words.bounds[row + 1]]
                        - words.text_starts[row]
                    )
                    offsets = [
                        0,
                        *np.append(starts, len(texts[row]))[span_bounds],
                        None,
                    ]
                    texts[row] = b"".join(
                        texts[row][start:end]
                        for start, end in zip(offsets[::2], offsets[1::2])
                    )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(texts, pa.binary()).view(pa.string()),
                }
            )

    span_bounds = sort_array(
        flatten(collect_list(array("start_word", "end_word")))
    ).alias("edges")
    texts_with_spans = prepare_texts(docs).join(
        spans.groupBy("doc_id").agg(span_bounds), "doc_id", "left"
    )
    return texts_with_spans.mapInArrow(remove_spans, "doc_id long, text string")


def _find_shared_tokens(match_results: DataFrame) -> DataFrame:
    """Collect, per document, the ``positions`` of unresolved shared tokens as input for ``CompactWindows.leads``."""

    def collect_by_document(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "doc_id"):
            doc_ids, *value_cols = columns(
                batch, "doc_id", "position", "size", "origin"
            )
            offsets = np.append(np.flatnonzero(mark_run_starts(doc_ids)), len(doc_ids))
            packed = [pack_segments(values, offsets) for values in value_cols]
            yield pa.record_batch(
                [doc_ids[offsets[:-1]], *packed],
                ["doc_id", "positions", "sizes", "origins"],
            )

    tokens = match_results.select("doc_id", "start_word", posexplode("tokens"))
    tokens = tokens.selectExpr(
        "col AS key", "doc_id", "int(start_word + pos) AS position"
    )
    shared_tokens = find_shared_occurrences(tokens, min_documents=2, with_size=True)
    shared_tokens = shared_tokens.selectExpr(
        "doc_id", "position", "size", "first.doc_id AS origin"
    )
    return _partition_by_document(shared_tokens).mapInArrow(
        collect_by_document,
        "doc_id long, positions binary, sizes binary, origins binary",
    )


def _add_near_duplicate_spans(
    spans: DataFrame, anchors: DataFrame, texts: DataFrame, search: CompactWindows
) -> DataFrame:
    """Extend ``spans`` with the near duplicates found through ``anchors``.

    Each anchor probes more postings on every pass, until its words are covered or its postings are exhausted.
    A token's earliest document is probed first and the rest in hash order, which avoids sorting the postings of
    a frequent token. Copies of one template are therefore covered early, without an all-pairs comparison.
    """
    pending, postings = _build_candidate_queues(anchors, spans)
    doc_ids = pending.select("doc_id").union(postings.select("first.doc_id")).distinct()
    texts = store(texts.select("doc_id", "text").join(doc_ids, "doc_id"), "texts")
    rank_start = 0
    rank_end = _INITIAL_POSTINGS
    while not pending.isEmpty():
        pairs = pending.join(
            postings.filter(col("turn").between(rank_start, rank_end - 1)), "queue"
        )
        pairs = pairs.filter("first.doc_id < doc_id").select(
            "doc_id", "position", "end", "first"
        )
        candidates = store(
            _partition_by_document(pairs).mapInArrow(
                search.join_anchors, CANDIDATE_SCHEMA
            ),
            "candidates",
        )
        if not candidates.isEmpty():
            candidates_with_text = _join_candidate_texts(
                candidates,
                _materialize_candidate_texts(candidates, texts),
                parts=-(-rank_end // _POSTINGS_PER_ROW),
            )
            near_matches = _filter_verified_matches(
                candidates_with_text.mapInArrow(search.verify, MATCH_SCHEMA)
            )
            existing_spans = spans.withColumnRenamed("source_doc_id", "source_id")
            spans = store(
                _merge_spans(existing_spans.unionByName(near_matches)), "spans"
            )
        rank_start = rank_end
        rank_end = rank_end * _POSTINGS_GROWTH_FACTOR
        pending = store(
            _filter_uncovered_anchors(pending.filter(col("size") > rank_start), spans),
            "waiting",
        )
    return spans


def _build_candidate_queues(
    anchors: DataFrame, spans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the uncovered anchors, with one row per compatible ``queue``, and the postings in those queues.

    A queue holds the ``size`` postings of a token that share ``set_size`` and ``max_partner``, so the size
    filter can prune the whole queue at once.
    """
    group_cols = ["key", "set_size", "max_partner"]
    queue_id = xxhash64(*group_cols).alias("queue")
    queues = anchors.groupBy(*group_cols).agg(
        count("*").alias("size"), F.min("doc_id").alias("earliest")
    )
    queues = queues.select(
        "key",
        queue_id,
        "size",
        "earliest",
        struct("set_size", "max_partner").alias("held"),
    )
    pending = (
        _filter_uncovered_anchors(anchors.filter("start_word IS NOT NULL"), spans)
        .join(queues, "key")
        .filter(
            "earliest < doc_id AND held.set_size <= max_partner AND set_size <= held.max_partner"
        )
    )
    pending = store(pending.drop("held", *group_cols), "waiting")
    active_queues = store(
        pending.select("queue", "size", "earliest").distinct(), "queues"
    )
    probe_rank = when(col("doc_id") == col("earliest"), 0).otherwise(
        pmod(xxhash64("doc_id"), "size")
    )
    postings = salted_join(
        anchors.select(queue_id, "doc_id", "position", "end"), active_queues, "queue"
    )
    location = struct("doc_id", "position", "end").alias("first")
    return pending, store(
        postings.select("queue", probe_rank.alias("turn"), location), "holders"
    )


def _filter_uncovered_anchors(anchors: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the ``anchors`` whose word range is not fully contained in any of the merged ``spans``."""
    covered_ranges = spans.selectExpr(
        "doc_id AS covered_id", "start_word AS low", "end_word AS high"
    )
    return anchors.join(
        covered_ranges,
        expr("doc_id = covered_id AND low <= start_word AND end_word <= high"),
        "left_anti",
    )


def _filter_verified_matches(match_results: DataFrame) -> DataFrame:
    return match_results.filter("source_id IS NOT NULL").drop("tokens")


def _partition_by_document(df: DataFrame) -> DataFrame:
    return df.repartition("doc_id").sortWithinPartitions("doc_id", "position")


def _materialize_candidate_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the texts on both sides of ``candidates``. ``size`` counts references to each as a source."""
    with_source = candidates.filter("source_id IS NOT NULL")
    references = candidates.select("doc_id", lit(0).alias("citations")).union(
        with_source.select("source_id", lit(1))
    )
    reference_counts = references.groupBy("doc_id").agg(
        F.sum("citations").alias("size")
    )
    return store(
        texts.select("doc_id", "text").join(reference_counts, "doc_id"),
        "involved-texts",
    )


def _join_candidate_texts(
    candidates: DataFrame, candidate_texts: DataFrame, parts: int = 1
) -> DataFrame:
    """Join each document's ``text`` to its ``candidates`` and their source excerpts, in at most ``parts`` rows."""
    with_source = candidates.filter("source_id IS NOT NULL")
    sources = candidate_texts.filter("size > 0").withColumnRenamed(
        "doc_id", "source_id"
    )
    excerpt = expr(
        "substring(binary(text), source_position + 1, source_end - source_position)"
    )
    with_excerpts = salted_join(with_source, sources, "source_id").withColumn(
        "excerpt", excerpt
    )
    grouped_candidates = (
        with_excerpts.unionByName(
            candidates.filter("source_id IS NULL"), allowMissingColumns=True
        )
        .groupBy("doc_id", pmod(xxhash64("source_id"), lit(parts)).alias("part"))
        .agg(
            collect_list(struct("position", "end", "source_id", "excerpt")).alias(
                "candidates"
            )
        )
    )
    return candidate_texts.select("doc_id", "text").join(
        grouped_candidates.drop("part"), "doc_id"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start_word") > prev_max_end)
        .withColumn("island", count_if("opens").over(doc_window))
        .groupBy("doc_id", "island")
        .agg(
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
            F.min("source_id").alias("source_doc_id"),
            F.min("similarity").alias("similarity"),
        )
        .drop("island")
    )
