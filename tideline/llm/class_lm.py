"""Score texts with a class-based bigram language model (Brown et al., 1992).

A word's probability is P(class | previous word's class) * P(word | class).
ASCII letters are lowercased, and each text is terminated by a single end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, length, lit, log10

from tideline.llm.arrays import (
    Batches,
    lengths_to_offsets,
    find_first_indices,
    mix64,
    lengths_to_segment_ids,
    split_batches_by_bytes,
)
from tideline.llm.frames import store, prepare_texts
from tideline.llm.word_classes import (
    CONTEXT_SCHEMA,
    count_contexts,
    run_exchange_clustering,
    merge_contexts,
)
from tideline.llm.words import Words, split_words
from tideline.sources.scratch import scratch_scope

_SUFFIX_BYTES = 2
_NUM_SUFFIX_BUCKETS = 1024
_TRANSITION_PSEUDOCOUNT = 0.5
_CHUNK_BYTES = 8 << 20

# Longer words are keyed by a 128-bit digest, so the top-word counts shipped to each task fit in 12 MB.
# All other words are looked up with a join; each has under 1/262,144 of the training tokens, so none is a hot key.
_MAX_WORD_BYTES = 32
_CARRIED_WORDS = 1 << 18


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``vocabulary`` holds every training ``word`` and its ``count``; ``frequent`` holds the top rows by count.
    The first ``clustered`` of those words are each their own clustering unit, and ``classes`` maps units to classes.
    ``bigrams`` holds the class transition counts over the whole training corpus.
    """

    vocabulary: DataFrame
    frequent: pa.RecordBatch
    clustered: int
    classes: np.ndarray
    bigrams: np.ndarray
    distinct_words: int
    singletons: int


def train_class_model(
    docs: DataFrame, classes: int = 64, clustered_words: int = 16_384, steps: int = 8
) -> ClassModel:
    """Count all words and transitions in ``docs``, and assign the words to ``classes`` by exchange clustering.

    The ``clustered_words`` most frequent words are clustered individually. Rarer words have too little context
    for that, so they are clustered in suffix buckets, which also assigns a class to out-of-vocabulary words.
    An empty corpus produces an empty model.
    """
    if classes < 2 or not 0 <= clustered_words <= _CARRIED_WORDS:
        raise ValueError(
            f"need at least 2 classes and at most {_CARRIED_WORDS} clustered words"
        )

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, size=_CHUNK_BYTES):
            yield pa.record_batch(
                _encode_word_keys(split_words(batch["text"])).value_counts().flatten(),
                ["word", "count"],
            )

    texts = prepare_texts(docs).select("text")
    partial_counts = texts.mapInArrow(count_words, "word binary, count long")
    vocabulary = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    count_histogram = dict(
        vocabulary.groupBy(length(F.bin("count")) - 1).count().collect()
    )
    top_words = _collect_top_words(vocabulary, count_histogram)
    clustered_keys = pa.concat_arrays([top_words["word"][:clustered_words]])
    num_units = 1 + len(clustered_keys) + _NUM_SUFFIX_BUCKETS

    def count_unit_contexts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, size=_CHUNK_BYTES):
            words = split_words(batch["text"])
            yield count_contexts(
                _build_unit_sequence(
                    words,
                    find_first_indices(_encode_word_keys(words), clustered_keys),
                    len(clustered_keys),
                ),
                num_units,
            )

    with scratch_scope():
        contexts = merge_contexts(
            texts.mapInArrow(count_unit_contexts, CONTEXT_SCHEMA), num_units
        )
        unit_classes, bigrams = run_exchange_clustering(
            contexts, num_units, classes, steps
        )
    distinct_words = sum(count_histogram.values())
    return ClassModel(
        vocabulary,
        top_words,
        len(clustered_keys),
        unit_classes,
        bigrams,
        distinct_words,
        count_histogram.get(0, 0),
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute each document's log10 probability (``score``) and ``perplexity`` under ``model``.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``, an
    add-one unigram baseline. Transitions are smoothed with a pseudocount of 0.5. Out-of-vocabulary (OOV) words
    share the probability mass of the training singletons, so every score is finite.

    A null or empty text is scored as just the end token. Identical texts get equal scores, up to rounding. Rows with
    a null id are dropped and the rest are deduplicated by id. Other columns are ignored; empty input returns no rows.
    """
    top_words = model.frequent
    num_clustered = model.clustered
    classes = model.classes
    bigrams = model.bigrams
    train_tokens = int(bigrams.sum())
    train_texts = int(bigrams[0].sum())
    base_total = train_tokens + model.distinct_words + (train_texts > 0) + 1
    is_oov_class = np.isin(np.arange(len(bigrams)), classes[1 + num_clustered :])
    oov_count = max(model.singletons, 1) / int(is_oov_class.sum())
    class_totals = np.append(1, (bigrams.sum(0) + oov_count * is_oov_class)[1:])
    smoothed = (bigrams + _TRANSITION_PSEUDOCOUNT) * (class_totals > 0)
    # Transition probability divided by the target class's total count. No word maps to an empty class.
    transition_weights = (
        smoothed
        / smoothed.sum(1, keepdims=True)
        / np.where(class_totals > 0, class_totals, 1)
    )

    def compute_partial_scores(batches: Batches) -> Iterator[pa.RecordBatch]:
        top_counts = top_words["count"].to_numpy()
        for batch in split_batches_by_bytes(batches, size=_CHUNK_BYTES):
            words = split_words(batch["text"])
            word_keys = _encode_word_keys(words)
            rank = find_first_indices(word_keys, top_words["word"])
            class_ids = classes[_build_unit_sequence(words, rank, num_clustered)]
            transition_scores = np.bincount(
                lengths_to_segment_ids(words.counts + 1),
                np.log10(transition_weights[class_ids[:-1], class_ids[1:]]),
            )
            text_idx = lengths_to_segment_ids(words.counts)[rank >= 0]
            word_counts = top_counts[rank[rank >= 0]]
            num_frequent = np.bincount(text_idx, minlength=len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.counts + 1,
                    "known": num_frequent + (train_texts > 0),
                    "base": np.bincount(text_idx, np.log10(word_counts + 1), len(batch))
                    + math.log10(train_texts + 1),
                    "score": transition_scores
                    + np.bincount(text_idx, np.log10(word_counts), len(batch)),
                    "n_rare": words.counts - num_frequent,
                    "rare": _count_words_per_text(
                        word_keys.filter(rank < 0), words.counts - num_frequent
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, known long, base double, score double, n_rare long, "
    schema += "rare array<struct<word: binary, times: long>>"
    partial_scores = store(
        prepare_texts(docs).mapInArrow(compute_partial_scores, schema), "partial-scores"
    )
    term_freq = col("times")
    rare_scores = (
        partial_scores.select("doc_id", inline("rare"))
        .join(model.vocabulary, "word")
        .groupBy("doc_id")
        .agg(
            F.sum(term_freq).alias("rare_known"),
            F.sum(term_freq * log10(col("count") + 1)).alias("rare_base"),
            F.sum(term_freq * log10("count")).alias("rare_score"),
        )
    )
    joined = (
        partial_scores.drop("rare")
        .join(rare_scores, "doc_id", "left")
        .fillna(0, rare_scores.columns[1:])
    )
    score = (
        col("score")
        + col("rare_score")
        + (col("n_rare") - col("rare_known")) * math.log10(oov_count)
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (col("known") + col("rare_known")).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("base") + col("rare_base") - col("n_tokens") * math.log10(base_total)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _collect_top_words(
    vocabulary: DataFrame, count_histogram: dict[int, int]
) -> pa.RecordBatch:
    """Collect the top words to ship to tasks. Bucket ``n`` starts at count ``2**n``; only needed buckets are sorted."""
    buckets = sorted(count_histogram, reverse=True)
    cumulative_sizes = accumulate(count_histogram[bucket] for bucket in buckets)
    min_bucket = next(
        (
            bucket
            for bucket, num_words in zip(buckets, cumulative_sizes)
            if num_words >= _CARRIED_WORDS
        ),
        0,
    )
    top_words = (
        vocabulary.filter(col("count") >= 2**min_bucket)
        .orderBy(desc("count"), "word")
        .limit(_CARRIED_WORDS)
    )
    return pa.record_batch(
        [column.combine_chunks() for column in top_words.toArrow()], ["word", "count"]
    )


def _encode_word_keys(words: Words) -> pa.Array:
    """Return each word's bytes as its key. Long words use a digest prefixed with a space, which no word contains."""
    word_bytes = words.strings()
    is_long = words.ends - words.starts > _MAX_WORD_BYTES
    digests = [
        b" " + xxhash.xxh3_128_digest(word)
        for word in word_bytes.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(word_bytes, is_long, pa.array(digests))
        if digests
        else word_bytes
    )


def _build_unit_sequence(
    words: Words, rank: np.ndarray, num_clustered: int
) -> np.ndarray:
    """Concatenate the unit ids of all texts, with the boundary unit before, between and after them."""
    suffix_len = np.minimum(words.ends - words.starts, _SUFFIX_BYTES)
    suffix_bucket = (
        mix64(words.leading_bytes(words.ends - suffix_len, suffix_len))
        % _NUM_SUFFIX_BUCKETS
    ).astype(np.int64)
    return np.insert(
        1
        + np.where(
            (rank >= 0) & (rank < num_clustered), rank, num_clustered + suffix_bucket
        ),
        words.bounds,
        0,
    )


def _count_words_per_text(word_keys: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Return the distinct words and their counts for consecutive texts of ``lengths`` words each."""
    encoded = word_keys.dictionary_encode()
    pairs, counts = np.unique(
        lengths_to_segment_ids(lengths) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(pairs % 2**32), counts], ["word", "times"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(lengths))), entries
    )
