"""Deobfuscate texts and score them for toxicity.

The classifier is a noisy-OR model: each feature (a deobfuscated word or word prefix) has an independent probability
of making a text toxic. An insult therefore counts as much in a long text as in a short one, and benign words do not
dilute the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from tideline.llm.arrays import (
    Batches,
    lengths_to_offsets,
    distinct,
    find_first_indices,
    lengths_to_segment_ids,
    split_batches_by_bytes,
)
from tideline.llm.character_lm import (
    CharacterModel,
    is_not_letter,
    train_character_model,
)
from tideline.llm.deobfuscation import deobfuscate_texts
from tideline.llm.frames import store, prepare_texts
from tideline.llm.words import split_words
from tideline.sources.scratch import scratch_scope

_STEM_BYTES = (4, 5, 6, 7, 8)
_EM_ITERATIONS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier.

    ``cues`` holds the feature hashes and ``chances`` the probability that each makes a text toxic.
    ``background`` is the leak probability: the score of a text with no matching features.
    """

    characters: CharacterModel
    cues: np.ndarray
    chances: np.ndarray
    background: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_features: int = 8192,
) -> ToxicityModel:
    """Train a character model on all ``docs``, and a classifier on those that ``labels`` marks ``toxic`` 1 or 0.

    The classifier is fitted on at most ``max_examples`` labelled documents, sampled by id hash and deduplicated by
    text and label. At most ``max_features`` features are kept. Null and unmatched labels are ignored; a document
    with several labels is toxic if any is positive. Without toxic examples, every score stays below 0.5.
    """
    texts = prepare_texts(docs).withColumn("text", make_valid_utf8("text"))
    char_model = train_character_model(texts)
    with scratch_scope():
        examples = _build_training_examples(texts, char_model, labels, max_examples)
        num_examples, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
        features, doc_freqs = _select_features(
            examples, num_examples, num_toxic, max_features
        )
        feature_probs, leak_prob = fit_noisy_or(
            _build_feature_lists(examples.filter("toxic"), features),
            doc_freqs,
            num_examples,
        )
    return ToxicityModel(char_model, features, feature_probs, leak_prob)


def deobfuscate_text(text: Column | str, char_model: CharacterModel) -> Column:
    """Lowercase and deobfuscate a text column. Nulls become empty strings."""

    @arrow_udf("string")
    def restore_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            deobfuscate_texts(batch["text"], char_model)
            for batch in split_batches_by_bytes([pa.record_batch({"text": texts})])
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return restore_texts(make_valid_utf8(text))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. Rows are scored independently, and null is treated as empty."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = []
        for batch in split_batches_by_bytes([pa.record_batch({"text": texts})]):
            text_idx, feature_idx = _match_features(
                deobfuscate_texts(batch["text"], model.characters), model.cues
            )
            non_toxic_probs = np.exp(
                np.bincount(text_idx, np.log1p(-model.chances[feature_idx]), len(batch))
            )
            scores.append(1 - (1 - model.background) * non_toxic_probs)
        return pa.chunked_array(scores, pa.float64()).combine_chunks()

    return score_texts(make_valid_utf8(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and ``predicted`` (1 if ``score`` >= 0.5, else 0).

    Identical texts get identical scores, and null or empty texts get the leak probability. Rows with a null id are
    dropped and the rest are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    scored = prepare_texts(docs).select(
        "doc_id", toxicity("text", model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_noisy_or(
    toxic_features: pa.ListArray, doc_freqs: np.ndarray, num_examples: int
) -> tuple[np.ndarray, float]:
    """Fit the per-feature probabilities and the leak probability by expectation maximisation.

    Only toxic examples need feature lists; non-toxic ones contribute through ``doc_freqs``, each feature's document
    frequency over all examples. Smoothing adds one non-toxic example per feature, so redundant features decay to 0.
    """
    text_idx = lengths_to_segment_ids(toxic_features.value_lengths().to_numpy())
    feature_idx = toxic_features.flatten().to_numpy()
    feature_probs = np.bincount(feature_idx, minlength=len(doc_freqs)) / (doc_freqs + 1)
    leak_prob = (len(toxic_features) + 0.5) / (num_examples + 2)
    for _ in range(_EM_ITERATIONS):
        toxic_probs = 1 - (1 - leak_prob) * np.exp(
            np.bincount(
                text_idx, np.log1p(-feature_probs[feature_idx]), len(toxic_features)
            )
        )
        feature_probs = (
            feature_probs
            * np.bincount(feature_idx, 1 / toxic_probs[text_idx], len(doc_freqs))
            / (doc_freqs + 1)
        )
        leak_prob = float((leak_prob / toxic_probs).sum() + 0.5) / (num_examples + 2)
    return feature_probs, leak_prob


def _build_training_examples(
    texts: DataFrame, char_model: CharacterModel, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample, deobfuscate and deduplicate up to ``limit`` labelled documents. The limit bounds both broadcasts."""
    valid_labels = labels.select(
        col("doc_id").cast("long"), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id"), "doc_id")
    )
    labelled = texts.join(
        broadcast(doc_labels.orderBy(xxhash64("doc_id")).limit(limit)), "doc_id"
    )
    deobfuscated = store(
        labelled.withColumn("text", deobfuscate_text("text", char_model)), "examples"
    )
    deduplicated_ids = (
        deobfuscated.groupBy(xxhash64("text"), "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return deobfuscated.join(
        broadcast(store(deduplicated_ids, "distinct-examples")), "doc_id"
    )


def _select_features(
    examples: DataFrame, num_examples: int, num_toxic: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select features that occur mostly in toxic examples and pass the Bayesian information criterion.

    Returns the feature hashes and their document frequencies.
    """

    def count_doc_freqs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            text_idx, hashes = _extract_features(batch["text"])
            encoded = pa.array(hashes).dictionary_encode()
            text_idx, feature_idx = np.divmod(
                distinct(text_idx << 32 | encoded.indices.to_numpy()), 1 << 32
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
            toxic_freqs = np.bincount(
                feature_idx[is_toxic], minlength=len(encoded.dictionary)
            )
            yield pa.record_batch(
                {
                    "cue": encoded.dictionary,
                    "holders": np.bincount(feature_idx),
                    "hits": toxic_freqs,
                }
            )

    base_rate = (num_toxic + 0.5) / (num_examples + 1)
    doc_freq = col("holders")
    toxic_freq = col("hits")
    non_toxic_freq = doc_freq - toxic_freq
    log_likelihood_ratio = toxic_freq * log(
        toxic_freq / doc_freq / base_rate
    ) + non_toxic_freq * log(
        greatest(non_toxic_freq, lit(1)) / doc_freq / (1 - base_rate)
    )
    selected = (
        examples.mapInArrow(count_doc_freqs, "cue long, holders long, hits long")
        .groupBy("cue")
        .agg(F.sum(doc_freq).alias("holders"), F.sum(toxic_freq).alias("hits"))
        .filter(toxic_freq / doc_freq > (1 + base_rate) / 2)
        .filter(log_likelihood_ratio > math.log(num_examples + 1) / 2)
        .orderBy(log_likelihood_ratio.desc(), "cue")
        .limit(limit)
        .toArrow()
    )
    return selected["cue"].to_numpy(), selected["holders"].to_numpy()


def _build_feature_lists(examples: DataFrame, features: np.ndarray) -> pa.ListArray:
    """Return the features present in each example, as a list of indices into ``features``."""

    def list_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            text_idx, feature_idx = _match_features(batch["text"], features)
            feature_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(text_idx, minlength=len(batch))),
                feature_idx.astype(np.int32),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "cues": feature_lists})

    feature_table = examples.mapInArrow(
        list_features, "doc_id long, cues array<int>"
    ).toArrow()
    return feature_table.sort_by("doc_id")["cues"].combine_chunks()


def _extract_features(deobfuscated: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and prefix feature, including duplicates."""
    words = split_words(deobfuscated, is_not_letter)
    text_idx = lengths_to_segment_ids(words.counts)
    lengths = words.ends - words.starts
    index_arrays = [text_idx]
    hash_arrays = [words.hashes()]
    for prefix_length in _STEM_BYTES:
        word_idx = np.flatnonzero(lengths >= prefix_length)
        index_arrays.append(text_idx[word_idx])
        hash_arrays.append(words.leading_bytes(words.starts[word_idx], prefix_length))
    return np.concatenate(index_arrays), np.concatenate(hash_arrays).view(np.int64)


def _match_features(
    deobfuscated: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs for the ``features`` found in each text."""
    text_idx, hashes = _extract_features(deobfuscated)
    feature_idx = find_first_indices(hashes, features)
    return np.divmod(
        distinct(text_idx[feature_idx >= 0] << 32 | feature_idx[feature_idx >= 0]),
        1 << 32,
    )
