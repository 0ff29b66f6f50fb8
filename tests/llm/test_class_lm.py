"""Test the class-based language model against reference counts and on text with known word classes."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    corpus,
    make_dirty_corpus,
    words_of,
)
from tideline.llm import class_lm
from tideline.llm.class_lm import score_documents, train_class_model
from tideline.llm.word_classes import log_likelihood, compute_move_gains

# A synthetic language in which these three word classes always appear in order.
WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(12)] for prefix in ("who", "does", "what")
]


def _generate_sentences(rng: Random, count: int) -> str:
    return " ".join(
        rng.choice(word_class) for _ in range(count) for word_class in WORD_CLASSES
    )


def _count_bigrams(sequence: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    counts = np.zeros((4, 4))
    np.add.at(counts, (assignments[sequence[:-1]], assignments[sequence[1:]]), 1)
    return counts


@pytest.mark.parametrize("unit", range(1, 7))
def test_move_gain_equals_log_likelihood_delta(unit):
    sequence = np.array([0, *np.random.default_rng(unit).integers(7, size=200), 0])
    assignments = np.array([0, 1, 1, 2, 2, 2, 3])
    left, right = sequence[:-1], sequence[1:]
    successor_counts = np.bincount(assignments[right[left == unit]], minlength=4)
    predecessor_counts = np.bincount(assignments[left[right == unit]], minlength=4)
    bigram_counts = _count_bigrams(sequence, assignments)
    gains = compute_move_gains(
        bigram_counts,
        assignments[unit],
        successor_counts,
        predecessor_counts,
        np.sum((left == unit) & (right == unit)),
    )
    candidates = [
        np.where(np.arange(7) == unit, target, assignments) for target in range(4)
    ]
    log_likelihoods = [
        log_likelihood(_count_bigrams(sequence, candidate)) for candidate in candidates
    ]
    assert gains == pytest.approx(
        np.array(log_likelihoods) - log_likelihood(bigram_counts)
    )


def test_exchange_clustering_recovers_classes_and_scores_correct_word_order_higher(
    spark,
):
    rng = Random(1)
    model = train_class_model(
        corpus(spark, {n: _generate_sentences(rng, 30) for n in range(60)}),
        classes=5,
        steps=12,
    )
    class_by_word = dict(zip(model.frequent["word"].to_pylist(), model.classes[1:]))
    learned_classes = [
        {class_by_word[word.encode()] for word in word_class}
        for word_class in WORD_CLASSES
    ]
    assert sum(map(len, learned_classes)) == len(set().union(*learned_classes))

    held_out = _generate_sentences(rng, 100)
    scores = collect_by_key(
        score_documents(
            corpus(spark, {1: held_out, 2: " ".join(reversed(held_out.split()))}), model
        )
    )
    assert scores[1]["perplexity"] == pytest.approx(12, rel=0.1)
    assert scores[1]["base_score"] == pytest.approx(scores[2]["base_score"])
    assert scores[1]["score"] > scores[1]["base_score"] > scores[2]["score"]


def test_counts_are_exact_for_in_memory_and_joined_vocabulary(spark, monkeypatch):
    rng = Random(2)
    random_texts = [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(80)))
        for _ in range(50)
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *random_texts, *EDGE_CASE_TEXTS, "w1 " * 40_000])
    )
    train_texts = {doc_id: text for doc_id, text in texts.items() if doc_id % 4}
    counts = Counter(
        token for text in train_texts.values() for token in [*words_of(text), None]
    )
    results = []
    for in_memory_words in (6, 10_000):
        monkeypatch.setattr(class_lm, "_CARRIED_WORDS", in_memory_words)
        model = train_class_model(
            make_dirty_corpus(spark, train_texts), classes=4, clustered_words=5, steps=2
        )
        results.append(
            collect_by_key(score_documents(make_dirty_corpus(spark, texts), model))
        )
    assert results[0].keys() == texts.keys()
    for doc_id, row in results[0].items():
        token_counts = [counts[token] for token in [*words_of(texts[doc_id]), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row["train_tokens"] == counts.total()
        assert row["base_score"] == pytest.approx(base_score)
        assert row == pytest.approx(results[1][doc_id])
        assert -math.inf < row["score"] < 0


def test_scores_are_smoothed_transitions_times_emissions(spark):
    model = train_class_model(corpus(spark, {1: "a a b", 2: ""}), classes=2, steps=0)
    scores = collect_by_key(
        score_documents(corpus(spark, {1: "A new", 2: None}), model)
    )
    p_start = 1.5 / 3
    p_known = 2 / 4
    p_transition = 2.5 / 4
    p_unknown = 1 / 4
    p_end = 1.5 / 4
    assert 10 ** scores[1]["score"] == pytest.approx(
        p_start * p_known * p_transition * p_unknown * p_end
    )
    assert 10 ** scores[2]["score"] == pytest.approx(1.5 / 3)


def test_model_trained_on_empty_corpus_returns_finite_score(spark):
    model = train_class_model(corpus(spark, {}), steps=1)
    [row] = collect_by_key(
        score_documents(corpus(spark, {1: "two words"}), model)
    ).values()
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, 0)
    assert -math.inf < row["score"] < 0
