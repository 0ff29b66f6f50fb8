"""Test deobfuscation against exhaustive search and toxicity scoring on held-out texts. The toxic text is synthetic."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, corpus, make_dirty_corpus
from tests.support import make_df, values
from tideline.llm.deobfuscation import find_best_arcs, deobfuscate_texts
from tideline.llm.toxicity import score_toxicity, train_toxicity_model
from tideline.sources.scratch import scratch_scope

NON_TOXIC_WORDS = "you are a the good little garden letter seen idiom stupor closer river morning and with book".split()
TOXIC_WORDS = ["idiot", "stupid", "loser", "worthless"]
AMBIGUOUS_CHARS = "il1!* .o0\n\N{EURO SIGN}\N{LATIN SMALL LETTER SHARP S}"
LABELS_SCHEMA = "doc_id long, toxic int"


def _generate_text(rng: Random, toxic_words: list[str], length: int = 30) -> str:
    words = rng.choices(NON_TOXIC_WORDS, k=length) + toxic_words
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = {
        doc_id: _generate_text(rng, [rng.choice(TOXIC_WORDS)] * (doc_id % 4 == 0))
        for doc_id in range(600)
    }
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(500)]
    edge_case_labels = [
        *labels[:50],
        (0, 0),
        (1, None),
        (None, 1),
        (10**9, 1),
        (1_000, 0),
        (1_001, 0),
    ]
    with scratch_scope():
        docs_df = make_dirty_corpus(
            spark, texts | dict(enumerate(EDGE_CASE_TEXTS, start=1_000))
        )
        return train_toxicity_model(
            docs_df, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
        )


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("You 1D10T!!!", "you idiot!!!"),
        ("1i77le 10$3r", "little loser"),
        ("st*pid id!ot.", "stupid idiot."),
        ("you are a l o s e r, and", "you are a loser, and"),
        ("w.o.r.t.h.l.e.s.s i-d-i-o-t", "worthless idiot"),
        ("stuuuuupid worthlessssss gooooood", "stupid worthless good"),
        ("5 t u u u p 1 d", "stupid"),
        ("id\N{ZERO WIDTH SPACE}iot", "idiot"),
        (
            "good  letter,\nseen 1337 10.0.0.1 :-)",
            "good letter, seen 1337 10.0.0.1 :-)",
        ),
        (None, ""),
    ],
)
def test_reverses_obfuscation_and_preserves_plain_text(model, disguised, plain):
    assert deobfuscate_texts(
        pa.array(["a", disguised, "a"]), model.characters
    ).to_pylist() == ["a", plain, "a"]


@settings(deadline=None)
@given(texts=st.lists(st.text(AMBIGUOUS_CHARS, max_size=90) | st.text(), max_size=5))
def test_deobfuscation_is_independent_of_batching(model, texts):
    unbatched = [
        deobfuscate_texts(pa.array([text]), model.characters)[0].as_py()
        for text in texts
    ]
    assert (
        deobfuscate_texts(pa.array(texts, pa.string()), model.characters).to_pylist()
        == unbatched
    )


def test_viterbi_finds_minimum_cost_path(model):
    rng = np.random.default_rng(1)
    lengths = np.array([5, 1, 6, 3, 6])
    symbols = rng.integers(0, 27, (lengths.sum(), 4))
    costs = rng.integers(-8, 24, (lengths.sum(), 4))
    costs[:, 0] = np.abs(costs[:, 0])

    def compute_path_cost(positions: range, arcs: tuple) -> int:
        total = costs[positions, arcs].sum() + 56 * any(arcs)
        context = np.zeros(1, np.int64)
        for symbol in [
            *(
                symbols[position, arc]
                for position, arc in zip(positions, arcs)
                if arc != 1
            ),
            0,
        ]:
            context, transition_cost = model.characters.advance(
                context, np.array([symbol])
            )
            total += int(transition_cost[0])
        return total

    best_arcs = find_best_arcs(symbols, costs, lengths, model.characters)
    for positions in map(range, lengths.cumsum() - lengths, lengths.cumsum()):
        paths = product(
            *(np.flatnonzero(costs[position] >= 0) for position in positions)
        )
        assert compute_path_cost(positions, tuple(best_arcs[positions])) == min(
            compute_path_cost(positions, arcs) for arcs in paths
        )


def test_detects_single_obfuscated_toxic_word_in_unseen_text_of_any_length(
    spark, model
):
    rng = Random(2)
    variants = [
        *TOXIC_WORDS,
        "IDIOT!",
        "1d10t",
        "s t u p i d",
        "l0000ser",
        "w-o-r-t-h-l-e-s-s",
    ]
    toxic_texts = [_generate_text(rng, [word]) for word in variants] + [
        _generate_text(rng, [], 50_000) + " 5tup1d"
    ]
    clean_texts = [
        _generate_text(rng, [], length) for length in [*range(40), 50_000]
    ] + EDGE_CASE_TEXTS
    scores = collect_by_key(
        score_toxicity(
            make_dirty_corpus(spark, dict(enumerate(toxic_texts + clean_texts))), model
        )
    )
    assert [row["predicted"] for _, row in sorted(scores.items())] == [1] * len(
        toxic_texts
    ) + [0] * len(clean_texts)
    assert all(0 <= row["score"] <= 1 for row in scores.values())


def test_scores_text_with_invalid_utf8(spark, model):
    docs_df = corpus(spark, {1: ""}).withColumn(
        "text", lit(b"\xff\xc3 idiot \xe2").cast("string")
    )
    assert values(score_toxicity(docs_df, model), "predicted") == [(1,)]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, labels):
    docs_df = corpus(spark, {1: "the garden", 2: "you idiot"})
    model = train_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert values(score_toxicity(docs_df, model), "predicted") == [(0,), (0,)]
