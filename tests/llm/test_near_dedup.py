"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SMALL_BATCH_CONF,
    corpus,
    make_dirty_corpus,
    replace_words,
    generate_words,
    get_shingles,
    words_of,
)
from tests.support import settings, values
from tideline.llm import near_dedup
from tideline.llm.chosen_path import ChosenPath
from tideline.llm.near_dedup import near_duplicates


def _expected(texts: dict, threshold: str) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(words_of(text)) for doc_id, text in sorted(texts.items())
    }
    roots = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and len(shingles[left] & shingles[right]) >= Fraction(
            threshold
        ) * len(shingles[left] | shingles[right]):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def _generate_near_duplicates(rng: Random, count: int) -> dict[int, str]:
    """Generate a text and ``count`` variants, only some of which are near-duplicates of it or of each other."""
    original = generate_words(rng, 120)
    variants = [
        replace_words(
            rng, original, rng.sample(range(120), rng.choice([1, 1, 1, 2, 4]))
        )
        for _ in range(count)
    ]
    return {
        doc_id: " ".join(words) for doc_id, words in enumerate([*variants, original])
    }


def test_clusters_match_brute_force(spark):
    rng = Random(1)
    base_doc = generate_words(rng, 24)
    long_doc = generate_words(rng, 30_000)
    window_words = generate_words(rng, 160)
    cases = [
        *(
            base_doc,
            base_doc[:21],
            base_doc[4:],
        ),  # 17 and 16 of 20 shingles: at the threshold and just below it
        *(
            long_doc,
            replace_words(rng, long_doc, range(0, 30_000, 100)),
            long_doc[:15_000] + generate_words(rng, 15_000),
        ),
        *(
            window_words[start : start + 100]
            for start in rng.sample(range(0, 60, 5), 12)
        ),
        *(["a", "b"], ["A", "b"], ["b", "a"], ["a"] * 5, ["a"] * 9, ["a"] * 4),
        *[["hot", "copy"] * 10] * 300,
    ]
    texts = dict(
        enumerate([*map(" ".join, cases), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], start=-3)
    )
    with settings(spark, SMALL_BATCH_CONF):
        actual = values(
            near_duplicates(make_dirty_corpus(spark, texts), ChosenPath(0.85))
        )
    assert actual == _expected(texts, "0.85")
    assert [row[2] for row in actual[:7]] == [-3, -3, -1, 0, 0, 2, 3]


@pytest.mark.parametrize("max_steps", [1, 3])
def test_cluster_larger_than_leaf_size_stays_connected(spark, monkeypatch, max_steps):
    monkeypatch.setattr(near_dedup, "_MAX_STEPS", max_steps)
    texts = _generate_near_duplicates(Random(2), 150)
    assert values(
        near_duplicates(corpus(spark, texts), ChosenPath(0.85, leaf_size=32))
    ) == _expected(texts, "0.85")


def test_star_clusters_stay_connected_in_deep_trees(spark):
    rng, clusters = Random(4), []
    for _ in range(4):
        # Each variant has Jaccard similarity 171/201 to its original, which has the highest id and so is never a pivot.
        original = generate_words(rng, 190)
        clusters.append(
            [
                *(
                    replace_words(rng, original, rng.sample(range(5, 185, 5), 3))
                    for _ in range(150)
                ),
                original,
            ]
        )
    texts = dict(
        enumerate(" ".join(words) for cluster in clusters for words in cluster)
    )
    assert values(
        near_duplicates(corpus(spark, texts), ChosenPath(0.85, leaf_size=16))
    ) == _expected(texts, "0.85")


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.999])
def test_pairs_at_threshold_meet_target_recall(recall):
    rng = Random(3)
    chosen_path = ChosenPath(0.8, recall=recall)
    num_pairs = 1_000
    originals = [generate_words(rng, 54) for _ in range(num_pairs)]
    texts = [" ".join(words[:length]) for words in originals for length in (54, 44)]
    sketches = pa.concat_batches(
        chosen_path.sketch(
            [pa.record_batch({"doc_id": range(2 * num_pairs), "text": texts})]
        )
    )
    roots = pa.array([range(chosen_path.trees())] * 2 * num_pairs, pa.list_(pa.int64()))
    [paths] = chosen_path.branch([sketches.append_column("nodes", roots)])
    child_nodes = pa.array([[node] for node in paths["node"].to_pylist()])
    child_batch = sketches.take(paths["doc_id"]).append_column("nodes", child_nodes)
    [paths] = chosen_path.branch([child_batch])
    _, first_indices, node_sizes = np.unique(
        paths["node"], return_index=True, return_counts=True
    )
    assert node_sizes.max() == 2
    assert (
        len(set(paths["doc_id"].to_numpy()[first_indices[node_sizes == 2]] // 2))
        >= (recall - 0.02) * num_pairs
    )


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0.2}, {"recall": 1}, {"leaf_size": 1}, {"shingle_words": 0}]
)
def test_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        ChosenPath(**wrong)
