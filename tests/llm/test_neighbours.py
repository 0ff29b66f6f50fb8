"""Test approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import make_df, values
from tideline.llm.hnsw import build_graph, search_graph
from tideline.llm.neighbours import (
    build_index,
    compute_recall,
    scan_index,
    search_index,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def _generate_unit_vectors(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(count, 32))
    if kind == "clustered":
        points = 0.02 * points + points[np.minimum(rng.integers(30, size=count), 20)]
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


@pytest.mark.parametrize("kind", ["scattered", "clustered"])
def test_graph_search_has_high_recall_with_narrow_beam(kind):
    queries, points = np.split(_generate_unit_vectors(kind, 3_300), [300])
    neighbours, _ = build_graph(points, degree=12, beam=64, recall=0.9)
    assert neighbours.shape == (3_000 * 24 + 250 * 12 + 20 * 12,)
    actual = search_graph(points, neighbours, 12, queries, beam=64)
    expected = np.argsort(-queries @ points.T)[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids)
                for expected_ids, actual_ids in zip(expected, actual)
            ]
        )
        > 0.95
    )


def test_sparse_graph_widens_beam_to_reach_target_recall_on_held_out_queries():
    queries, points = np.split(_generate_unit_vectors("scattered", 3_300), [300])
    neighbours, beam = build_graph(points, degree=4, beam=16, recall=0.95)
    assert 64 < beam < 1_024
    actual = search_graph(points, neighbours, 4, queries, beam)
    expected = np.argsort(-queries @ points.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids)
                for expected_ids, actual_ids in zip(expected, actual)
            ]
        )
        > 0.93
    )


@pytest.mark.parametrize("count", [1, 2, 3, 17, 40])
def test_all_nodes_are_reachable_in_small_graph(count):
    points = _generate_unit_vectors("scattered", count)
    [node_ids] = search_graph(
        points,
        build_graph(points, degree=4, beam=8, recall=0.9)[0],
        4,
        points[:1],
        beam=50,
    )
    assert sorted(node_ids[node_ids >= 0]) == list(range(count))


def test_sharded_index_returns_true_neighbours_with_exact_scores(spark, tmp_path):
    points = (
        _generate_unit_vectors("scattered", 3_000).astype(np.float64)
        * np.arange(1, 3_001)[:, None]
    )
    vectors = make_df(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    build_index(vectors, shard_rows=800).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    queries = vectors.filter("vec_id % 10 = 0")
    assert index.count() == 4

    norms = np.linalg.norm(points, axis=1)
    similarities = points @ points.T / np.outer(norms, norms) - 2 * np.eye(len(points))
    nearest_ids = np.argsort(-similarities[::10])[:, :5]
    exact_df = scan_index(index, queries, 5)
    approx_df = search_index(index, queries, 5)
    assert values(exact_df, "query_id", "rank", "vec_id") == [
        (10 * q, r + 1, n) for (q, r), n in np.ndenumerate(nearest_ids)
    ]
    assert all(
        math.isclose(score, similarities[query_id, vec_id], abs_tol=1e-14)
        for query_id, _, vec_id, score in values(approx_df)
    )
    assert compute_recall(approx_df, exact_df) > 0.98


def test_duplicate_vectors_break_ties_by_smallest_id_across_shards(spark):
    vectors = make_df(
        spark,
        VECTORS_SCHEMA,
        [(n, [1.0, 2.0] if n % 3 else [math.cos(n), -3.0]) for n in range(900)],
    )
    result_df = search_index(
        build_index(vectors, shard_rows=300), vectors.filter("vec_id IN (2, 800)"), 3
    )
    assert values(result_df, "query_id", "vec_id") == [
        (2, 1),
        (2, 4),
        (2, 5),
        (800, 1),
        (800, 2),
        (800, 4),
    ]


def test_search_skips_invalid_vectors_and_only_matches_same_dimension(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [3e200, 4e200]),
        (2, [4e-200, 3e-200]),
        (3, [-3.0, -4.0]),
        (4, [1.0]),
        (5, [1.0, 1.0, 1.0]),
    ]
    rows = [
        *enumerate(invalid_embeddings, start=10),
        *valid_rows,
        valid_rows[0],
        (2, None),
        (None, [1.0, 1.0]),
    ]
    vectors = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    actual = values(search_index(build_index(vectors, shard_rows=4), vectors, 5))
    assert [row[:3] for row in actual] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [0.96, -1, 0.96, -0.96, -0.96, -1]
    )
