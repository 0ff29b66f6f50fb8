"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018), stored as a flat array.

Nodes are unit vectors in random order, so the first 1/degree of a layer's nodes can form the next layer, and node 0
is the entry point. A node has ``2 * degree`` neighbour slots in the bottom layer and ``degree`` in upper layers; -1
marks an empty slot. Searches and insertions are batched so that NumPy can vectorise them.
"""

from __future__ import annotations

import numpy as np

_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4

# Beam width tuning: the candidate widths, the k of recall@k, and the maximum number of held-out queries.
_BEAM_WIDTHS = (64, 96, 128, 192, 256, 384, 512, 768, 1024, 2048)
_TUNING_NEIGHBOURS = 10
_TUNING_QUERIES = 128


def build_graph(
    points: np.ndarray, degree: int, beam: int, recall: float
) -> tuple[np.ndarray, int]:
    """Insert ``points`` in order and return the flat adjacency array (bottom layer first) and the search beam width.

    The width is the smallest that reaches ``recall`` against brute force, measured by using the last points as
    held-out queries before inserting them.
    """
    neighbours = np.full(
        sum(rows * slots for rows, slots in _get_layer_shapes(len(points), degree)),
        -1,
        np.int32,
    )
    layers = _layers(neighbours, len(points), degree)
    num_indexed = len(points) - min(
        _TUNING_QUERIES, max(len(points) - _BEAM_WIDTHS[0], 0) // 4
    )
    _insert_nodes(points, layers, range(1, num_indexed), degree, beam)
    search_beam = (
        _tune_beam_width(points, neighbours, degree, num_indexed, recall)
        if num_indexed < len(points)
        else _BEAM_WIDTHS[0]
    )
    _insert_nodes(points, layers, range(num_indexed, len(points)), degree, beam)
    return neighbours, search_beam


def search_graph(
    points: np.ndarray,
    neighbours: np.ndarray,
    degree: int,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the ``beam`` approximate nearest nodes for each query, unordered and padded with -1."""
    bottom_layer, *upper_layers = _layers(neighbours, len(points), degree)
    results = []
    for start in range(0, len(queries), _BATCH_SIZE):
        batch = queries[start : start + _BATCH_SIZE]
        entry_points = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(upper_layers):
            entry_points = _search_layer(
                points, layer, batch, entry_points, _EXPANDED_PER_STEP
            )
        results.append(_search_layer(points, bottom_layer, batch, entry_points, beam))
    return np.concatenate(results)


def _insert_nodes(
    points: np.ndarray, layers: list[np.ndarray], nodes: range, degree: int, beam: int
) -> None:
    """Insert ``nodes`` in batches no larger than the current graph, which must contain all earlier nodes."""
    while nodes:
        batch = np.array(nodes[: min(nodes.start, _BATCH_SIZE)])
        candidates = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(layers):
            layer_nodes = batch[batch < len(layer)]
            candidates = _search_layer(
                points,
                layer,
                points[batch],
                candidates,
                beam if len(layer_nodes) else 1,
            )
            if len(layer_nodes):
                _connect_nodes(
                    points, layer, layer_nodes, candidates[: len(layer_nodes)], degree
                )
        nodes = nodes[len(batch) :]


def _tune_beam_width(
    points: np.ndarray,
    neighbours: np.ndarray,
    degree: int,
    num_indexed: int,
    recall: float,
) -> int:
    queries = points[num_indexed:]
    scores = queries @ points[:num_indexed].T
    kth_score = np.partition(scores, -_TUNING_NEIGHBOURS, axis=1)[
        :, -_TUNING_NEIGHBOURS, None
    ]
    for beam in _BEAM_WIDTHS[:-1]:
        candidates = search_graph(points, neighbours, degree, queries, beam)
        hits = (
            (np.take_along_axis(scores, candidates, axis=1) >= kth_score)
            & (candidates >= 0)
        ).sum(1)
        if np.minimum(hits, _TUNING_NEIGHBOURS).mean() >= recall * _TUNING_NEIGHBOURS:
            return beam
    return _BEAM_WIDTHS[-1]


def _get_layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * degree)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes


def _layers(neighbours: np.ndarray, num_nodes: int, degree: int) -> list[np.ndarray]:
    """Split the flat adjacency array into one matrix view per layer."""
    shapes = _get_layer_shapes(num_nodes, degree)
    parts = np.split(
        neighbours, np.cumsum([rows * slots for rows, slots in shapes])[:-1]
    )
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def _search_layer(
    points: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    frontier: np.ndarray,
    beam: int,
):
    """Run a beam search from ``frontier``, keeping the best nodes visited until all of them have been expanded."""
    visited = np.zeros((len(queries), len(layer) + 1), np.uint16)
    visited[:, -1] = 1
    nodes = np.full((len(queries), beam), -1, np.int32)
    scores = np.full((len(queries), beam), -np.inf, np.float32)
    unexpanded = scores.copy()
    active = np.arange(len(queries))
    num_expand = min(beam, _EXPANDED_PER_STEP)
    while len(active):
        row, column = np.nonzero(visited[active[:, None], frontier] == 0)
        query_ids = active[row]
        node_ids = frontier[row, column]
        # Deduplicate the frontier: if a node appears twice, only the last marker written is retained.
        visited[query_ids, node_ids] = column + 1
        unique = visited[query_ids, node_ids] == column + 1
        new_scores = np.full(frontier.shape, -np.inf, np.float32)
        new_scores[row[unique], column[unique]] = np.einsum(
            "ij,ij->i",
            points.take(node_ids[unique], 0),
            queries.take(query_ids[unique], 0),
        )

        top_k = np.argpartition(
            -np.hstack([scores[active], new_scores]), beam - 1, axis=1
        )[:, :beam]
        for current, added in (
            (nodes, frontier),
            (scores, new_scores),
            (unexpanded, new_scores),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], added]), top_k, axis=1
            )

        to_expand = (
            active[:, None],
            np.argpartition(-unexpanded[active], num_expand - 1, axis=1)[
                :, :num_expand
            ],
        )
        can_expand = np.isfinite(unexpanded[to_expand])
        unexpanded[to_expand] = -np.inf
        frontier = np.where(
            can_expand[:, :, None], layer[nodes[to_expand]], -1
        ).reshape(len(active), -1)
        active = active[can_expand.any(1)]
        frontier = frontier[can_expand.any(1)]
    return np.where(np.isfinite(scores), nodes, -1)


def _connect_nodes(
    points: np.ndarray,
    layer: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
) -> None:
    """Add bidirectional edges from the new ``nodes`` to their best neighbours among ``candidates`` and each other."""
    pairwise_scores = points[nodes] @ points[nodes].T
    np.fill_diagonal(pairwise_scores, -np.inf)
    batch_neighbours = nodes[
        np.argsort(-pairwise_scores, axis=1)[:, : min(degree, len(nodes) - 1)]
    ]
    selected = _select_neighbours(
        points, nodes, np.hstack([candidates, batch_neighbours]), degree
    )
    layer[nodes, : selected.shape[1]] = selected

    source = np.repeat(nodes, selected.shape[1])
    target = selected.ravel()
    is_missing = (target >= 0) & (layer[target] != source[:, None]).all(1)
    source = source[is_missing]
    target = target[is_missing]
    order = np.lexsort((-np.einsum("ij,ij->i", points[source], points[target]), target))
    targets, first_index, row = np.unique(
        target[order], return_index=True, return_inverse=True
    )
    column = np.arange(len(order)) - first_index[row]
    incoming = np.full((len(targets), degree), -1, np.int32)
    incoming[row[column < degree], column[column < degree]] = source[order][
        column < degree
    ]

    merged = -np.sort(-np.hstack([layer[targets], incoming]), axis=1)
    slots = layer.shape[1]
    overflows = merged[:, slots] >= 0
    merged[overflows, :slots] = _select_neighbours(
        points, targets[overflows], merged[overflows], slots
    )
    layer[targets] = merged[:, :slots]


def _select_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, limit: int
) -> np.ndarray:
    """Select diverse neighbours, preferring candidates closer to the node than to any neighbour already selected."""
    scores = np.where(
        candidates >= 0,
        (points[candidates] @ points[nodes][:, :, None])[:, :, 0],
        -np.inf,
    )
    order = np.argsort(-scores, axis=1)
    candidates = np.take_along_axis(candidates, order, axis=1)
    scores = np.take_along_axis(scores, order, axis=1)
    vectors = points[candidates]
    pairwise_scores = vectors @ vectors.transpose(0, 2, 1)
    pruned = candidates < 0
    for rank in range(candidates.shape[1]):
        remaining = slice(rank + 1, None)
        pruned[:, remaining] |= ~pruned[:, rank, None] & (
            pairwise_scores[:, rank, remaining] > scores[:, remaining]
        )
    return np.take_along_axis(
        candidates, np.argsort(pruned, axis=1, kind="stable")[:, :limit], axis=1
    )
