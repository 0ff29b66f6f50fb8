"""Exchange clustering of words by context (Kneser and Ney, 1993), with candidate moves scored on the executors.

The clustered items are *units*, numbered from 0. Unit 0 marks a text boundary and is the only member of class 0.
Each row of the context table holds all bigram counts for one unit. In ``neighbours``, a successor is encoded as its
unit id and a predecessor as its unit id plus the number of units.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tideline.llm.arrays import (
    Batches,
    mix64,
    pack_segments,
    mark_run_starts,
    unpack_segments,
)
from tideline.llm.frames import store

CONTEXT_SCHEMA = "unit long, neighbours binary, counts binary"


def count_contexts(sequence: np.ndarray, num_units: int) -> pa.RecordBatch:
    """Count the neighbours of each unit in one sequence and return them as context rows."""
    left, right = sequence[:-1], sequence[1:]
    pair_keys = np.sort(
        np.concatenate(
            [2 * num_units * left + right, 2 * num_units * right + num_units + left]
        )
    )
    run_starts = np.flatnonzero(mark_run_starts(pair_keys))
    unit, neighbour = np.divmod(pair_keys[run_starts], 2 * num_units)
    offsets = np.append(np.flatnonzero(mark_run_starts(unit)), len(unit))
    counts = pack_segments(np.diff(run_starts, append=len(pair_keys)), offsets)
    return pa.record_batch(
        {
            "unit": unit[offsets[:-1]],
            "neighbours": pack_segments(neighbour.astype(np.int32), offsets),
            "counts": counts,
        }
    )


def merge_contexts(partial_contexts: DataFrame, num_units: int) -> DataFrame:
    """Sum the partial counts from ``count_contexts`` into a materialized table with one row per unit."""

    def sum_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for unit, rows in groupby(_iter_context_rows(batches), itemgetter(0)):
            totals = np.zeros(2 * num_units, np.int64)
            for _, neighbours, counts in rows:
                totals[neighbours] += counts
            seen = np.flatnonzero(totals > 0).astype(np.int32)
            yield pa.record_batch(
                {
                    "unit": [unit],
                    "neighbours": [seen.tobytes()],
                    "counts": [totals[seen].tobytes()],
                }
            )

    sorted_df = partial_contexts.repartition("unit").sortWithinPartitions("unit")
    return store(sorted_df.mapInArrow(sum_counts, CONTEXT_SCHEMA), "contexts")


def run_exchange_clustering(
    contexts: DataFrame, num_units: int, num_classes: int, num_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram count matrix.

    In each step, half of the units move to the class that maximizes the corpus likelihood with all other
    assignments held fixed. Simultaneous moves can cancel out, so the best assignment across all steps is returned.
    """
    assignments = np.append(0, 1 + np.arange(num_units - 1) % (num_classes - 1))
    best = assignments, (
        bigrams := _count_class_bigrams(contexts, assignments, num_classes)
    )
    for step in range(num_steps):
        can_move = (
            mix64(np.arange(num_units) + num_units * (step // 2)) % 2 == step % 2
        ) & (assignments > 0)
        assignments = _reassign_classes(contexts, assignments, bigrams, can_move)
        bigrams = _count_class_bigrams(contexts, assignments, num_classes)
        if log_likelihood(bigrams) > log_likelihood(best[1]):
            best = assignments, bigrams
    return best


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(1)).sum()


def compute_move_gains(
    bigrams: np.ndarray,
    current_class: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: int,
) -> np.ndarray:
    """Return the change in ``log_likelihood`` from moving a unit to each class.

    ``successors`` and ``predecessors`` are the unit's neighbour counts by class. Both include ``self_loops``,
    the number of times the unit follows itself.
    """
    is_current = np.arange(len(bigrams)) == current_class
    unit_frequency = successors.sum()
    class_frequencies = bigrams.sum(1) - unit_frequency * is_current
    successors = successors - self_loops * is_current
    predecessors = predecessors - self_loops * is_current
    without_unit = bigrams.copy()
    without_unit[current_class] -= successors + self_loops * is_current
    without_unit[:, current_class] -= predecessors
    baseline = _x_log_x(without_unit)
    diagonal = without_unit.diagonal()
    gains = (_x_log_x(without_unit + successors) - baseline).sum(1) + (
        _x_log_x(without_unit + predecessors[:, None]) - baseline
    ).sum(0)
    gains += (
        _x_log_x(diagonal + successors + predecessors + self_loops)
        + baseline.diagonal()
    )
    gains -= _x_log_x(diagonal + successors) + _x_log_x(diagonal + predecessors)
    gains -= 2 * (
        _x_log_x(class_frequencies + unit_frequency) - _x_log_x(class_frequencies)
    )
    return gains - gains[current_class]


def _count_class_bigrams(
    contexts: DataFrame, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    neighbour_classes = np.concatenate([assignments, num_classes + assignments])

    def count_by_class(batches: Batches) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros((num_classes, num_classes))
        for unit, neighbours, counts in _iter_context_rows(batches):
            partial_counts[assignments[unit]] += np.bincount(
                neighbour_classes[neighbours], counts, 2 * num_classes
            )[:num_classes]
        cells = np.flatnonzero(partial_counts)
        yield pa.record_batch({"cell": cells, "count": partial_counts.ravel()[cells]})

    totals = (
        contexts.mapInArrow(count_by_class, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    bigrams = np.zeros(num_classes * num_classes)
    bigrams[totals[0].to_numpy()] = totals[1].to_numpy()
    return bigrams.reshape(num_classes, num_classes)


def _reassign_classes(
    contexts: DataFrame,
    assignments: np.ndarray,
    bigrams: np.ndarray,
    can_move: np.ndarray,
) -> np.ndarray:
    num_classes = len(bigrams)
    neighbour_classes = np.concatenate([assignments, num_classes + assignments])

    def choose_classes(batches: Batches) -> Iterator[pa.RecordBatch]:
        best_classes = assignments.copy()
        for unit, neighbours, counts in _iter_context_rows(batches):
            if can_move[unit]:
                successors, predecessors = np.bincount(
                    neighbour_classes[neighbours], counts, 2 * num_classes
                ).reshape(2, -1)
                gains = compute_move_gains(
                    bigrams,
                    assignments[unit],
                    successors,
                    predecessors,
                    counts[neighbours == unit].sum(),
                )
                best_classes[unit] = 1 + gains[1:].argmax()
        moved_units = np.flatnonzero(best_classes != assignments)
        yield pa.record_batch({"unit": moved_units, "class": best_classes[moved_units]})

    moves = contexts.mapInArrow(choose_classes, "unit long, class long").toArrow()
    result = assignments.copy()
    result[moves["unit"].to_numpy()] = moves["class"].to_numpy()
    return result


def _iter_context_rows(
    batches: Batches,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        neighbours, offsets = unpack_segments(batch["neighbours"], np.int32)
        counts, _ = unpack_segments(batch["counts"], np.int64)
        for unit, start, end in zip(
            batch["unit"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
        ):
            yield unit, neighbours[start:end], counts[start:end]


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
