"""Task-level operations for a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tideline.llm.arrays import (
    Batches,
    columns,
    distinct,
    mix64,
    lengths_to_segment_ids,
    pack_segments,
    split_batches_by_bytes,
    concat_ranges,
    get_run_slices,
    unpack_segments,
    rebatch_by_key,
)
from tideline.llm.words import split_words

PLANNED_STEPS = 2

_NUM_MINHASHES = 128
_LEVELS_PER_STEP = 4
_BYTES_PER_WEIGHT = 8192
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ChosenPath:
    """Configuration for the similarity join, and its processing steps over Arrow batches.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. Enough trees are built to find a pair exactly at the threshold with probability
    ``recall``, regardless of tree depth; more similar pairs have higher recall. A node is a leaf
    if it has at most ``leaf_size`` documents, with long documents counted once per 8 KB.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 2048

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.leaf_size >= 4
            and self.shingle_words > 0
        ):
            raise ValueError(
                "need a threshold from 0.5 to 1, a recall between 0 and 1, and leaves of at least 4"
            )

    def min_agreement(self) -> int:
        """Return the MinHash matches required for an exact comparison, using 10% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 10
            )
        )

    def trees(self) -> int:
        """Return how many independent trees reach the target recall if branching ends within the planned steps."""
        miss_probs = self._parted(PLANNED_STEPS)
        return next(
            num_trees
            for num_trees in count(1)
            if self._found(miss_probs**num_trees) > self.recall
        )

    def extra_trees(self, steps: int) -> int:
        """Return how many extra trees of ``steps`` steps are needed for documents that exceed the planned steps.

        If the initial trees separate a pair only after the planned steps, both its documents are in that set.
        The pair is therefore missed only if every extra tree also separates it.
        """
        miss_probs = self._parted(steps)
        early_miss = self._parted(PLANNED_STEPS) ** self.trees()
        late_miss = miss_probs ** self.trees() - early_miss
        return next(
            num_trees
            for num_trees in count()
            if self._found(early_miss + late_miss * miss_probs**num_trees)
            >= self.recall
        )

    def sketch(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Compute each document's shingle count, 128-bit shingle set digest, MinHash signature and node weight."""
        multipliers, increments = mix64(np.arange(2 * _NUM_MINHASHES)).astype(
            np.uint32
        ).reshape(2, -1) | np.uint32(1)
        for batch in split_batches_by_bytes(batches):
            hashes, offsets = split_words(batch["text"]).shingles(self.shingle_words)
            shingle_sets = [
                distinct(hashes[start:end]) for start, end in pairwise(offsets)
            ]
            hashes32 = hashes.astype(np.uint32)
            non_empty_rows = np.flatnonzero(np.diff(offsets))
            signatures = np.zeros((len(batch), _NUM_MINHASHES), np.uint16)
            permuted = np.empty_like(hashes32)
            for hash_index in range(_NUM_MINHASHES):
                np.multiply(hashes32, multipliers[hash_index], out=permuted)
                permuted += increments[hash_index]
                signatures[non_empty_rows, hash_index] = np.minimum.reduceat(
                    permuted, offsets[non_empty_rows]
                )
            weights = (
                1 + np.diff(unpack_segments(batch["text"])[1]) // _BYTES_PER_WEIGHT
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "signature": pack_segments(
                        signatures, _NUM_MINHASHES * np.arange(len(batch) + 1)
                    ),
                    "weight": np.minimum(weights, self.leaf_size // 4).astype(np.int32),
                }
            )

    def branch(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Route each document from its current ``nodes`` down ``_LEVELS_PER_STEP`` tree levels.

        Each node samples its own MinHashes, ``1 / threshold`` on average, and has one child per value of
        each. Two documents at the threshold are therefore expected to share one node at every level.
        """
        for batch in batches:
            signatures = _unpack_signatures(batch)
            rows = lengths_to_segment_ids(batch["nodes"].value_lengths().to_numpy())
            nodes = batch["nodes"].flatten().to_numpy()
            for _ in range(_LEVELS_PER_STEP):
                node_hashes = mix64(nodes)
                fanout = (1 / self.threshold + (node_hashes >> 11) / 2**53).astype(
                    np.int64
                )
                parents = lengths_to_segment_ids(fanout)
                rows = rows[parents]
                split_hashes = mix64(
                    node_hashes[parents] + concat_ranges(1, fanout).astype(np.uint64)
                )
                nodes = split_hashes ^ signatures[rows, split_hashes % _NUM_MINHASHES]
            yield batch.select(["doc_id", "weight"]).take(rows).append_column(
                "node", pa.array(nodes.view(np.int64))
            )

    def screen(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Compare all signatures within each leaf and emit the groups of ``members`` connected by candidate pairs.

        Pairs of ``settled`` documents are already known to be connected and are skipped.
        """
        min_matches = self.min_agreement()
        for batch in rebatch_by_key(batches, "node"):
            signatures, (doc_ids, settled), groups = (
                _unpack_signatures(batch),
                columns(batch, "doc_id", "settled"),
                [],
            )
            for leaf in get_run_slices(batch["node"]):
                is_candidate = (
                    _count_minhash_matches(signatures[leaf]) >= min_matches
                ) & ~np.outer(settled[leaf], settled[leaf])
                groups += [
                    doc_ids[leaf][members]
                    for members in _find_connected_components(is_candidate)
                ]
            yield pa.record_batch({"members": pa.array(groups, pa.list_(pa.int64()))})

    def confirm(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Verify exact Jaccard similarity within each group and link each document to the first in its component."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        for batch in rebatch_by_key(batches, "node"):
            doc_ids, linked_ids, roots = batch["doc_id"].to_numpy(), [], []
            shingle_sets = self._sets(batch)
            for group in get_run_slices(batch["node"]):
                group_sets = [next(shingle_sets) for _ in doc_ids[group]]
                sizes = np.array(list(map(len, group_sets)))
                overlaps = _compute_intersection_sizes(group_sets)
                is_similar = threshold.denominator * overlaps >= threshold.numerator * (
                    sizes + sizes[:, None] - overlaps
                )
                for component in _find_connected_components(is_similar):
                    root, *duplicate_ids = doc_ids[group][component].tolist()
                    linked_ids += duplicate_ids
                    roots += [root] * len(duplicate_ids)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(linked_ids, pa.int64()),
                    "root": pa.array(roots, pa.int64()),
                }
            )

    def _sets(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in split_batches_by_bytes([batch]):
            hashes, offsets = split_words(chunk["text"]).shingles(self.shingle_words)
            yield from (distinct(hashes[start:end]) for start, end in pairwise(offsets))

    def _parted(self, steps: int) -> np.ndarray:
        """Return, per MinHash match count, the probability that a pair shares no node of a tree after ``steps``."""
        min_fanout, extra_branch_prob = divmod(1 / self.threshold, 1)
        miss_probs = np.zeros(_NUM_MINHASHES + 1)
        for _ in range(steps * _LEVELS_PER_STEP):
            child_miss_probs = 1 - np.arange(_NUM_MINHASHES + 1) / _NUM_MINHASHES * (
                1 - miss_probs
            )
            miss_probs = child_miss_probs**min_fanout * (
                1 - extra_branch_prob + extra_branch_prob * child_miss_probs
            )
        return miss_probs

    def _found(self, miss_probs: np.ndarray) -> float:
        """Return the probability that a pair at the threshold shares a node and passes the MinHash filter."""
        return (self._agreement_chances() * (1 - miss_probs))[
            self.min_agreement() :
        ].sum()

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial distribution of the MinHash match count for a pair at the threshold."""
        p, n = self.threshold, _NUM_MINHASHES
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def _unpack_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return unpack_segments(batch["signature"], np.uint16)[0].reshape(-1, _NUM_MINHASHES)


def _count_minhash_matches(signatures: np.ndarray) -> np.ndarray:
    """Count the matching MinHash values for every pair of signatures."""
    by_hash = np.ascontiguousarray(signatures.T)
    block_size = max(1, _MAX_MATRIX_CELLS // signatures.size)
    matches = (
        by_hash[:, start : start + block_size, None] == by_hash[:, None, :]
        for start in range(0, len(signatures), block_size)
    )
    return np.concatenate(
        [block.view(np.uint8).sum(0, dtype=np.uint8) for block in matches]
    )


def _compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of different sets as a product of incidence matrices."""
    element_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(element_ids) > 1
    row_indices = lengths_to_segment_ids(np.array(list(map(len, sets))))[
        is_shared[element_ids]
    ]
    col_indices = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    num_shared = int(is_shared.sum())
    block_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, num_shared, block_size):
        in_block = (col_indices >= start) & (col_indices < start + block_size)
        incidence = np.zeros(
            (len(sets), min(block_size, num_shared - start)), np.float32
        )
        incidence[row_indices[in_block], col_indices[in_block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _find_connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the sorted indices of each connected component of size two or more in a symmetric adjacency matrix."""
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(1)
    while unvisited.any():
        in_component = np.zeros(len(adjacency), bool)
        frontier = np.arange(len(adjacency)) == unvisited.argmax()
        while frontier.any():
            in_component |= frontier
            frontier = adjacency[frontier].any(0) & ~in_component
        unvisited &= ~in_component
        yield np.flatnonzero(in_component)
