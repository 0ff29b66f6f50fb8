"""Per-task steps of near-duplicate passage detection with compact windows (Peng, Wang and Deng, 2023)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tideline.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    lengths_to_offsets,
    columns,
    find_first_indices,
    mix64,
    lengths_to_segment_ids,
    pack_segments,
    split_batches_by_bytes,
    concat_ranges,
    mark_run_starts,
    unpack_segments,
    rebatch_by_key,
)
from tideline.llm.words import Words, split_words

WINDOW_SCHEMA = "key long, doc_id long, position int, last int, end int"
CANDIDATE_SCHEMA = "doc_id long, position int, end int, source_id long, source_position int, source_end int"
MATCH_SCHEMA = "doc_id long, start_word long, end_word long, source_id long, similarity double, tokens array<long>"
ANCHOR_SCHEMA = (
    "doc_id long, key long, set_size int, max_partner int, position int, end int, "
    "start_word long, end_word long, fingerprint binary"
)

# The low bits of a window's key identify the hash function that produced it.
_LANE_BITS = 63
# An odd multiplier and its inverse permute positions, so that trees stay shallow when a token repeats.
_LOW_32_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(0x9E3779B1, -1, 2**32))
_COMPARISON_BATCH_SIZE = 1 << 14
# Prevents floating-point rounding from rejecting a pair that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class CompactWindows:
    """Configuration and Arrow batch transforms for the near-duplicate search.

    A token is a shingle of ``shingle_words`` words, and a passage is any ``min_words`` consecutive words. Two
    passages match if their token sets have a Jaccard similarity of at least ``threshold``. They are
    compared if they share their min-hash under at least ``min_shared`` of ``hashes`` functions.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 6
    min_shared: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_shared <= self.hashes <= _LANE_BITS + 1
        ):
            raise ValueError(
                "need 0 < shingle_words <= min_words and 0 < min_shared <= hashes <= 64"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def span(self) -> int:
        """The number of tokens in a passage."""
        return self.min_words - self.shingle_words + 1

    def cut(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the compact windows of each text for each hash function, about two per passage length of text.

        All passages starting between byte offsets ``position`` and ``last`` have the min-hash ``key``; the last of
        them ends at ``end``. For a given hash function, each passage belongs to exactly one window.
        """
        for batch in split_batches_by_bytes(batches):
            words = split_words(batch["text"])
            tokens, bounds = words.shingles(self.shingle_words)
            permuted_positions = (
                concat_ranges(0, np.diff(bounds)).astype(np.uint64) * _HASH_MULTIPLIER
                & _LOW_32_MASK
            )
            for hash_idx, multiplier in enumerate(
                mix64(np.arange(self.hashes)) | np.uint64(1)
            ):
                ranks = tokens * multiplier & ~_LOW_32_MASK | permuted_positions
                text_idx, left, centre, stop = compute_cartesian_windows(
                    ranks, bounds, self.span
                )
                first = words.bounds[text_idx] + np.maximum(
                    left, centre - self.span + 1
                )
                last = words.bounds[text_idx] + np.minimum(centre, stop - self.span)
                text_start = words.text_starts[text_idx]
                yield pa.record_batch(
                    {
                        "key": tokens[bounds[text_idx] + centre].view(np.int64)
                        & ~_LANE_BITS
                        | hash_idx,
                        "doc_id": batch["doc_id"].take(text_idx),
                        "position": (words.starts[first] - text_start).astype(np.int32),
                        "last": (words.starts[last] - text_start).astype(np.int32),
                        "end": (
                            words.ends[last + self.min_words - 1] - text_start
                        ).astype(np.int32),
                    }
                )

    def join_intervals(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Sweep each document's shared windows in order and yield candidate byte ranges for verification.

        A range has a source when enough windows overlap and their first occurrences also overlap in a single earlier
        document. A range without a source is unresolved: enough of its min-hashes occur elsewhere for a match, and
        some of them occur there first, so a later duplicate is not guaranteed to be paired with this range.
        """
        for batch in rebatch_by_key(batches, "doc_id"):
            key, doc_id, position, last, end = columns(
                batch, "key", "doc_id", "position", "last", "end"
            )
            first_occurrences = pa.RecordBatch.from_struct_array(batch["first"])
            source_id, source_position, source_last = columns(
                first_occurrences, "doc_id", "position", "last"
            )
            doc_group = np.cumsum(mark_run_starts(doc_id))

            # At each window start, find the latest window of every hash function.
            latest = np.full((self.hashes, len(batch)), -1)
            latest[key & _LANE_BITS, np.arange(len(batch))] = np.arange(len(batch))
            latest = np.maximum.accumulate(latest, axis=1)
            is_active = (
                (latest >= 0) & (doc_id[latest] == doc_id) & (last[latest] >= position)
            )
            sources = source_id[latest]
            starts = source_position[latest]
            lasts = source_last[latest]
            has_source = is_active & (sources != doc_id)
            is_candidate = np.zeros(len(batch), bool)
            for hash_idx in range(self.hashes):
                overlaps = (
                    has_source
                    & (sources == sources[hash_idx])
                    & (starts <= starts[hash_idx])
                    & (lasts >= starts[hash_idx])
                )
                is_candidate[
                    latest[overlaps & (overlaps.sum(0) >= self.min_shared)]
                ] = True

            candidates = _merge_adjacent_windows(batch.filter(is_candidate))
            yield candidates

            is_first = (source_id == doc_id) & (source_position == position)
            rows = np.flatnonzero(
                (is_active.sum(0) >= self.min_shared)
                & (is_active & ~is_first[latest]).any(0)
            )
            overlap_ends = np.sort(end[latest[:, rows]] * is_active[:, rows], axis=0)[
                -self.min_shared
            ]
            island_starts = np.flatnonzero(
                _mark_island_starts(doc_group[rows], position[rows], overlap_ends)
            )
            ends = np.maximum.reduceat(overlap_ends, island_starts)
            yield _pad_to_schema(
                candidates.schema,
                doc_id=doc_id[rows[island_starts]],
                position=position[rows[island_starts]],
                end=ends,
            )

    def join_anchors(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Merge each document's anchors, paired with earlier occurrences in ``first``, into candidate byte ranges."""
        return map(_merge_adjacent_windows, rebatch_by_key(batches, "doc_id"))

    def verify(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Verify each text's ``candidates`` against the ``excerpt`` of their sources.

        Yields the matching spans, and the ``tokens`` of each run of unresolved passages that are not known to be
        exact duplicates. Those runs contain the matches masked by a first occurrence in a third document.
        """
        for batch in split_batches_by_bytes(batches):
            words = split_words(batch["text"])
            tokens, bounds = words.shingles(self.shingle_words)
            candidates = pa.RecordBatch.from_struct_array(batch["candidates"].flatten())
            text_idx = lengths_to_segment_ids(
                batch["candidates"].value_lengths().to_numpy()
            )
            position, end = (
                words.text_starts[text_idx] + offset
                for offset in columns(candidates, "position", "end")
            )
            first_word = np.searchsorted(words.starts, position)
            lengths = (
                np.searchsorted(words.ends, end, "right")
                - first_word
                - self.shingle_words
                + 1
            )
            first_word -= words.bounds[text_idx]
            first_token = bounds[text_idx] + first_word

            has_source = (
                candidates["source_id"].is_valid().to_numpy(zero_copy_only=False)
            )
            paired_rows = np.flatnonzero(has_source)
            token_idx = concat_ranges(first_token[has_source], lengths[has_source])
            excerpts = split_words(
                candidates["excerpt"].take(paired_rows).view(pa.string())
            ).shingles(self.shingle_words)
            exact_starts, match_idx, start, stop, similarity = self._align(
                tokens[token_idx], lengths_to_offsets(lengths[paired_rows]), *excerpts
            )
            spans = pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx[paired_rows[match_idx]]),
                    "start_word": first_word[paired_rows[match_idx]] + start,
                    "end_word": first_word[paired_rows[match_idx]] + stop,
                    "source_id": candidates["source_id"].take(paired_rows[match_idx]),
                    "similarity": similarity,
                    "tokens": pa.nulls(len(match_idx), pa.list_(pa.int64())),
                }
            )
            yield spans

            is_unresolved = np.zeros(len(tokens), bool)
            is_unresolved[
                concat_ranges(
                    first_token[~has_source], lengths[~has_source] - self.span + 1
                )
            ] = True
            is_unresolved[token_idx[exact_starts]] = False
            token_idx = self._places(np.flatnonzero(is_unresolved))
            text_idx = np.searchsorted(bounds, token_idx, "right") - 1
            run_starts = np.flatnonzero(
                mark_run_starts(text_idx)
                | mark_run_starts(token_idx - np.arange(len(token_idx)))
            )
            token_runs = pa.ListArray.from_arrays(
                np.append(run_starts, len(token_idx)), tokens[token_idx].view(np.int64)
            )
            doc_ids = batch["doc_id"].take(text_idx[run_starts])
            start_word = token_idx[run_starts] - bounds[text_idx[run_starts]]
            yield _pad_to_schema(
                spans.schema, doc_id=doc_ids, start_word=start_word, tokens=token_runs
            )

    def leads(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield join keys for each text's unresolved passages, given the ``positions`` of tokens other texts share.

        ``sizes`` holds each shared token's frequency and ``origins`` its first document. A passage made up entirely
        of shared tokens yields a 128-bit ``fingerprint`` for finding exact duplicates. The other rows are anchors
        for finding near-duplicates: a token as ``key``, the byte range to compare, and the word range, if any, to
        search for in earlier documents containing that token.
        """
        for batch in split_batches_by_bytes(batches):
            words = split_words(batch["text"])
            tokens, bounds = words.shingles(self.shingle_words)
            text_idx = lengths_to_segment_ids(np.diff(bounds))
            doc_ids = batch["doc_id"].to_numpy()
            positions, position_bounds = unpack_segments(batch["positions"], np.int32)
            token_idx = np.repeat(bounds[:-1], np.diff(position_bounds)) + positions
            frequencies = np.zeros(len(tokens), np.int64)
            first_doc_ids = doc_ids[text_idx]
            frequencies[token_idx], first_doc_ids[token_idx] = (
                unpack_segments(batch[name], np.int64)[0]
                for name in ("sizes", "origins")
            )
            is_shared = frequencies > 0

            token_keys = tokens + text_idx.astype(np.uint64)
            is_unique = ~is_shared & (
                find_first_indices(token_keys, token_keys) == np.arange(len(token_keys))
            )
            starts = concat_ranges(
                bounds[:-1], np.maximum(np.diff(bounds) - self.span + 1, 0)
            )
            starts = starts[
                self._counts(is_unique, starts)
                <= (1 - self.threshold) * self.span + _EPSILON
            ]
            starts = self._matchable(is_shared, text_idx, starts)
            if not len(starts):
                continue

            # Use the same token ordering for all passages, rarest first.
            token_idx = self._places(starts)
            token_idx = token_idx[
                np.lexsort((tokens[token_idx], frequencies[token_idx]))
            ]
            is_new = mark_run_starts(tokens[token_idx])
            ranks = np.zeros(len(tokens), np.int64)
            ranks[token_idx], rank_to_idx = np.cumsum(is_new) - 1, token_idx[is_new]
            prefixes = self._united(
                np.concatenate([*self._prefixes(ranks, text_idx, starts)], axis=1)
            )
            rank, set_size, max_partner, doc_idx, first, last, begin, stop = prefixes[
                :, is_shared[rank_to_idx[prefixes[0]]]
            ]

            # Leave room for the trailing words of each text, plus a gap before the next.
            padding = doc_idx * self.shingle_words
            level = np.where(
                first_doc_ids[rank_to_idx[rank]] < doc_ids[doc_idx],
                rank + len(rank_to_idx) * (max_partner >= set_size),
                -1,
            )
            begin, stop = (
                self._reach(begin + padding, stop + padding, level)
                - bounds[doc_idx]
                - padding
            )
            is_too_short = stop - begin < self.min_words

            # A match may need its neighbouring passages to form a span, so compare those too.
            margin = self.min_words + int((1 - self.threshold) * self.span)
            word_offset = (words.bounds - bounds)[doc_idx]
            first = np.maximum(first + word_offset - margin, words.bounds[doc_idx])
            last = (
                np.minimum(
                    last + word_offset + self.min_words + margin,
                    words.bounds[doc_idx + 1],
                )
                - 1
            )
            anchors = pa.record_batch(
                {
                    "doc_id": doc_ids[doc_idx],
                    "key": tokens[rank_to_idx[rank]].view(np.int64),
                    "set_size": set_size.astype(np.int32),
                    "max_partner": max_partner.astype(np.int32),
                    "position": (
                        words.starts[first] - words.text_starts[doc_idx]
                    ).astype(np.int32),
                    "end": (words.ends[last] - words.text_starts[doc_idx]).astype(
                        np.int32
                    ),
                    "start_word": pa.array(begin, mask=is_too_short),
                    "end_word": pa.array(stop, mask=is_too_short),
                    "fingerprint": pa.nulls(len(doc_idx), pa.binary()),
                }
            )
            yield anchors

            starts = starts[self._counts(is_shared, starts) == self.span]
            hashes = [
                self._fingerprints(tokens, starts, self.span, multiplier)
                for multiplier in (GOLDEN_GAMMA, _HASH_MULTIPLIER)
            ]
            doc_idx = text_idx[starts]
            fingerprints = pack_segments(
                np.column_stack(hashes), 2 * np.arange(len(starts) + 1)
            )
            yield _pad_to_schema(
                anchors.schema,
                doc_id=doc_ids[doc_idx],
                start_word=starts - bounds[doc_idx],
                fingerprint=fingerprints,
            )

    def _prefixes(
        self, ranks: np.ndarray, text_idx: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each passage's prefix tokens for prefix filtering (Xiao et al., 2008).

        Matching passages share at least one prefix token. Each entry holds the token's rank, the passage's set size,
        and the largest partner set size that meets the threshold without the lower-ranked tokens. These are followed
        by the text index, the first and last passage starts, and their word range excluding those tokens.
        """
        for batch_start in range(0, len(starts), _COMPARISON_BATCH_SIZE):
            passages = starts[batch_start : batch_start + _COMPARISON_BATCH_SIZE]
            sorted_ranks = np.sort(
                sliding_window_view(ranks, self.span)[passages] << 32
                | np.arange(self.span)
            )
            sorted_ranks, offsets = (sorted_ranks >> 32).astype(
                np.int32
            ), sorted_ranks.astype(np.int32)[:, ::-1]
            is_distinct = np.diff(sorted_ranks, prepend=np.int32(-1)) > 0
            suffix_sizes = np.cumsum(is_distinct[:, ::-1], axis=1, dtype=np.int32)[
                :, ::-1
            ]
            row, column = np.nonzero(
                is_distinct
                & (suffix_sizes >= self.threshold * suffix_sizes[:, :1] - _EPSILON)
            )
            start = passages[row]
            set_size = suffix_sizes[row, 0]
            max_partner = np.minimum(
                suffix_sizes[row, column] * (1 + 1 / self.threshold)
                - set_size
                + _EPSILON,
                self.span,
            )
            begin = start + np.minimum.accumulate(offsets, axis=1)[row, ~column]
            stop = (
                start
                + np.maximum.accumulate(offsets, axis=1)[row, ~column]
                + self.shingle_words
            )
            group_keys = [
                sorted_ranks[row, column],
                set_size,
                max_partner.astype(np.int64),
                text_idx[start],
            ]
            yield self._united(np.stack([*group_keys, start, start, begin, stop]))

    def _united(self, prefixes: np.ndarray) -> np.ndarray:
        """Merge equal ``prefixes`` of overlapping passages. The input must be in passage order."""
        rank, set_size, max_partner = prefixes[:3]
        composite_key = (rank * (self.span + 1) + set_size) * (
            self.span + 1
        ) + max_partner
        order = np.argsort(composite_key, kind="stable")
        text_idx, first, last, begin, stop = prefixes[3:].take(order, axis=1)
        group_ids = np.cumsum(
            mark_run_starts(composite_key[order]) | mark_run_starts(text_idx)
        )
        island_starts = np.flatnonzero(
            _mark_island_starts(group_ids, first, last + self.span)
        )
        last = np.maximum.reduceat(last, island_starts)
        stop = np.maximum.reduceat(stop, island_starts)
        return np.stack(
            [
                *prefixes[:5, order[island_starts]],
                last,
                np.minimum.reduceat(begin, island_starts),
                stop,
            ]
        )

    def _reach(
        self, begin: np.ndarray, stop: np.ndarray, level: np.ndarray
    ) -> np.ndarray:
        """Return the word range assigned to each anchor. The range is empty if its ``level`` is negative.

        Any ``min_words`` words of a span are covered by the matches of some anchors, and are assigned to the one with
        the lowest level. Each range is therefore extended by fewer than ``min_words`` words, across anchors of equal
        or higher level. Frequent tokens have high levels, avoiding their fan-out when a rare token is also required.
        """
        rows = np.flatnonzero(level >= 0)
        word_ranges = np.zeros((2, len(level)), np.int64)
        max_level = np.full(stop.max(initial=0) + 1, -1)
        begin = begin[rows]
        stop = stop[rows]
        level = level[rows]
        for batch_start in range(0, len(rows), _COMPARISON_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _COMPARISON_BATCH_SIZE)
            lengths = stop[batch_slice] - begin[batch_slice]
            np.maximum.at(
                max_level,
                concat_ranges(begin[batch_slice], lengths),
                np.repeat(level[batch_slice], lengths),
            )
        for _ in range(self.min_words - 1):
            begin -= (begin > 0) & (max_level[begin - 1] >= level)
            stop += max_level[stop] >= level
        word_ranges[:, rows] = begin, stop
        return word_ranges

    def _matchable(
        self, token_mask: np.ndarray, text_idx: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Filter ``starts`` to the passages that can be part of a span once all are trimmed to ``token_mask``."""
        token_idx = np.flatnonzero(token_mask)
        prefix_sums = lengths_to_offsets(token_mask)
        starts = starts[self._counts(token_mask, starts) > 0]
        begin = token_idx[prefix_sums[starts]]
        stop = token_idx[prefix_sums[starts + self.span] - 1] + self.shingle_words
        is_island_start = _mark_island_starts(text_idx[begin], begin, stop)
        lengths = (
            np.maximum.reduceat(stop, np.flatnonzero(is_island_start))
            - begin[is_island_start]
        )
        return starts[(lengths >= self.min_words)[np.cumsum(is_island_start) - 1]]

    def _counts(self, token_mask: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Count the tokens selected by ``token_mask`` in each passage."""
        prefix_sums = lengths_to_offsets(token_mask)
        return prefix_sums[starts + self.span] - prefix_sums[starts]

    def _places(self, starts: np.ndarray) -> np.ndarray:
        """Return the distinct token indices covered by the passages at ``starts``, which must be ascending."""
        return concat_ranges(
            starts,
            np.minimum(np.diff(starts, append=starts[-1:] + self.span), self.span),
        )

    def _align(
        self,
        query: np.ndarray,
        query_bounds: np.ndarray,
        source: np.ndarray,
        source_bounds: np.ndarray,
    ) -> tuple:
        """Match the passages in each segment of ``query`` tokens against the same segment of ``source`` tokens.

        Returns the starts of exactly matching passages, and each span's segment, first word, end and minimum
        similarity. A span is a run of overlapping matches, trimmed to shared tokens, and at least a passage long.
        """
        segment = lengths_to_segment_ids(np.diff(query_bounds))
        query = query + segment.astype(np.uint64)
        source = source + lengths_to_segment_ids(np.diff(source_bounds)).astype(
            np.uint64
        )
        starts = concat_ranges(query_bounds[:-1], np.diff(query_bounds) - self.span + 1)
        source_starts = concat_ranges(
            source_bounds[:-1], np.diff(source_bounds) - self.span + 1
        )
        source_idx = find_first_indices(query, source)
        shared_idx = np.flatnonzero(source_idx >= 0)
        shared_before = lengths_to_offsets(source_idx >= 0)
        starts = starts[
            shared_before[starts + self.span] - shared_before[starts]
            >= self.threshold * self.span
        ]
        first = shared_idx[shared_before[starts]]
        last = shared_idx[shared_before[starts + self.span] - 1]
        segment = segment[starts]

        source_fingerprints = self._fingerprints(source, source_starts, self.span)
        is_exact = (
            find_first_indices(
                self._fingerprints(query, starts, self.span), source_fingerprints
            )
            >= 0
        )
        start_limits = np.stack(
            [source_bounds[segment], source_bounds[segment + 1] - self.span]
        )
        similarity = np.ones(len(starts))
        inexact_rows = np.flatnonzero(~is_exact)
        for batch_start in range(0, len(inexact_rows), _COMPARISON_BATCH_SIZE):
            rows = inexact_rows[batch_start : batch_start + _COMPARISON_BATCH_SIZE]
            similarity[rows] = self._similarities(
                query, source, source_idx, starts[rows], start_limits[:, rows]
            )

        rows = np.flatnonzero(similarity >= self.threshold)
        segment_start = query_bounds[segment[rows]]
        begin = first[rows] - segment_start
        stop = last[rows] - segment_start + self.shingle_words
        is_island_start = _mark_island_starts(segment[rows], begin, stop)
        island_starts = np.flatnonzero(is_island_start)
        span_idx = np.cumsum(is_island_start) - 1
        begin = begin[island_starts]
        stop = np.maximum.reduceat(stop, island_starts)
        is_long_enough = stop - begin >= self.min_words
        passage_start = starts[rows] - segment_start
        similarity = similarity[rows]
        exceeds_span = (passage_start < begin[span_idx]) | (
            passage_start + self.min_words > stop[span_idx]
        )
        max_similarity = np.maximum.reduceat(similarity, island_starts)
        min_similarity = np.minimum.reduceat(
            np.where(exceeds_span, max_similarity[span_idx], similarity), island_starts
        )
        return (
            starts[is_exact],
            segment[rows[island_starts]][is_long_enough],
            begin[is_long_enough],
            stop[is_long_enough],
            min_similarity[is_long_enough],
        )

    def _similarities(
        self,
        query: np.ndarray,
        source: np.ndarray,
        source_idx: np.ndarray,
        starts: np.ndarray,
        start_limits: np.ndarray,
    ) -> np.ndarray:
        """Compute each passage's Jaccard similarity, aligning on each token's ``source_idx`` until it matches.

        Most tokens imply the same alignment, which is tried once. A phrase repeated in ``source`` may imply another.
        """
        query = sliding_window_view(query, self.span)
        source = sliding_window_view(source, self.span)
        similarity = np.zeros(len(starts))
        last_tried = np.full(len(starts), -1)
        for offset in range(self.span):
            source_position = source_idx[starts + offset]
            source_start = np.clip(source_position - offset, *start_limits)
            rows = np.flatnonzero(
                (similarity < self.threshold)
                & (source_position >= 0)
                & (source_start != last_tried)
            )
            similarity[rows], last_tried[rows] = (
                _jaccard(query[starts[rows]], source[source_start[rows]]),
                source_start[rows],
            )
        return similarity

    def _fingerprints(
        self,
        tokens: np.ndarray,
        starts: np.ndarray,
        length: int,
        multiplier: np.uint64 = GOLDEN_GAMMA,
    ) -> np.ndarray:
        """Hash all the words covered by the ``length`` tokens beginning at each of ``starts``."""
        hashes = np.zeros(starts.shape, np.uint64)
        for offset in [*range(0, length - 1, self.shingle_words), length - 1]:
            hashes *= multiplier
            hashes += tokens[offset:][starts]
        return hashes


def compute_cartesian_windows(
    ranks: np.ndarray, bounds: np.ndarray, span: int
) -> np.ndarray:
    """Return the text index, left, centre and stop of each Cartesian tree node covering at least ``span`` tokens.

    The centre has the lowest rank in its node, so it is the min-hash of every subsequence of the node that
    contains it. The ranges on either side are the children. All texts' trees are built together, level by level.
    The low 32 bits of a rank hold the token's permuted position in its text.
    """
    ranks = np.append(ranks, np.uint64(0))
    text_idx = np.flatnonzero(np.diff(bounds) >= span)
    left = np.zeros_like(text_idx)
    stop = np.diff(bounds)[text_idx]
    levels = [np.empty((4, 0), np.int64)]
    while len(text_idx):
        min_rank = np.minimum.reduceat(
            ranks, (bounds[text_idx, None] + np.column_stack([left, stop])).ravel()
        )[::2]
        centre = (min_rank * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).astype(np.int64)
        levels.append(np.stack([text_idx, left, centre, stop]))
        left = np.column_stack([left, centre + 1]).ravel()
        stop = np.column_stack([centre, stop]).ravel()
        is_long_enough = stop - left >= span
        text_idx = np.repeat(text_idx, 2)[is_long_enough]
        left = left[is_long_enough]
        stop = stop[is_long_enough]
    return np.concatenate(levels, axis=1)


def _merge_adjacent_windows(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Merge a document's windows that overlap or touch both in the document and at their ``first`` occurrence."""
    doc_id, position, end = columns(windows, "doc_id", "position", "end")
    first_occurrences = pa.RecordBatch.from_struct_array(windows["first"])
    source_id, source_position, source_end = columns(
        first_occurrences, "doc_id", "position", "end"
    )
    order = np.lexsort((source_position, source_id, doc_id))
    pair_id = np.cumsum(
        mark_run_starts(doc_id[order]) | mark_run_starts(source_id[order])
    )
    source_island = np.cumsum(
        _mark_island_starts(pair_id, source_position[order], source_end[order])
    )
    order = order[np.lexsort((position[order], source_island))]
    island_starts = np.flatnonzero(
        _mark_island_starts(source_island, position[order], end[order])
    )
    return pa.record_batch(
        {
            "doc_id": doc_id[order[island_starts]],
            "position": position[order[island_starts]],
            "end": np.maximum.reduceat(end[order], island_starts),
            "source_id": source_id[order[island_starts]],
            "source_position": np.minimum.reduceat(
                source_position[order], island_starts
            ),
            "source_end": np.maximum.reduceat(source_end[order], island_starts),
        }
    )


def _pad_to_schema(
    schema: pa.Schema, **arrays: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch from ``arrays``, which must include ``doc_id``, filling the other ``schema`` columns with nulls."""
    num_rows = len(arrays["doc_id"])
    return pa.record_batch(
        [arrays.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )


def _mark_island_starts(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Flag intervals that overlap or touch no earlier one in their group. Input must be sorted by group and start."""
    group_offsets = group_ids.astype(np.int64) << 32
    running_max_end = np.maximum.accumulate(
        np.concatenate([[-1], ends + group_offsets])
    )
    return starts + group_offsets > running_max_end[:-1]


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Jaccard similarity of ``left`` and ``right``, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        sorted_rows = np.sort(rows, axis=1)
        return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)

    union_size = count_distinct(np.concatenate([left, right], axis=1))
    return (count_distinct(left) + count_distinct(right) - union_size) / union_size
