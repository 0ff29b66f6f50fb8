"""Vectorized word tokenization and hashing that avoids allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    pack_segments,
    concat_ranges,
    unpack_segments,
)

# The mask at index n keeps the first n bytes of a little-endian 64-bit value.
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words, with ASCII letters lowercased.

    ``data`` holds the UTF-8 bytes of the texts, each followed by a space; text ``t`` begins at ``text_starts[t]``.
    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the bytes of each word."""
        return self.cut(self.starts, self.ends)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges from ``data``. The ranges must be ascending and disjoint."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        return pack_segments(self.data, offsets).take(np.arange(0, 2 * len(starts), 2))

    def leading_bytes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.leading_bytes(self.starts, lengths)) + lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            chunk_counts = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, chunk_counts)
            offsets = 8 * concat_ranges(1, chunk_counts)
            chunk_hashes = mix64(
                self.leading_bytes(
                    self.starts[word_idx] + offsets, lengths[word_idx] - offsets
                )
                ^ mix64(offsets)
            )
            hashes[long_words] += np.add.reduceat(
                chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]
            )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every ``width`` consecutive words, and each text's offsets into those hashes.

        A text with fewer than ``width`` words has one shingle of all its words, and a text without words has none.
        """
        counts = self.counts
        offsets = lengths_to_offsets(counts + width - 1)
        padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], counts)] = self.hashes()
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for step in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]
        shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return mix64(
            rolling_hashes[concat_ranges(offsets[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)


def split_words(
    texts: pa.Array, is_delimiter: Callable[[np.ndarray], np.ndarray] = is_space
) -> Words:
    """Split strings into words at the bytes matched by ``is_delimiter``, which must match the space character."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    data, text_starts = unpack_segments(
        pc.binary_join_element_wise(lowercased, "", " ")
    )
    data = np.concatenate([data, np.full(8, 0x20, np.uint8)])
    boundaries = np.flatnonzero(np.diff(is_delimiter(data), prepend=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data, text_starts[:-1], starts, ends, np.searchsorted(starts, text_starts)
    )
