"""Normalise leetspeak, spaced-out letters and repeated letters by Viterbi decoding of a noisy channel model.

Each character of a word can be kept, dropped, or substituted with a letter. The decoder picks the lowest-cost
candidate, where cost is the negative log-likelihood of the spelling (character model) plus that of the obfuscation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_segments,
    concat_ranges,
    mark_run_starts,
)
from tideline.llm.character_lm import (
    NUM_CONTEXTS,
    COST_PER_NAT,
    CharacterModel,
    decode_code_points,
    encode_symbols,
)
from tideline.llm.words import Words, split_words

# Candidate letters for each leetspeak digit or symbol.
_LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters used to space out a word: space, punctuation, the soft hyphen and zero-width characters.
_SEPARATORS = " .,-_*/~|\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Punctuation that may follow an ordinary word.
_TRAILING_PUNCTUATION = ".,;:!?)\"'"

# Channel costs in nats: once per obfuscated word, per substitution or drop, and per non-letter kept in a word.
_OBFUSCATION_COST = 7
_SUBSTITUTION_COST = 1.5
_DROP_COST = 1
_LITERAL_SYMBOL_COST = 3

# Arc order at each position: keep the character, drop it, then its leetspeak substitutions.
_LITERAL, _DROP = 0, 1
_LEET_LOOKUP = np.array(
    [[*map(ord, _LEET.get(chr(code), "").ljust(5, "\0"))] for code in range(128)],
    np.uint32,
)
_NO_ARC = -1
_EMPTY_CODE_POINT = np.uint32(0x110000)

# Longer words are decoded in chunks, and paths more than _BEAM nats worse than the best are pruned.
_CHUNK_LENGTH = 64
_CHUNKS_PER_BATCH = 1 << 13
_BEAM = 30
_COST_RANGE = 1 << 16


def deobfuscate_texts(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely decoding of each valid UTF-8 text, lowercased and single-spaced. Nulls become empty."""
    words = split_words(pc.utf8_lower(texts))
    is_continuation = _continues_spaced_word(words)
    ends = words.ends[~np.append(is_continuation[1:], False)[: len(is_continuation)]]
    spans = words.cut(words.starts[~is_continuation], ends).dictionary_encode()
    decoded = (
        _decode_words(spans.dictionary, model).view(pa.string()).take(spans.indices)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(~is_continuation)[words.bounds], decoded
        ),
        " ",
    )


def _continues_spaced_word(words: Words) -> np.ndarray:
    """Flag all but the first word in each run of three or more single characters separated by single spaces."""
    data = words.data
    starts = words.starts
    ends = words.ends
    first_char_end = (
        starts
        + 1
        + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")[data[starts]]
    )
    is_punctuation = np.isin(np.arange(256), list(_TRAILING_PUNCTUATION.encode()))
    is_single_char = first_char_end == ends
    can_end_run = is_single_char | (
        is_punctuation[data[first_char_end]] & is_punctuation[data[ends - 1]]
    )
    joins_previous = np.zeros(len(starts) + 1, bool)
    joins_previous[1:-1] = (
        is_single_char[:-1]
        & can_end_run[1:]
        & (starts[1:] - ends[:-1] == 1)
        & (data[ends[:-1]] == 0x20)
    )
    joins_previous[words.bounds] = False
    return (
        joins_previous & (np.roll(joins_previous, 1) | np.roll(joins_previous, -1))
    )[:-1]


def _decode_words(distinct_words: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the best decoding of each distinct word. Words with no letters or only one candidate are unchanged."""
    code_points, bounds = decode_code_points(distinct_words)
    word_lengths = np.diff(bounds)
    symbols = encode_symbols(code_points)
    word_idx = lengths_to_segment_ids(word_lengths)
    is_leet = np.isin(code_points, [*map(ord, _LEET)])
    non_punct_before = lengths_to_offsets(
        ~np.isin(code_points, [*map(ord, _TRAILING_PUNCTUATION)])
    )
    is_trailing_punct = non_punct_before[:-1] == non_punct_before[bounds[1:]][word_idx]
    is_separator = np.isin(code_points, [*map(ord, _SEPARATORS)])
    position = concat_ranges(0, word_lengths)
    repeats_across_gap = (
        (code_points == np.roll(code_points, 2))
        & np.roll(is_separator, 1)
        & (position >= 2)
    )
    is_repeat = (~mark_run_starts(code_points) | repeats_across_gap) & (
        (symbols > 0) | is_leet
    )
    can_drop = (is_repeat | is_separator) & (position >= 1) & ~is_trailing_punct
    has_literal_cost = (symbols == 0) & ~is_trailing_punct & (code_points != ord(" "))

    def any_per_word(mask: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(mask, bounds[:-1])

    ambiguous_idx = np.flatnonzero(
        any_per_word(symbols > 0) & any_per_word(is_leet | can_drop)
    )
    num_chunks = -(-word_lengths[ambiguous_idx] // _CHUNK_LENGTH)
    starts = np.repeat(
        bounds[ambiguous_idx], num_chunks
    ) + _CHUNK_LENGTH * concat_ranges(0, num_chunks)
    lengths = np.minimum(
        np.repeat(bounds[ambiguous_idx + 1], num_chunks) - starts, _CHUNK_LENGTH
    )
    decoded = code_points.copy()
    for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
        char_idx = concat_ranges(starts[batch_slice], lengths[batch_slice])
        substitutions = _LEET_LOOKUP[np.minimum(code_points[char_idx], 127)]
        outputs = np.column_stack(
            [
                code_points[char_idx],
                np.full(len(char_idx), _EMPTY_CODE_POINT),
                substitutions,
            ]
        )
        arc_symbols = np.column_stack(
            [
                symbols[char_idx],
                np.zeros(len(char_idx), np.int32),
                substitutions.astype(np.int32) % 32,
            ]
        )
        drop_costs = np.where(can_drop[char_idx], _DROP_COST, _NO_ARC)
        substitution_costs = np.where(substitutions, _SUBSTITUTION_COST, _NO_ARC)
        costs = (
            COST_PER_NAT
            * np.column_stack(
                [
                    has_literal_cost[char_idx] * _LITERAL_SYMBOL_COST,
                    drop_costs,
                    substitution_costs,
                ]
            )
        ).astype(np.int32)
        decoded[char_idx] = outputs[
            np.arange(len(char_idx)),
            find_best_arcs(arc_symbols, costs, lengths[batch_slice], model),
        ]

    keep_mask = decoded != _EMPTY_CODE_POINT
    data = np.frombuffer(
        decoded[keep_mask].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    return pack_segments(
        data,
        np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[
            lengths_to_offsets(keep_mask)[bounds]
        ],
    )


def find_best_arcs(
    symbols: np.ndarray, costs: np.ndarray, lengths: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the arc on the lowest-cost path at each position of consecutive lattices with the given ``lengths``.

    ``symbols`` and ``costs`` have a row per position and a column per arc; a negative cost means no arc.
    All lattices are decoded in lockstep. A path's state is its context and whether it has incurred the
    obfuscation cost. Only the lowest-cost path into each state is kept.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    lattice = np.arange(len(lengths))
    context = np.zeros_like(lattice)
    cost = np.zeros_like(lattice)
    is_obfuscated = np.zeros(len(lattice), bool)
    backpointers, active = [], lattice
    while len(active):
        position = starts[lattice[active]] + len(backpointers)
        row, arc = np.nonzero(costs[position] >= 0)
        parent, position = active[row], position[row]
        lattice, is_last = (
            lattice[parent],
            lengths[lattice[parent]] == len(backpointers) + 1,
        )
        next_context, lm_cost = model.advance(context[parent], symbols[position, arc])
        context = np.where(arc == _DROP, context[parent], next_context)
        is_first_edit = (arc != _LITERAL) & ~is_obfuscated[parent]
        cost = cost[parent] + costs[position, arc] + lm_cost * (arc != _DROP)
        cost += is_first_edit * (COST_PER_NAT * _OBFUSCATION_COST)
        is_obfuscated = (is_obfuscated[parent] | is_first_edit) & ~is_last
        context[is_last], end_cost = model.advance(
            context[is_last], np.zeros(is_last.sum(), np.int64)
        )
        cost[is_last] += end_cost

        state = (2 * lattice + is_obfuscated) * NUM_CONTEXTS + context
        order = np.argsort(state * _COST_RANGE + cost, kind="stable")
        order = order[mark_run_starts(state[order])]
        is_run_start = mark_run_starts(lattice[order])
        min_cost = np.minimum.reduceat(cost[order], np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
        order = order[cost[order] <= min_cost + COST_PER_NAT * _BEAM]
        lattice = lattice[order]
        context = context[order]
        cost = cost[order]
        is_obfuscated = is_obfuscated[order]
        backpointers.append(
            (parent[order], position[order], arc[order], np.flatnonzero(is_last[order]))
        )
        active = np.flatnonzero(~is_last[order])

    best_arcs = np.zeros(len(costs), np.int64)
    paths = np.empty(0, np.int64)
    for parent, position, arc, finished in reversed(backpointers):
        paths = np.concatenate([paths, finished])
        best_arcs[position[paths]] = arc[paths]
        paths = parent[paths]
    return best_arcs
