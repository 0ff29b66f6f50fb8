"""Encode texts as token ids using a ``tokenizers`` file, with a per-task cache of encoded words."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tideline.llm.arrays import (
    lengths_to_offsets,
    find_first_indices,
    pack_segments,
    unpack_segments,
)
from tideline.llm.words import is_space

_REMEMBERED_BYTES = 8 << 20
_WORDS_PER_CALL = 256
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


class Encoder:
    """Batch encoder whose token ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE never merges across pre-tokenizer boundaries. Texts are therefore split into words at
    a subset of those boundaries, and previously seen words are looked up in a cache, which is about ten
    times faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_splitting(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level token strings use one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. ``texts`` must be non-null, valid UTF-8."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, text_offsets = unpack_segments(texts)
        is_boundary = np.append(_find_safe_boundaries(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_segments(data, boundaries).dictionary_encode()
        cache_idx = self._remember(words.dictionary)[words.indices.to_numpy()]
        token_ids, word_offsets = unpack_segments(
            self._word_ids.take(cache_idx), np.uint32
        )
        return token_ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._words = self._word_ids = pa.array([], pa.binary())
        cache_idx = np.full(len(words), -1)
        input_idx = find_first_indices(self._words, words)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(new_words)]
        )
        return cache_idx

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids. Words are concatenated only where the tokenizer always splits."""
        data, offsets = unpack_segments(words)
        is_group_start = ~_find_safe_boundaries(data)[offsets[:-1]]
        is_group_start[::_WORDS_PER_CALL] = True
        token_ids, _ = self._encode_whole(
            pack_segments(data, offsets[np.append(is_group_start, True)])
        )
        return pack_segments(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        token_ids = [
            encoding.ids
            for encoding in encode(
                texts.cast(pa.string()).to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(token_ids), np.uint32
        ), lengths_to_offsets(np.fromiter(map(len, token_ids), np.int64))


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer is guaranteed to split.

    These are whitespace after a visible character, and punctuation (``.,;:!?``) after a letter or digit.
    Non-ASCII spaces have the UTF-8 lead byte C2 or E1 to E3, so such characters are not treated as visible.
    All characters with lead byte C3 are letters, except the multiplication (97) and division (B7) signs.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    positions = np.flatnonzero(is_space(data) | _IS_PUNCTUATION[data])
    third_last = padded[positions]
    second_last = padded[positions + 1]
    last = padded[positions + 2]
    may_be_space = (second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))
    follows_visible = np.where(last < 0x80, last > 0x20, ~may_be_space)
    follows_alnum = _IS_ALPHANUMERIC[last] | (
        (second_last == 0xC3) & (last != 0x97) & (last != 0xB7)
    )
    is_boundary = np.zeros(len(data), bool)
    is_boundary[positions] = np.where(
        _IS_PUNCTUATION[data[positions]], follows_alnum, follows_visible
    )
    return is_boundary


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE whose token ids are unaffected by splitting at ``_find_safe_boundaries``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or not isinstance(model, models.BPE)
    ):
        return False
    preserves_added_tokens = all(
        token.content.isascii()
        and not (token.lstrip or token.rstrip or token.single_word)
        and not _find_safe_boundaries(
            np.frombuffer(token.content.encode(), np.uint8)
        ).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_all_bytes = all(
        tokenizer.token_to_id(symbol) is not None for symbol in pre_tokenizer.alphabet()
    )
    has_unsupported_options = (
        pre_tokenizer.add_prefix_space
        or model.dropout
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    )
    return (
        pre_tokenizer.use_regex
        and preserves_added_tokens
        and has_all_bytes
        and not has_unsupported_options
    )
