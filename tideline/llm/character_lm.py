"""A character 5-gram language model of the words in a corpus, with Witten-Bell smoothing.

The alphabet has 32 symbols: 0 is a word boundary, 1 to 26 are a to z, and all other letters share the last five.
A context encodes the last four symbols of the current word as a base-32 integer, so 0 is the start of a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, explode, expr, lit

from tideline.llm.arrays import (
    Batches,
    lengths_to_offsets,
    columns,
    split_batches_by_bytes,
    unpack_segments,
)
from tideline.llm.words import split_words

COST_PER_NAT = 8

_NUM_SYMBOLS = 32
_CONTEXT_LENGTH = 4
NUM_CONTEXTS = _NUM_SYMBOLS**_CONTEXT_LENGTH
# The model keeps only the most frequent contexts (4 MB in total); the rest back off to a shorter context.
_MAX_CONTEXTS = 2**16 - 1


@dataclass(frozen=True)
class CharacterModel:
    """``costs[rows[context], symbol]`` is the negative log probability of a symbol, in eighths of a nat."""

    rows: np.ndarray
    costs: np.ndarray

    def advance(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next context and the cost for each symbol. A repeated word boundary has zero cost."""
        costs = np.where(
            (contexts == 0) & (symbols == 0),
            0,
            self.costs[self.rows[contexts], symbols],
        )
        return (
            np.where(
                symbols == 0, 0, (contexts * _NUM_SYMBOLS + symbols) % NUM_CONTEXTS
            ),
            costs,
        )


def is_not_letter(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII bytes other than a to z."""
    return (data < 0x80) & (data - np.uint8(ord("a")) >= 26)


def decode_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 strings into a flat array of code points and the offsets of each string."""
    data, byte_offsets = unpack_segments(strings)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(data & 0xC0 != 0x80)[byte_offsets]


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map lowercase code points to model symbols."""
    lookup = np.bincount(code_points)
    for code in np.flatnonzero(lookup).tolist():
        is_letter = unicodedata.category(chr(code))[0] in "LM"
        lookup[code] = (
            code - ord("a") + 1
            if ord("a") <= code <= ord("z")
            else is_letter * (27 + code % 5)
        )
    return lookup.astype(np.int32)[code_points]


def train_character_model(df: DataFrame) -> CharacterModel:
    """Train on the 5-grams of each run of letters in the ``text`` column, which must be non-null, valid UTF-8."""

    def count_partition_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, size=2 << 20):
            yield from _count_ngrams(batch["text"]).to_batches()

    partial_counts = df.select("text").mapInArrow(
        count_partition_ngrams, "gram int, count long"
    )
    ngram_counts = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    # "reach" is the number of possible contexts of a given length; taking a longer context modulo it truncates it.
    modulus = explode(
        lit([_NUM_SYMBOLS**length for length in range(_CONTEXT_LENGTH + 1)])
    ).alias("reach")
    symbol_counts = [
        expr(f"sum(if(gram % {_NUM_SYMBOLS} = {symbol}, count, 0))")
        for symbol in range(_NUM_SYMBOLS)
    ]
    contexts = (
        ngram_counts.select("*", modulus)
        .groupBy("reach", expr(f"gram div {_NUM_SYMBOLS} % reach").alias("context"))
        .agg(F.sum("count").alias("total"), array(*symbol_counts).alias("counts"))
    )
    return _build_smoothed_model(
        contexts.orderBy(desc("total"), "reach", "context")
        .limit(_MAX_CONTEXTS)
        .toArrow()
    )


def _build_smoothed_model(top_contexts: pa.Table) -> CharacterModel:
    """Interpolate each context's counts with the next lower-order model, down to a uniform distribution."""
    moduli, contexts = columns(top_contexts, "reach", "context")
    counts = (
        top_contexts["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_SYMBOLS)
    )
    probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
    rows = np.zeros(1, np.uint16)
    for length in range(_CONTEXT_LENGTH + 1):
        rows = np.resize(rows, _NUM_SYMBOLS**length)
        length_mask = moduli == _NUM_SYMBOLS**length
        num_distinct_symbols = np.count_nonzero(
            counts[length_mask], axis=1, keepdims=True
        )
        smoothed_counts = (
            counts[length_mask]
            + num_distinct_symbols * probs[rows[contexts[length_mask]]]
        )
        rows[contexts[length_mask]] = len(probs) + np.arange(len(smoothed_counts))
        probs = np.concatenate(
            [probs, smoothed_counts / smoothed_counts.sum(1, keepdims=True)]
        )
    return CharacterModel(
        rows, np.minimum(np.rint(-COST_PER_NAT * np.log(probs)), 255).astype(np.uint8)
    )


def _count_ngrams(texts: pa.Array) -> pa.Table:
    words, word_counts = (
        split_words(pc.utf8_lower(texts), is_not_letter)
        .strings()
        .value_counts()
        .flatten()
    )
    code_points, offsets = decode_code_points(words)
    symbols = np.insert(encode_symbols(code_points), offsets[1:], 0)
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _CONTEXT_LENGTH + 1):
        lagged_symbols = np.roll(symbols, lag)
        in_word &= lagged_symbols > 0
        ngrams += in_word * lagged_symbols * _NUM_SYMBOLS**lag
    weighted = pa.table(
        {
            "gram": ngrams,
            "count": np.repeat(word_counts.to_numpy(), np.diff(offsets) + 1),
        }
    ).filter(ngrams > 0)
    totals = weighted.group_by("gram", use_threads=False).aggregate([("count", "sum")])
    return totals.select(["gram", "count_sum"]).rename_columns(["gram", "count"])
