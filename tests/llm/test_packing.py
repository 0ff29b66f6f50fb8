"""Test tokenization against the reference tokenizer and sequence packing against naive best-fit."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, values
from tideline.llm import tokenizing
from tideline.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from tideline.llm.tokenizing import Encoder

_WHITESPACE_CHARS = " \t\n\r\x0b\x1c\x85\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
_NON_WHITESPACE_CHARS = "aZ7.,!?-\0\N{LATIN SMALL LETTER E WITH ACUTE}\N{MULTIPLICATION SIGN}\N{DIVISION SIGN}\N{GRINNING FACE}"
_TOKEN_FRAGMENTS = [" ", " the", "'s", "'", "ll", "<|endoftext|>", "<|end"]
_fragment_strategy = (
    st.sampled_from([*_WHITESPACE_CHARS, *_NON_WHITESPACE_CHARS, *_TOKEN_FRAGMENTS])
    | st.characters()
)


def _get_tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = _get_tokenizer_path(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def _assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def _get_sequence_lengths(placements: list[tuple], capacity: int) -> list[int]:
    """Return sequence lengths from sorted (sequence_id, offset, length) rows, asserting no gaps or overflow."""
    sequence_lengths = []
    for _, chunks in groupby(placements, itemgetter(0)):
        _, offsets, lengths = zip(*chunks)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= capacity
    return sequence_lengths


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(st.lists(_fragment_strategy, max_size=25).map("".join), max_size=4)
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    _assert_same_ids(
        *encoders, [text.encode(errors="replace").decode() for text in texts]
    )


def test_token_ids_are_correct_after_cache_eviction(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 10_000)
    for seed in (1, 1, 2, 1):
        _assert_same_ids(*encoders, [" ".join(generate_words(Random(seed), 600))])


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = {}
    for index, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_best_fit(lengths, 20))
    ):
        best_load = max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == bin_loads.get(bin_id, 0) == best_load
        assert bin_id in bin_loads or bin_id == index
        bin_loads[bin_id] = offset + length


def test_packing_preserves_all_tokens_and_splits_only_long_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (14, 15, 16, 31, 32)),
        "<|endoftext|>",
    ]
    rows = [*enumerate(texts), (4, "one"), (4, "another text"), (None, "no id")]
    tokenizer = Tokenizer.from_file(str(_get_tokenizer_path()))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids) % 16 or 16, len(ids) + 1, 16)])
        ):
            expected[
                doc_id, chunk_index, start, end - start, ids[start:end].tobytes()
            ] += 1

    packed_df = pack_chunks(
        tokenize_and_chunk(
            with_conflicting_columns(corpus(spark, rows)),
            str(_get_tokenizer_path()),
            16,
            2,
        ),
        16,
    )
    assert (
        Counter(values(packed_df, "doc_id", "piece", "start", "length", "ids"))
        == expected
    )
    sequence_lengths = _get_sequence_lengths(
        values(packed_df, "sequence_id", "offset", "length"), 16
    )
    sequences = values(assemble_sequences(packed_df), "sequence_id", "lengths", "ids")
    assert [sum(lengths) for _, lengths, _ in sequences] == sequence_lengths
    sorted_chunks = values(packed_df, "sequence_id", "offset", "ids")
    assert b"".join(ids for *_, ids in sequences) == b"".join(
        ids for *_, ids in sorted_chunks
    )


@pytest.mark.parametrize(("longest", "slack"), [(3, 1.12), (60, 1.04), (100, 1.08)])
def test_merging_underfull_bins_gives_near_optimal_sequence_count(
    spark, longest, slack
):
    rng = Random(1)
    chunks = [(item, rng.randint(1, longest), "replaced") for item in range(4_000)]
    packed_df = pack_chunks(
        make_df(spark, "item long, length long, offset string", chunks),
        100,
        group_size=150,
        fan_in=4,
    )
    assert values(packed_df, "item", "length") == [chunk[:2] for chunk in chunks]
    sequence_lengths = _get_sequence_lengths(
        values(packed_df, "sequence_id", "offset", "length"), 100
    )
    assert len(sequence_lengths) <= slack * math.ceil(sum(sequence_lengths) / 100)


def test_bins_merge_across_groups_when_they_fit(spark):
    packed_df = pack_chunks(
        spark.range(90).selectExpr("1 AS length"), 100, group_size=10, fan_in=3
    )
    assert _get_sequence_lengths(
        values(packed_df, "sequence_id", "offset", "length"), 100
    ) == [90]


def test_packing_terminates_when_bins_cannot_merge(spark):
    packed_df = pack_chunks(
        spark.range(60).selectExpr("6 AS length"), 10, group_size=10
    )
    assert (
        _get_sequence_lengths(values(packed_df, "sequence_id", "offset", "length"), 10)
        == [6] * 60
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(make_df(spark, "length long", [(length,)]), 10)
