"""Test source mixing: budget allocation, schedule balance and block layout."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, groupby
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, values
from tideline.llm import mixing
from tideline.llm.mixing import (
    allocate_word_budget,
    mix_sources,
    build_source_schedule,
    collect_source_sizes,
)
from tideline.llm.recipe import compute_mixture_word_counts

SIZES_SCHEMA = "doc_id long, source string, size long"


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1, max_size=8)
)
def test_budget_allocation_matches_iterative_redistribution_of_excess(sources):
    sizes, weights = map(np.array, zip(*sources))
    targets = sizes.sum() * weights / weights.sum()
    while (excess := np.maximum(targets - 3 * sizes, 0).sum()) > 1e-9:
        below_cap = targets < 3 * sizes
        targets = np.where(
            below_cap, targets + excess * weights / weights[below_cap].sum(), 3 * sizes
        )
    names = list(map(str, range(len(sources))))
    actual = allocate_word_budget(
        dict(zip(names, sizes.tolist())),
        dict(zip(names, weights.tolist())),
        int(sizes.sum()),
        3,
    )
    assert list(actual.values()) == pytest.approx(targets, abs=1e-6)


def test_unweighted_sources_get_zero_budget_and_negative_weights_raise():
    assert allocate_word_budget(
        {"a": 10, "b": 10, None: 10}, {"a": 1, "b": 0}, 100, 2
    ) == {"a": 20, "b": 0, None: 0}
    with pytest.raises(ValueError):
        allocate_word_budget({"a": 10}, {"a": -1}, 100, 2)


def test_every_schedule_prefix_approximates_source_weights(spark):
    counts = [5_000, 0, 2_000, 1_000, 3]
    slots, sources, blocks = np.array(
        values(build_source_schedule(spark, counts), "slot", "source_no", "block")
    ).T
    assert slots.tolist() == list(range(sum(counts)))
    for source_no, count in enumerate(counts):
        assert blocks[sources == source_no].tolist() == list(range(count))
        assert (
            np.abs(
                np.cumsum(sources == source_no) - (slots + 1) * count / sum(counts)
            ).max()
            < 5
        )


def test_mixing_fills_blocks_and_completes_epochs_regardless_of_partitioning(spark):
    rng = Random(1)
    names = ["hot", "hot", "small", None, "unused"]
    rows = [
        (doc_id, rng.choice(names), rng.choice([0, 1, 7, 16, 90]))
        for doc_id in range(300)
    ]
    sizes_df = make_df(spark, SIZES_SCHEMA, rows)
    targets = {"hot": 1000.4, "small": 3000, None: 16, "absent": 50}
    mixed = values(mix_sources(sizes_df, targets, block_size=16))
    assert values(mix_sources(sizes_df.repartition(5), targets, block_size=16)) == mixed
    assert values(mix_sources(sizes_df, targets, block_size=16, seed=1)) != mixed

    block_sizes = {source: [] for source in targets}
    words_read = Counter()
    for expected_slot, (slot, segments) in enumerate(groupby(mixed, itemgetter(0))):
        _, offsets, sources, epochs, doc_ids, starts, lengths = zip(*segments)
        assert (slot, len(set(sources)), list(offsets)) == (
            expected_slot,
            1,
            [0, *accumulate(lengths[:-1])],
        )
        block_sizes[sources[0]].append(sum(lengths))
        for epoch, doc_id, start, length in zip(epochs, doc_ids, starts, lengths):
            assert (start, rows[doc_id][1]) == (words_read[doc_id, epoch], sources[0])
            words_read[doc_id, epoch] += length
    assert block_sizes == {
        "hot": [16] * 62 + [8],
        "small": [16] * 187 + [8],
        None: [16],
        "absent": [],
    }
    assert (
        sum(length != rows[doc_id][2] for (doc_id, _), length in words_read.items())
        <= 3
    )
    assert all(
        words_read[doc_id, 0] == size
        for doc_id, source, size in rows
        if source == "small"
    )


def test_sampled_word_counts_match_source_targets(spark):
    names = ["", "B", "a", "\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}", None]
    text_source_pairs = [
        (None, "B"),
        *((text, "a") for text in EDGE_CASE_TEXTS),
        ("w " * 30_000, ""),
    ]
    text_source_pairs += [("w " * 100, name) for name in names[3:] for _ in range(80)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(text_source_pairs)]
    docs = make_df(
        spark,
        "doc_id long, text string, source string",
        [*rows, *rows[::7], (None, "no id", "a")],
    )
    actual = collect_by_key(compute_mixture_word_counts(with_conflicting_columns(docs)))
    assert {doc_id: row["size"] for doc_id, row in actual.items()} == {
        row[0]: len(words_of(row[1])) for row in rows
    }
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in actual.values())

    small_source_size = sum(len(words_of(text)) for text in EDGE_CASE_TEXTS)
    words_per_weight = (54_000 + small_source_size - 3 * small_source_size) / (
        5 + 5 + 2 + 1
    )
    for name, target in zip(
        names,
        [
            5 * words_per_weight,
            0,
            3 * small_source_size,
            5 * words_per_weight,
            2 * words_per_weight,
            words_per_weight,
        ],
    ):
        source_rows = [row for row in actual.values() if row["source"] == name]
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sum(row["size"] for row in source_rows),
            pytest.approx(target),
        )
        assert sum(row["taken"] for row in source_rows) == round(target)


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        collect_source_sizes(
            make_df(spark, SIZES_SCHEMA, [(1, "a", 1), (2, "b", 1), (3, None, 1)])
        )
