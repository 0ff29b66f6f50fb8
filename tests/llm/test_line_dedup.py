"""Test line deduplication against a count-based reference implementation."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SMALL_BATCH_CONF,
    corpus,
    make_dirty_corpus,
    lowercase_ascii,
)
from tests.support import settings, values
from tideline.llm.line_dedup import (
    apply_bitmaps,
    decode_bitmap,
    encode_bitmap,
    keep_bitmaps,
)


def _normalize_line(line: str) -> str:
    return lowercase_ascii(line).strip(" \t\n\x0b\x0c\r")


def _expected(
    texts: dict, min_documents: int, min_length: int, keep_first: bool
) -> list[tuple]:
    lines_by_doc = {
        doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())
    }
    doc_freq = Counter(
        key
        for lines in lines_by_doc.values()
        for key in set(map(_normalize_line, lines))
    )
    seen = set()
    rows = []
    for doc_id, lines in lines_by_doc.items():
        retained_lines = []
        for line, key in zip(lines, map(_normalize_line, lines)):
            if (
                len(key) < min_length
                or doc_freq[key] < min_documents
                or (keep_first and key not in seen)
            ):
                retained_lines.append(line)
            seen.add(key)
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return rows


@pytest.mark.parametrize("rule", [(10, 1, False), (2, 2, True), (1, 0, True)])
def test_line_dedup_matches_reference(spark, rule):
    rng = Random(5)
    accents = [
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}",
    ]
    line_pool = [
        "Menu",
        " menu\r",
        "\tMENU\x0b",
        "menu\N{NO-BREAK SPACE}",
        "",
        " ",
        *accents,
    ]
    line_pool += [f"line {i}" for i in range(25)]
    random_texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(1, 12))) for _ in range(60)
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *random_texts, "only here\n" * 300]))
    docs = make_dirty_corpus(spark, texts)
    with settings(spark, SMALL_BATCH_CONF):
        assert values(apply_bitmaps(docs, keep_bitmaps(docs, *rule))) == _expected(
            texts, *rule
        )


def test_threshold_counts_documents_not_occurrences(spark):
    docs = corpus(spark, {**dict.fromkeys(range(9), "ten\nnine\nnine"), 9: "Ten"})
    expected = [*((doc_id, 3, 1, "nine\nnine") for doc_id in range(9)), (9, 1, 1, "")]
    assert values(apply_bitmaps(docs, keep_bitmaps(docs))) == expected


@given(st.lists(st.booleans(), min_size=1))
def test_bitmap_round_trips(keep_mask):
    bitmap = encode_bitmap(
        len(keep_mask),
        [position for position, keep in enumerate(keep_mask) if not keep],
    )
    assert decode_bitmap(bitmap)[: len(keep_mask)] == keep_mask


def test_million_line_bitmap_is_compact():
    assert len(encode_bitmap(10**6, [5, 500_000])) < 300
