"""Test exact deduplication against a dict-based reference implementation."""

from __future__ import annotations

import hashlib
import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_dirty_corpus
from tests.support import values
from tideline.llm.exact_dedup import exact_duplicates


def _expected(texts: dict) -> list[tuple]:
    normalized = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for doc_id, text in sorted(texts.items())
    }
    groups = {
        text: [doc_id for doc_id in normalized if normalized[doc_id] == text]
        for text in set(normalized.values())
    }
    return sorted(
        (
            doc_id,
            group[0],
            len(group),
            doc_id == group[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for doc_id in group
    )


def test_normalization_only_collapses_whitespace(spark):
    variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n b",
        " a b",
        "a b ",
        "a b\n",
        "A b",
        "a\N{NO-BREAK SPACE}b",
        "ab",
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                " " * 50_000,
                *["hot text"] * 400,
            ],
            start=-5,
        )
    )
    assert values(exact_duplicates(make_dirty_corpus(spark, texts))) == _expected(texts)


@pytest.mark.parametrize(("hash_bytes", "different"), [(0, 3), (1, 60)])
def test_hash_collisions_do_not_merge_distinct_texts(spark, hash_bytes, different):
    texts = {
        doc_id: f"text {doc_id % different}" for doc_id in range(2 * different - 1)
    }
    assert values(exact_duplicates(corpus(spark, texts), hash_bytes)) == _expected(
        texts
    )
