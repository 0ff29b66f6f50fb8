"""Test duplicate passage detection against brute-force search and compact windows against sliding minima."""

from __future__ import annotations

from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SMALL_BATCH_CONF,
    corpus,
    make_dirty_corpus,
    replace_words,
    generate_words,
    get_shingles,
    words_of,
)
from tests.support import settings, values
from tideline.llm.compact_windows import CompactWindows
from tideline.llm.frames import store
from tideline.llm.passages import remove_passages, repeated_passages


def _to_texts(documents: list[list[str]]) -> dict[int, str]:
    return {doc_id: " ".join(words) for doc_id, words in enumerate(documents)}


def _get_covered_positions(spans: list[tuple]) -> set[tuple[int, int]]:
    return {
        (doc_id, position)
        for doc_id, start, end, *_ in spans
        for position in range(start, end)
    }


def _find_exact_match_positions(texts: dict, length: int) -> set[tuple[int, int]]:
    first_doc_ids, spans = {}, []
    for doc_id, words in sorted(
        (doc_id, words_of(text)) for doc_id, text in texts.items()
    ):
        for start in range(len(words) - length + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + length]), doc_id)
                != doc_id
            ):
                spans.append((doc_id, start, start + length))
    return _get_covered_positions(spans)


def _find_docs_with_similar_passages(documents: list[list[str]]) -> set[int]:
    """Return IDs of documents with a passage similar to one in an earlier document, checking all overlapping pairs."""
    doc_shingles = [get_shingles(words) for words in documents]
    passages = [
        [get_shingles(words[start : start + 50]) for start in range(len(words) - 49)]
        for words in documents
    ]
    return {
        later
        for earlier, later in combinations(range(len(documents)), 2)
        if len(doc_shingles[earlier] & doc_shingles[later]) >= 0.8 * 46
        and any(
            len(left & right) >= 0.8 * len(left | right)
            for left in passages[earlier]
            for right in passages[later]
        )
    }


def _find_near_match_positions(documents: list[list[str]]) -> set[tuple[int, int]]:
    """Return positions in runs of 50+ words that match a single earlier document, comparing all passage pairs."""
    shingles = [
        [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        for words in documents
    ]
    passages = [
        [
            set(doc_shingles[start : start + 46])
            for start in range(len(doc_shingles) - 45)
        ]
        for doc_shingles in shingles
    ]
    spans = []
    for earlier, later in combinations(range(len(documents)), 2):
        matched = np.zeros(len(documents[later]) + 1, bool)
        for (start, passage), source in product(
            enumerate(passages[later]), passages[earlier]
        ):
            if len(passage & source) >= 0.8 * len(passage | source):
                shared_positions = [
                    position
                    for position in range(start, start + 46)
                    if shingles[later][position] in source
                ]
                matched[shared_positions[0] : shared_positions[-1] + 5] = True
        runs = np.flatnonzero(np.diff(matched, prepend=False)).reshape(-1, 2)
        spans += [
            (later, run_start, run_end)
            for run_start, run_end in runs
            if run_end - run_start >= 50
        ]
    return _get_covered_positions(spans)


@pytest.mark.parametrize("vocabulary", [1, 3, 10**4])
def test_windows_cover_each_passage_once_and_identical_passages_share_keys(vocabulary):
    rng = Random(1)
    search = CompactWindows(min_words=12, shingle_words=3, hashes=2, min_shared=1)
    words = [f"{rng.randrange(vocabulary):04d}" for _ in range(400)]
    batch = pa.record_batch(
        {
            "doc_id": [0, 1, 2],
            "text": [" ".join(words), "too short", " ".join(words[100:300])],
        }
    )
    for windows in search.cut([batch]):
        window_by_passage = {}
        for row in windows.to_pylist():
            assert row["end"] == row["last"] + 12 * 5 - 1
            for start in range(row["position"] // 5, row["last"] // 5 + 1):
                assert window_by_passage.setdefault((row["doc_id"], start), row) is row
        assert sorted(window_by_passage) == [
            *((0, start) for start in range(389)),
            *((2, start) for start in range(189)),
        ]
        assert all(
            window_by_passage[2, start]["key"]
            == window_by_passage[0, 100 + start]["key"]
            for start in range(189)
        )
        assert len(windows) < 0.3 * len(window_by_passage)


def test_finds_injected_duplicates_with_exact_word_offsets(spark):
    rng = Random(2)
    passage = generate_words(rng, 200)
    intra_doc_passage = generate_words(rng, 60)
    long_doc = generate_words(rng, 40_000)
    documents = [
        generate_words(rng, 30) + passage + generate_words(rng, 30),
        generate_words(rng, 7)
        + [word.upper() + "\n" for word in passage[20:70]]
        + generate_words(rng, 9),
        generate_words(rng, 7) + passage[20:69] + generate_words(rng, 9),
        generate_words(rng, 3) + replace_words(rng, passage, [60, 130]),
        replace_words(rng, passage, range(0, 200, 10)),
        intra_doc_passage + intra_doc_passage + intra_doc_passage,
        long_doc,
        generate_words(rng, 40_000) + long_doc[-80:],
    ]
    texts = _to_texts(documents) | dict(enumerate(EDGE_CASE_TEXTS * 2, start=100))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        spans = values(repeated_passages(make_dirty_corpus(spark, texts)))
    assert spans == [
        (1, 7, 57, 0, 1.0),
        (3, 3, 203, 0, 41 / 51),
        (7, 40_000, 40_080, 6, 1.0),
    ]


def test_earlier_fragments_do_not_mask_exact_duplicates(spark):
    rng = Random(3)
    passage = generate_words(rng, 60)
    fragments = [
        generate_words(rng, 60) + passage[start : start + 12] + generate_words(rng, 60)
        for start in [*range(49)] * 4
    ]
    docs_with_passage = [
        generate_words(rng, 20) + passage + generate_words(rng, 20) for _ in range(300)
    ]
    spans = values(
        repeated_passages(corpus(spark, _to_texts(fragments + docs_with_passage)))
    )
    assert spans == [(doc_id, 20, 80, 196, 1.0) for doc_id in range(197, 496)]


def test_earlier_phrases_do_not_mask_near_duplicates(spark):
    rng, phrases, originals, copies = Random(5), [], [], []
    for index in range(30):
        passage, position = generate_words(rng, 70), rng.randrange(25, 45)
        phrases += [
            generate_words(rng, 25)
            + passage[start : start + 12]
            + generate_words(rng, 25)
            for start in range(59)
        ]
        num_removed, num_added = [(1, 1), (1, 0), (0, 1)][index % 3]
        edited = (
            passage[:position]
            + generate_words(rng, num_added)
            + passage[position + num_removed :]
        )
        originals.append(generate_words(rng, 20) + passage + generate_words(rng, 20))
        copies.append(generate_words(rng, index) + edited + generate_words(rng, 10))
    spans = values(
        repeated_passages(corpus(spark, _to_texts(phrases + originals + copies)))
    )
    source_copy_pairs = enumerate(copies, start=len(phrases))
    assert [span[:4] for span in spans] == [
        (source_id + 30, source_id - len(phrases), len(copy) - 10, source_id)
        for source_id, copy in source_copy_pairs
    ]
    assert all(0.8 <= span[4] < 1 for span in spans)


def test_earlier_boilerplate_does_not_mask_near_duplicates(spark):
    rng = Random(6)
    fragments = []
    originals = []
    copies = []
    for length in [25, 30, 35, 40] * 5:
        passage = generate_words(rng, 60)
        for start in [*range(0, 61 - length, 5)] * 3:
            fragments.append(
                generate_words(rng, 30)
                + passage[start : start + length]
                + generate_words(rng, 30)
            )
        originals.append(generate_words(rng, 20) + passage + generate_words(rng, 20))
        copies.append(
            generate_words(rng, 10)
            + replace_words(rng, passage, [30])
            + generate_words(rng, 10)
        )
    documents = fragments + originals + copies
    spans = values(repeated_passages(corpus(spark, _to_texts(documents))))
    assert spans == [
        (source_id + 20, 10, 70, source_id, 41 / 51)
        for source_id in range(len(fragments), len(fragments) + 20)
    ]
    assert {span[0] for span in spans} == _find_docs_with_similar_passages(documents)


def test_masked_near_duplicate_merges_with_adjacent_exact_duplicate(spark):
    rng = Random(8)
    exact_passage = generate_words(rng, 55)
    passage = generate_words(rng, 60)
    fragments = [
        generate_words(rng, 30) + passage[start : start + 40] + generate_words(rng, 30)
        for start in range(0, 21, 5)
    ]
    documents = [
        exact_passage,
        *fragments,
        passage,
        exact_passage + replace_words(rng, passage, [30]),
    ]
    assert values(repeated_passages(corpus(spark, _to_texts(documents)))) == [
        (7, 0, 115, 0, 41 / 51)
    ]


def test_finds_near_duplicate_among_many_candidates_just_below_threshold(spark):
    rng = Random(7)
    passage = generate_words(rng, 50)
    # Each near miss is duplicated so that it has no unique shingles and remains a candidate for verification.
    near_misses = [
        generate_words(rng, 6) + passage[3:47] + generate_words(rng, 6)
        for _ in range(60)
    ]
    prefix_suffix_docs = [
        generate_words(rng, 6) + part + generate_words(rng, 6)
        for part in (passage[:44], passage[6:])
    ]
    documents = [
        *(prefix_suffix_docs + near_misses) * 2,
        passage,
        replace_words(rng, passage, [25]),
    ]
    spans = values(repeated_passages(corpus(spark, _to_texts(documents))))
    assert spans[-1] == (len(documents) - 1, 0, 50, len(documents) - 2, 41 / 51)


def test_documents_sharing_a_passage_are_not_compared_pairwise(spark, monkeypatch):
    def store_spy(df, label):
        stored_df = store(df, label)
        if label == "candidates":
            candidate_counts.append(stored_df.filter("source_id IS NOT NULL").count())
        return stored_df

    monkeypatch.setattr("tideline.llm.passages.store", store_spy)
    rng, candidate_counts = Random(9), []
    passage = generate_words(rng, 60)
    prefixes = [generate_words(rng, 20) for _ in range(200)]
    # Each prefix also precedes the start of the passage in an earlier document, but that overlap is too short to match.
    fragments = [
        generate_words(rng, 30) + prefix + passage[:25] + generate_words(rng, 30)
        for prefix in prefixes
    ]
    docs_with_passage = [
        prefix + passage + generate_words(rng, 20) for prefix in prefixes
    ]
    spans = values(
        repeated_passages(corpus(spark, _to_texts(fragments + docs_with_passage)))
    )
    assert spans == [(doc_id, 20, 80, 200, 1.0) for doc_id in range(201, 400)]
    assert sum(candidate_counts) < 10 * len(docs_with_passage)


def test_variants_with_shared_edits_match_brute_force_coverage(spark):
    rng, variants = Random(10), []
    original = generate_words(rng, 80)
    replacements = generate_words(rng, 80)
    for _ in range(40):
        edit_positions = rng.sample(range(80), 3)
        variants.append(
            [
                (replacements if position in edit_positions else original)[position]
                for position in range(80)
            ]
        )
    spans = values(
        repeated_passages(
            corpus(spark, _to_texts(variants)), CompactWindows(min_shared=1)
        )
    )
    assert _get_covered_positions(spans) == _find_near_match_positions(variants)


def test_repeated_phrase_in_source_does_not_misalign_near_duplicate():
    rng = Random(11)
    passage = generate_words(rng, 50)
    text = " ".join(replace_words(rng, passage, [25]))
    source = " ".join(passage[:5] + generate_words(rng, 20) + passage)
    candidate = {
        "position": 0,
        "end": len(text),
        "source_id": 0,
        "excerpt": source.encode(),
    }
    spans, _ = CompactWindows().verify(
        [pa.record_batch({"doc_id": [1], "text": [text], "candidates": [[candidate]]})]
    )
    assert [tuple(span.values()) for span in spans.to_pylist()] == [
        (1, 0, 50, 0, 41 / 51, None)
    ]


def test_covers_all_exact_duplicates_without_false_positives(spark):
    rng = Random(4)
    search = CompactWindows(min_words=16, shingle_words=2, threshold=0.75)
    documents = []
    for _ in range(40):
        words = []
        for _ in range(4):
            source = rng.choice(
                [
                    *documents,
                    generate_words(rng, 40),
                    generate_words(rng, 40),
                    ["la", "di"] * 20,
                ]
            )
            start = rng.randrange(len(source))
            words += replace_words(
                rng, source[start : start + rng.randrange(5, 40)], [rng.randrange(60)]
            )
        documents.append(words)
    with settings(spark, SMALL_BATCH_CONF):
        spans = values(repeated_passages(corpus(spark, _to_texts(documents)), search))
    covered = _get_covered_positions(spans)
    assert len(covered) == sum(end - start for _, start, end, *_ in spans)
    assert covered > _find_exact_match_positions(_to_texts(documents), 16)

    positions = [
        (doc_id, start)
        for doc_id, words in enumerate(documents)
        for start in range(len(words) - 15)
    ]
    shingle_sets = [
        get_shingles(documents[doc_id][start : start + 16], 2)
        for doc_id, start in positions
    ]
    incidence = np.array(
        [
            [shingle in shingles for shingles in shingle_sets]
            for shingle in set().union(*shingle_sets)
        ],
        np.float32,
    )
    intersections = incidence.T @ incidence
    sizes = incidence.sum(0)
    doc_ids = np.array(positions)[:, 0]
    has_source = (
        (intersections >= 0.75 * (sizes + sizes[:, None] - intersections))
        & (doc_ids < doc_ids[:, None])
    ).any(1)
    assert covered <= _get_covered_positions(
        [
            (doc_id, start, start + 16)
            for doc_id, start in np.array(positions)[has_source]
        ]
    )


def test_remove_passages_preserves_remaining_text(spark):
    docs_df = corpus(spark, {1: " One two\nthree  Four five", 2: "a b", 3: None})
    spans_df = spark.createDataFrame(
        [(1, 4, 5), (1, 1, 3)], "doc_id long, start_word long, end_word long"
    )
    assert values(remove_passages(docs_df, spans_df)) == [
        (1, " One Four "),
        (2, "a b"),
        (3, ""),
    ]
