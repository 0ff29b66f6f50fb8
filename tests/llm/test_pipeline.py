"""Per-stage and end-to-end tests for the corpus pipeline. The toxic text is synthetic test data."""

from __future__ import annotations

import sys
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import replace_words, generate_words, with_conflicting_columns
from tests.support import make_df, values

DOCUMENTS_SCHEMA = "lang string, doc_id long, text string, source string"
STAGES = dict(corpus_pipeline.STAGES)
TOXIC = {*range(100, 130), 200}
EXACT_COPIES = {201, 204}
NEAR_COPIES = {202}
WITHOUT_WORDS = {203, 204, 205}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    words = {doc_id: generate_words(rng, 100) for doc_id in range(130)}
    words |= {doc_id: [*words[doc_id], "idiot"] for doc_id in range(100, 130)}
    words |= {
        200: ["you", "1d10t"],
        201: [" \n".join(words[1])],
        202: replace_words(rng, words[2], [30, 70]),
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    texts |= {203: None, 204: "", 205: " ", 206: "x" * 100_000}
    return [
        (None, doc_id, text, None if doc_id < 50 else "b" if doc_id < 80 else "a")
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [*rows, *rows[::9], ("en", None, "no id", "a")]
    )
    with_conflicting_columns(docs_df).coalesce(2).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id >= 100)) for doc_id in range(130)],
    )
    labels_df.coalesce(1).write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def _count_doc_ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in values(df, "doc_id"))


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("toxicity", TOXIC),
        ("exact_dedup", EXACT_COPIES),
        ("near_dedup", NEAR_COPIES | {201}),
    ],
)
def test_filter_stage_drops_only_expected_rows_and_preserves_columns(
    spark, folder, rows, stage, dropped
):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    filtered_df = STAGES[stage](spark, docs_df, folder)
    assert filtered_df.dtypes == docs_df.dtypes
    assert values(filtered_df, "lang", "doc_id", "text", "source") == [
        row for row in rows if row[1] not in dropped
    ]


def test_mixing_upsamples_and_downsamples_whole_documents(spark, folder, rows):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").filter(
        "doc_id IS NULL OR doc_id NOT BETWEEN 100 AND 202"
    )
    mixed_df = STAGES["mixing"](spark, docs_df, folder)
    assert mixed_df.dtypes == docs_df.dtypes
    actual = values(mixed_df, "lang", "doc_id", "text", "source")
    assert set(actual) <= {row for row in rows if row[1] not in WITHOUT_WORDS}
    assert Counter(source for _, doc_id, _, source in actual if doc_id < 100) == {
        "a": 60,
        "b": 27,
        None: 13,
    }


def test_packing_includes_every_row(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert _count_doc_ids(
        STAGES["packing"](spark, docs_df, folder).filter("piece = 0")
    ) == _count_doc_ids(docs_df)


@pytest.mark.parametrize("stage", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, stage):
    assert (
        STAGES[stage](spark, make_df(spark, DOCUMENTS_SCHEMA, []), folder)
        .toArrow()
        .num_rows
        == 0
    )


def test_cli_writes_sequences_for_documents_passing_all_stages(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        sys, "argv", ["corpus_pipeline.py", folder, str(tmp_path / "sequences")]
    )
    corpus_pipeline.main()
    sequences = pq.read_table(tmp_path / "sequences").to_pylist()
    assert all(
        len(row["ids"]) == 4 * sum(row["lengths"]) <= 4 * 1024 for row in sequences
    )
    chunk_counts = Counter(doc_id for row in sequences for doc_id in row["doc_ids"])
    assert not chunk_counts.keys() & {
        None,
        *TOXIC,
        *EXACT_COPIES,
        *NEAR_COPIES,
        *WITHOUT_WORDS,
    }
    assert [chunk_counts[doc_id] for doc_id in range(80, 100)] == [3] * 20
    assert sum(chunk_counts[doc_id] for doc_id in range(50)) == 13
