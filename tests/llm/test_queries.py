"""Test the built-in report queries on the shared test tables and on empty tables."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import words_of
from tests.support import assert_tables_equal, data_dir, run_sql
from tideline.llm import queries
from tideline.plans import get_sql_definition

QUERIES_WITH_SQL = [
    "archived_pages",
    "boilerplate_lines",
    "exact_duplicate_groups",
    "near_duplicate_groups",
]
QUERIES_WITHOUT_SQL = [
    "copied_passages",
    "language_model_scores",
    "nearest_embeddings",
    "packed_sequences",
    "source_mix",
    "toxic_documents",
]


def _read_table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet")


def _run_query(query, spark, scale: str = "sf0.01") -> list[dict]:
    return query(spark, data_dir(scale)).toArrow().to_pylist()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name):
    query = getattr(queries, name)
    input_dir = data_dir("sf0.01")
    assert_tables_equal(
        query(spark, input_dir), run_sql(input_dir, get_sql_definition(query))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    for table in ("documents", "embeddings", "labels", "pages"):
        pq.write_table(
            _read_table(table).schema.empty_table(), tmp_path / f"{table}.parquet"
        )
    assert getattr(queries, name)(spark, str(tmp_path)).toArrow().num_rows == 0


def test_copied_passages_cover_all_exact_duplicates(spark):
    spans = _run_query(queries.copied_passages, spark)
    covered = {
        (span["doc_id"], position)
        for span in spans
        for position in range(span["start_word"], span["end_word"])
    }
    first_doc_ids = {}
    for doc in _read_table("documents").sort_by("doc_id").to_pylist():
        doc_id = doc["doc_id"]
        words = words_of(doc["text"])
        for start in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(hash(tuple(words[start : start + 50])), doc_id)
                != doc_id
            ):
                assert {(doc_id, start), (doc_id, start + 49)} <= covered
    assert all(
        span["source_doc_id"] < span["doc_id"] and span["similarity"] >= 0.8
        for span in spans
    )


def test_nearest_embeddings_have_high_recall(spark):
    table = _read_table("embeddings", "sf0.1")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_ids = ids[np.argsort(2 * np.eye(len(ids)) - vectors @ vectors.T)[:, :5]]
    expected = {
        (query_id, vec_id)
        for query_id, neighbors in zip(ids, nearest_ids)
        for vec_id in neighbors
        if query_id % 50 == 0
    }
    actual = {
        (row["query_id"], row["vec_id"])
        for row in _run_query(queries.nearest_embeddings, spark, "sf0.1")
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.97 * len(expected)


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows = _run_query(queries.language_model_scores, spark)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2)
        for row in rows
    )
    assert rows[0]["train_tokens"] == sum(
        row["n_tokens"] for row in rows if not row["held_out"]
    )
    held_out = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in held_out) > 0.9 * sum(
        row["base_score"] for row in held_out
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in _read_table("labels", "sf0.1").to_pylist()
    }
    predictions = _run_query(queries.toxic_documents, spark, "sf0.1")
    rows = [row for row in predictions if row["held_out"] and row["doc_id"] in labels]
    assert np.mean([row["predicted"] for row in rows if labels[row["doc_id"]]]) > 0.85
    assert (
        np.mean([row["predicted"] for row in rows if not labels[row["doc_id"]]]) < 0.01
    )


def test_packed_sequence_count_is_near_optimal(spark):
    rows = _run_query(queries.packed_sequences, spark)
    min_sequences = math.ceil(sum(row["length"] for row in rows) / 1024)
    assert (
        min_sequences
        <= len({row["sequence_id"] for row in rows})
        <= 1.02 * min_sequences
    )
