"""Predefined reports. Each runs one operator with production settings on a full table in a data directory.

Where a result can be expressed in SQL, the equivalent DuckDB query is stored next to this file as ``<query>.sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2

from tideline.llm.chosen_path import ChosenPath
from tideline.llm.class_lm import score_documents, train_class_model
from tideline.llm.exact_dedup import exact_duplicates
from tideline.llm.line_dedup import apply_bitmaps, keep_bitmaps
from tideline.llm.near_dedup import near_duplicates
from tideline.llm.neighbours import build_index, search_index
from tideline.llm.packing import pack_chunks
from tideline.llm.passages import repeated_passages
from tideline.llm.recipe import (
    LANGUAGE_MODEL_FOLD,
    SEQUENCE_TOKENS,
    TOXICITY_FOLD,
    in_fold,
    read_corpus_table,
    build_toxicity_model,
    build_training_chunks,
    compute_mixture_word_counts,
)
from tideline.llm.toxicity import score_toxicity
from tideline.llm.warc import read_warc, write_warc
from tideline.sources.scratch import scratch_path


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of at least 50 words that exactly or nearly duplicate text in a document with a smaller id."""
    return repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each vector whose id is divisible by 50, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), count=5
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based language model trained with one of seven folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    scores = score_documents(docs, train_class_model(docs.filter(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component, linking at Jaccard similarity >= 0.85."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), ChosenPath(threshold=0.85)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id and size of its exact-duplicate group, ignoring whitespace."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC and read the records back. Duplicates of at least 100 bytes become revisit records."""
    folder = folder or scratch_path(spark, "archive")
    write_warc(
        read_corpus_table(spark, data_dir, "pages"), folder, min_revisit_bytes=100
    )
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained with one of five label folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, build_toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", in_fold(*TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    return compute_mixture_word_counts(read_corpus_table(spark, data_dir, "documents"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, returning line counts and a SHA-256 of each cleaned text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = apply_bitmaps(docs, keep_bitmaps(docs, min_documents=10, min_length=1))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and the checksum of its token ids."""
    chunks = build_training_chunks(read_corpus_table(spark, data_dir, "documents"))
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
