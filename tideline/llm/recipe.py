"""Production settings shared by the reports and the corpus pipeline."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit

from tideline.llm.frames import create_small_df
from tideline.llm.mixing import (
    allocate_word_budget,
    compute_document_sizes,
    mix_sources,
    collect_source_sizes,
)
from tideline.llm.packing import tokenize_and_chunk
from tideline.llm.toxicity import ToxicityModel, train_toxicity_model

# For each model: (fold held out for evaluation, number of folds).
LANGUAGE_MODEL_FOLD = (2, 7)
TOXICITY_FOLD = (0, 5)

# Sampling weights, cycled over the sources in name order, and the maximum number of epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

# Tokenizer file name, end-of-document token id, and training sequence length.
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` belongs to ``fold``, using the CRC-32 of its decimal string modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs, labels.filter(~in_fold(*TOXICITY_FOLD)))


def compute_mixture_word_counts(docs: DataFrame) -> DataFrame:
    """Build a corpus-sized mixture and count the words sampled from each document, including repeats.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (the source's word budget), ``taken`` and ``source``.
    """
    doc_sizes = compute_document_sizes(docs)
    source_sizes = collect_source_sizes(doc_sizes)
    weights = dict(zip(source_sizes, cycle(SOURCE_WEIGHTS)))
    targets = allocate_word_budget(
        source_sizes, weights, sum(source_sizes.values()), MAX_EPOCHS
    )
    sampled_counts = (
        mix_sources(doc_sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("length").alias("taken"))
    )
    source_rows = [(name, size, targets[name]) for name, size in source_sizes.items()]
    sources = create_small_df(
        docs.sparkSession, source_rows, "name string, source_size long, target double"
    )
    return (
        doc_sizes.join(sampled_counts, "doc_id", "left")
        .join(broadcast(sources), col("source").eqNullSafe(col("name")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and chunk ``docs``. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(docs, tokenizer_file, SEQUENCE_TOKENS, EOS_TOKEN_ID)
