"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the ``documents`` and ``labels`` tables. Each stage consumes the full output of the previous
one, and all but the last preserve the input schema, including extra columns. The first four stages drop rows with a
null ``doc_id`` and treat rows with the same ``doc_id`` as one document. Null text is treated as an empty string,
nulls in other columns are passed through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, try_divide

from tideline.llm.chosen_path import ChosenPath
from tideline.llm.exact_dedup import exact_duplicates
from tideline.llm.frames import (
    filter_documents,
    deduplicate_by_key,
    replicate_documents,
    save,
)
from tideline.llm.near_dedup import near_duplicates
from tideline.llm.packing import assemble_sequences, pack_chunks
from tideline.llm.recipe import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    build_toxicity_model,
    build_training_chunks,
    compute_mixture_word_counts,
)
from tideline.llm.toxicity import toxicity
from tideline.session import build_session
from tideline.sources.scratch import scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity score, computed on deobfuscated text, is below 0.5."""
    return deduplicate_by_key(docs, "doc_id", "text").filter(
        toxicity("text", build_toxicity_model(docs, data_dir)) < 0.5
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. One empty document is retained."""
    return filter_documents(docs, exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component at similarity >= 0.8. All texts without words are retained."""
    return filter_documents(
        docs,
        near_duplicates(docs, ChosenPath(threshold=0.8, shingle_words=5)).filter(
            "kept"
        ),
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Emit zero to three copies of each document to match the source mixture. Documents without words are dropped.

    Texts are never truncated, so the copy that crosses a source's target is included if at least half is sampled.
    """
    copies = F.round(try_divide("taken", "size")).alias("copies")
    return replicate_documents(
        docs, compute_mixture_word_counts(docs).select("doc_id", copies)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequences. Return one row per chunk, with its token ids."""
    return pack_chunks(
        build_training_chunks(docs).withColumn("ids_crc32", crc32("ids")),
        SEQUENCE_TOKENS,
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope():
            docs = save(stage(spark, docs, data_dir), path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new Parquet table for the sequences")
    args = parser.parse_args()
    with scratch_scope():
        assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
