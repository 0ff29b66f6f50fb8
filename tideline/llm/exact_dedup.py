"""Exact deduplication: group by a content hash, then compare bytes so that a collision cannot drop a document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    nullif,
    regexp_replace,
    sha2,
    substring,
    unhex,
)

from tideline.llm.frames import (
    salted_join,
    store,
    stores_only_its_result,
    prepare_texts,
)


@stores_only_its_result
def exact_duplicates(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of whitespace to a single space.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text). Null and empty texts form one group; a
    whitespace-only text normalises to a single space. Rows with a null id are dropped and the rest are
    deduplicated by id. Other columns are ignored; empty input returns no rows.

    Documents are grouped by the first ``hash_bytes`` of the digest, without their texts. Only those that
    share a hash are then compared in full, with a salted join spreading large groups across tasks.
    """
    texts = prepare_texts(docs)
    digests = store(
        texts.select("doc_id", sha2(_normalise_whitespace(), 256).alias("text_sha256")),
        "digests",
    )
    hashes = digests.select(
        "doc_id", unhex(substring("text_sha256", 1, 2 * hash_bytes)).alias("hash")
    )
    shared_hashes = store(
        hashes.groupBy("hash").agg(count("*").alias("size")).filter("size > 1"),
        "shared-hashes",
    )
    candidates = salted_join(hashes, shared_hashes, "hash").join(texts, "doc_id")
    assignments = _resolve_hash_collisions(
        store(
            candidates.select("doc_id", "hash", _normalise_whitespace().alias("text")),
            "suspects",
        )
    )
    group_sizes = store(
        assignments.groupBy("keep_id").agg(count("*").alias("size")), "group-sizes"
    )
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(
        salted_join(assignments, group_sizes, "keep_id"), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _normalise_whitespace() -> Column:
    # The pattern skips single spaces, by far the most common case, to avoid needless replacements.
    return regexp_replace("text", r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Assign each candidate a ``keep_id``, regrouping those whose text differs from the first with the same hash."""
    resolved_dfs = []
    while True:
        canonical_docs = candidates.groupBy("hash").agg(
            F.min("doc_id").alias("keep_id"),
            min_by("text", "doc_id").alias("kept_text"),
            count("*").alias("size"),
        )
        joined = salted_join(candidates, store(canonical_docs, "first-texts"), "hash")
        mismatched_text = nullif(col("text"), col("kept_text")).alias("text")
        compared = store(
            joined.select("doc_id", "hash", "keep_id", mismatched_text), "compared"
        )
        resolved_dfs.append(compared.filter("text IS NULL").select("doc_id", "keep_id"))
        candidates = compared.filter("text IS NOT NULL").drop("keep_id")
        if candidates.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
