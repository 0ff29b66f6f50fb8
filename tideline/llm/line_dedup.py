"""Line deduplication: find lines shared by many documents and record the lines to keep as bitmaps instead of text."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    posexplode,
    size,
    struct,
)

from tideline.llm.arrays import Batches, split_batches_by_bytes
from tideline.llm.frames import store, stores_only_its_result, prepare_texts
from tideline.llm.occurrences import find_shared_occurrences


@stores_only_its_result
def keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Compute the lines to keep per document, as ``doc_id``, ``n_lines``, ``n_dropped`` and a compressed ``bitmap``.

    Texts are split on line feeds. A line's key is the line with surrounding whitespace stripped and
    A-Z lowercased. If a key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents, all its occurrences are dropped. With ``keep_first``, the first
    occurrence by document and position is retained.

    A null or empty text counts as one empty line. Repeats within a document count as one document.
    Rows are deduplicated by id and null ids are dropped. Other columns are ignored, and empty input
    gives an empty result. Only 128-bit hashes and positions are shuffled, regardless of text length.
    """

    def hash_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            keys = [
                _hash_lines(text, min_length)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "keys": pa.array(keys, pa.list_(pa.binary())),
                }
            )

    @arrow_udf("binary")
    def build_bitmap(line_counts: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.array(
            map(encode_bitmap, line_counts.to_pylist(), positions.to_pylist()),
            pa.binary(),
        )

    hashed = store(
        prepare_texts(docs).mapInArrow(hash_lines, "doc_id long, keys array<binary>"),
        "line-keys",
    )
    lines = hashed.select("doc_id", posexplode("keys").alias("position", "key")).filter(
        "key IS NOT NULL"
    )
    duplicate_lines = find_shared_occurrences(lines, min_documents)
    if keep_first:
        duplicate_lines = duplicate_lines.filter(
            struct("doc_id", "position") != col("first")
        )
    dropped_by_doc = duplicate_lines.groupBy("doc_id").agg(
        collect_list("position").alias("dropped")
    )
    line_counts = hashed.select("doc_id", size("keys").cast("long").alias("n_lines"))
    dropped = coalesce("dropped", array())
    return line_counts.join(dropped_by_doc, "doc_id", "left").select(
        "doc_id",
        "n_lines",
        size(dropped).cast("long").alias("n_dropped"),
        build_bitmap("n_lines", dropped).alias("bitmap"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``, the retained lines joined by line feeds."""

    def filter_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            pairs = zip(
                batch["text"].cast(pa.binary()).to_pylist(), batch["bitmap"].to_pylist()
            )
            filtered_texts = [
                b"\n".join(compress(text.split(b"\n"), decode_bitmap(bitmap)))
                for text, bitmap in pairs
            ]
            counts = batch.select(["doc_id", "n_lines", "n_dropped"])
            yield counts.append_column(
                "text", pa.array(filtered_texts, pa.binary()).view(pa.string())
            )

    schema = "doc_id long, n_lines long, n_dropped long, text string"
    return prepare_texts(docs).join(bitmaps, "doc_id").mapInArrow(filter_lines, schema)


def encode_bitmap(line_count: int, dropped: list[int]) -> bytes:
    """Encode one bit per line (1 = keep), most significant bit first, and compress the result as raw DEFLATE."""
    keep_mask = np.ones(line_count, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask), wbits=-9)


def decode_bitmap(bitmap: bytes) -> list[int]:
    """Decode a bitmap into one flag per line (1 = keep, 0 = drop), zero-padded to a multiple of eight."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, wbits=-9), np.uint8)
    ).tolist()


def _hash_lines(text: bytes, min_length: int) -> list[bytes | None]:
    """Return the hash of each line's key, or None if it is too short. The ``bytes`` methods only normalise ASCII."""
    keys = (line.strip() for line in text.lower().split(b"\n"))
    return [
        (
            xxhash.xxh3_128_digest(key)
            if len(key.decode(errors="replace")) >= min_length
            else None
        )
        for key in keys
    ]
