"""Small synthetic corpora and reference implementations for testing the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "size",
    "key",
    "row",
    "count",
    "score",
    "kept",
    "salt",
    "hash",
    "length",
    "offset",
    "copies",
    "a.b",
]

# Tiny Arrow batches force runs of equal keys to span batch boundaries.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "One  two\tTHREE\n",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE} a\N{NO-BREAK SPACE}b \N{GRINNING FACE}",
    "nul\0byte \0 \x1c \x85 \N{LINE SEPARATOR}",
    "x" * 70_000,
]


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough that separate calls should never share a shingle."""
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def replace_words(
    rng: Random, words: Sequence[str], positions: Iterable[int]
) -> list[str]:
    """Return a copy of ``words`` with random replacements at ``positions``."""
    replaced_positions = set(positions)
    return [
        generate_words(rng, 1)[0] if i in replaced_positions else word
        for i, word in enumerate(words)
    ]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def get_shingles(words: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[lit(None).cast("map<int, int>").alias(name) for name in CONFLICTING_COLUMNS],
    )


def corpus(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[tuple]
) -> DataFrame:
    """Build a randomly ordered DataFrame of up to three partitions from an id-to-text mapping or (id, text) pairs."""
    pairs = list(texts.items() if isinstance(texts, Mapping) else texts)
    Random(0).shuffle(pairs)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, pair)) for pair in pairs], schema
    )
    return spark.createDataFrame(table).coalesce(3)


def make_dirty_corpus(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a corpus with noise that must not affect results: exact and null-text duplicates, null ids and conflicting columns."""
    sample = list(texts.items())[::3]
    dirty_rows = [
        *sample,
        *((doc_id, None) for doc_id, _ in sample),
        *((None, text) for _, text in sample),
    ]
    return with_conflicting_columns(corpus(spark, [*texts.items(), *dirty_rows]))


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dicts indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
