"""Test the helpers shared by the corpus operators."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SMALL_BATCH_CONF,
    get_shingles,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, settings, values
from tideline.llm.arrays import split_batches_by_bytes, rebatch_by_key
from tideline.llm.components import find_connected_components
from tideline.llm.frames import (
    deduplicate_by_key,
    salted_join,
    with_exclusive_prefix_sum,
)
from tideline.llm.occurrences import find_shared_occurrences
from tideline.llm.words import split_words

_texts_strategy = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS[:-1])
    | st.text("aAb \n\x0b\0\N{EURO SIGN}", max_size=60),
    max_size=6,
)


@given(_texts_strategy)
def test_split_words_matches_regex_and_hashes_are_one_to_one(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [word.decode() for word in words.strings().to_pylist()]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


@given(_texts_strategy, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, bounds = split_words(pa.array(texts, pa.string())).shingles(width)
    hash_sets = [set(hashes[start:end]) for start, end in pairwise(bounds)]
    shingle_sets = [get_shingles(words_of(text), width) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_by_key_keeps_equal_keys_in_one_batch(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for batch in rebatched for key in batch] == sorted(keys)
    assert all(previous[-1] != current[0] for previous, current in pairwise(rebatched))


def test_batches_split_after_first_text_exceeding_byte_limit():
    batch = pa.record_batch({"text": ["ab", None, "c" * 30, "d", "e"]})
    assert [
        len(chunk) for chunk in split_batches_by_bytes([batch, batch[:0]], size=10)
    ] == [3, 2]


def test_deduplicate_by_key_is_independent_of_row_order(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "x"),
        (1, "b", "y"),
        (1, None, "z"),
        (2, None, None),
        (None, "c", "x"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        docs = with_conflicting_columns(
            make_df(spark, "doc_id long, text string, lang string", ordered_rows)
        )
        deduped_df = deduplicate_by_key(docs, "doc_id", "text")
        assert deduped_df.columns == docs.columns
        assert values(deduped_df, "doc_id", "text", "lang") == [
            (1, "b", "y"),
            (2, None, None),
        ]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id < 8000, -1, id div 2) AS key"
    )
    counts_df = skewed_df.groupBy("key").agg(count("*").alias("size"))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "8"}):
        joined = values(
            salted_join(skewed_df, counts_df, "key").select(
                "doc_id", "size", spark_partition_id()
            )
        )
    assert [row[:2] for row in joined] == [
        (doc_id, 8000 if doc_id < 8000 else 2) for doc_id in range(9_000)
    ]
    assert max(Counter(partition_id for *_, partition_id in joined).values()) < 2_500


def test_prefix_sum_accumulates_across_buckets(spark):
    df = spark.range(40).selectExpr("id", "id % 2 AS key", "id div 7 AS bucket")
    prefix_sums = dict(
        values(
            with_exclusive_prefix_sum(df, "before", col("id"), "key", ["id"]),
            "id",
            "before",
        )
    )
    for key in (0, 1):
        assert [prefix_sums[row_id] for row_id in range(key, 40, 2)] == [
            0,
            *accumulate(range(key, 38, 2)),
        ]


def test_shared_occurrences_are_independent_of_batch_and_partition_boundaries(spark):
    rng = Random(3)
    rows = [
        (min(rng.randrange(90), 60), rng.randrange(5), position)
        for position in range(500)
    ]
    rows += [(99, 1, position) for position in range(30)]
    expected = [
        (*row, *min(other[1:] for other in rows if other[0] == row[0]))
        for row in sorted(rows)
        if len({other[1] for other in rows if other[0] == row[0]}) >= 4
    ]
    with settings(
        spark,
        SMALL_BATCH_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        shared_df = find_shared_occurrences(
            make_df(spark, "key long, doc_id long, position int", rows), min_documents=4
        )
    assert (
        values(shared_df, "key", "doc_id", "position", "first.doc_id", "first.position")
        == expected
    )


def test_connected_components_resolve_chains_and_stars_to_min_id(spark):
    chain = np.random.default_rng(1).permutation(np.arange(-20, 40)).tolist()
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (500, leaf) for leaf in range(100, 400)
    ]
    roots = dict(
        values(
            find_connected_components(
                make_df(spark, "doc_id long, root long", edges * 2)
            )
        )
    )
    assert roots == dict.fromkeys(range(-19, 40), -20) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
