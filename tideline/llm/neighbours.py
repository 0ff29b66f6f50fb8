"""Nearest-neighbour search by cosine similarity: build one HNSW graph per shard and merge the per-shard results.

Input rows have an integer ``vec_id`` and an ``embedding``. A vector is excluded if it is null, empty or zero, or has
a null or non-finite component. Only vectors of the same dimension are compared. Rows with a null id are dropped, and
the greatest vector is kept for each duplicate id. Other columns are ignored, and empty input gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tideline.llm.arrays import (
    Batches,
    lengths_to_segment_ids,
    concat_ranges,
    get_run_slices,
    rebatch_by_key,
)
from tideline.llm.frames import deduplicate_by_key, store
from tideline.llm.hnsw import build_graph, search_graph

_INDEX_SCHEMA = "shard int, width int, degree int, beam int, ids binary, id_bounds binary, vectors binary, neighbours binary"
_QUERIES_PER_BLOCK = 256

# Every query searches every shard, so shards are as large as a task can hold. They are made smaller only to
# reach _TARGET_PARALLELISM, down to _MIN_SHARD_ROWS rows.
_SHARD_BYTES = 64 << 20
_TARGET_PARALLELISM = 64
_MIN_SHARD_ROWS = 10_000


@dataclass(frozen=True)
class _Shard:
    """A decoded index row. Node ``n`` represents the identical vectors ``ids[id_bounds[n]:id_bounds[n + 1]]``."""

    ids: np.ndarray
    id_bounds: np.ndarray
    vectors: np.ndarray
    points: np.ndarray
    neighbours: np.ndarray
    degree: int
    beam: int


def build_index(
    vectors: DataFrame,
    shard_rows: int | None = None,
    degree: int = 16,
    beam: int = 100,
    recall: float = 0.98,
) -> DataFrame:
    """Hash-partition the vectors into shards and build each shard's HNSW graph in its own task.

    A shard has about ``shard_rows`` vectors, by default up to 64 MB. A node has ``degree`` neighbours, selected
    from ``beam`` candidates. Each shard tunes its search beam width to reach ``recall`` against brute force.

    Returns a materialised table with one row of flat arrays per shard and vector dimension, which can be saved and
    reloaded as Parquet. Identical vectors share a node, so duplicates cannot displace a node's other neighbours.
    """
    if degree < 2 or beam < 1:
        raise ValueError("need a degree of at least 2 and a positive beam")

    def build_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "width"):
            matrix = _to_scaled_matrix(batch)
            run_starts = np.flatnonzero(
                np.append(True, (matrix[1:] != matrix[:-1]).any(1))
            )
            neighbours, search_beam = build_graph(
                _l2_normalise(matrix[run_starts]), degree, beam, recall
            )
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "width": batch["width"][:1],
                    "degree": pa.array([degree], pa.int32()),
                    "beam": pa.array([search_beam], pa.int32()),
                    "ids": [batch["vec_id"].to_numpy().tobytes()],
                    "id_bounds": [np.append(run_starts, len(batch)).tobytes()],
                    "vectors": [matrix[run_starts].tobytes()],
                    "neighbours": [neighbours.tobytes()],
                }
            )

    num_shards = _estimate_shard_count(vectors, shard_rows, degree)
    sharded = _filter_valid_vectors(vectors).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    )
    shuffled = sharded.repartitionById(num_shards, "shard").sortWithinPartitions(
        "width", xxhash64("embedding"), "vec_id"
    )
    return store(shuffled.mapInArrow(build_shard, _INDEX_SCHEMA), "vector-index")


def search_index(
    index: DataFrame, queries: DataFrame, count: int, beam: int | None = None
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbours of each query, excluding the query's own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the cosine similarity of the original vectors
    in double precision. Ties go to the smaller id. If given, ``beam`` overrides each shard's tuned beam width.
    """

    def get_graph_candidates(shard: _Shard, block: np.ndarray) -> np.ndarray:
        beam_width = max(beam or shard.beam, 2 * count)
        return search_graph(
            shard.points,
            shard.neighbours,
            shard.degree,
            _l2_normalise(block),
            beam_width,
        )

    return _search_shards(index, queries, count, get_graph_candidates)


def scan_index(index: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Return the exact nearest neighbours by brute force, as ground truth for ``search_index``."""

    def get_all_candidates(shard: _Shard, block: np.ndarray) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(shard.points)), (len(block), len(shard.points))
        )

    return _search_shards(index, queries, count, get_all_candidates)


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``scan_index`` rows that ``search_index`` found, or 1 if the ground truth is empty."""
    hits = ground_truth.join(
        results.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        coalesce(try_divide(F.count("hit"), F.count("*")), lit(1.0))
    ).first()[0]


def _estimate_shard_count(
    vectors: DataFrame, shard_rows: int | None, degree: int
) -> int:
    num_rows, num_components = vectors.agg(
        F.count("*"), zeroifnull(F.sum(array_size("embedding")))
    ).first()
    if shard_rows:
        return max(1, math.ceil(num_rows / shard_rows))
    index_bytes = 8 * (num_components + num_rows * (degree + 2))
    return math.ceil(
        max(
            1,
            index_bytes / _SHARD_BYTES,
            min(num_rows / _MIN_SHARD_ROWS, _TARGET_PARALLELISM),
        )
    )


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    get_candidates: Callable[[_Shard, np.ndarray], np.ndarray],
) -> DataFrame:
    """Stream all query blocks through each shard, loading it once per task, and merge the top results per query."""

    def build_query_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in get_run_slices(batch["width"]):
                for start in range(run.start, run.stop, _QUERIES_PER_BLOCK):
                    block = batch[start : min(start + _QUERIES_PER_BLOCK, run.stop)]
                    ids = block["vec_id"].to_numpy().tobytes()
                    matrix = _to_scaled_matrix(block).tobytes()
                    yield pa.record_batch(
                        {"width": block["width"][:1], "ids": [ids], "vectors": [matrix]}
                    )

    def search_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        shard = None
        for (row,) in (
            batch.slice(i, 1).to_pylist()
            for batch in batches
            for i in range(len(batch))
        ):
            ids = np.frombuffer(row["ids"], np.int64)
            matrix = np.frombuffer(row["vectors"]).reshape(-1, row["width"])
            if row["degree"]:
                id_bounds = np.frombuffer(row["id_bounds"], np.int64)
                neighbours = np.frombuffer(row["neighbours"], np.int32)
                shard = _Shard(
                    ids,
                    id_bounds,
                    matrix,
                    _l2_normalise(matrix),
                    neighbours,
                    row["degree"],
                    row["beam"],
                )
            elif shard and shard.vectors.shape[1] == row["width"]:
                yield _rerank_candidates(
                    shard, ids, matrix, get_candidates(shard, matrix), count
                )

    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    sorted_queries = _filter_valid_vectors(queries).sortWithinPartitions("width")
    blocks = sorted_queries.mapInArrow(
        build_query_blocks, "width int, ids binary, vectors binary"
    )
    replicated_blocks = blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    shard_results = (
        index.unionByName(replicated_blocks, allowMissingColumns=True)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("width", asc_nulls_last("degree"))
        .mapInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= count)


def _rerank_candidates(
    shard: _Shard,
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Score the candidate nodes exactly, expand them to vector ids, and return the top ``count`` per query."""
    best_ids, best_scores = [], []
    for query_id, query, nodes in zip(query_ids, queries, candidates):
        nodes = nodes[nodes >= 0]
        vectors = shard.vectors[nodes]
        cosines = (vectors * query).sum(1) / (
            np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum())
        )
        id_counts = np.minimum(
            shard.id_bounds[nodes + 1] - shard.id_bounds[nodes], count + 1
        )
        vec_ids = shard.ids[concat_ranges(shard.id_bounds[nodes], id_counts)]
        scores = np.repeat(cosines, id_counts)
        order = np.lexsort((vec_ids, -scores))
        order = order[vec_ids[order] != query_id][:count]
        best_ids.append(vec_ids[order])
        best_scores.append(scores[order])
    repeated_ids = query_ids[lengths_to_segment_ids(np.array(list(map(len, best_ids))))]
    return pa.record_batch(
        {
            "query_id": repeated_ids,
            "vec_id": np.hstack(best_ids),
            "score": np.hstack(best_scores),
        }
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    deduped = deduplicate_by_key(df, "vec_id", "embedding")
    return deduped.filter(is_finite & is_nonzero).withColumn("width", size("embedding"))


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack same-dimension vectors, scaling each by a power of two, which is exact and keeps their squares in range."""
    matrix = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
