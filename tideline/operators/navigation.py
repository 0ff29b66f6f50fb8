"""Clickstream navigation analysis: page transitions and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from tideline.operators.filters import filter_not_null
from tideline.operators.ordering import EVENT_ORDER
from tideline.operators.scans import following
from tideline.operators.slicing import slice_events
from tideline.sources.scratch import materialize

_ITERATIONS_PER_JOB = 7
_MIN_TOLERANCE = 1e-12


def with_next_click(clicks: DataFrame) -> DataFrame:
    """Add each user's ``next_url`` and ``next_time``, if any, after dropping clicks with a null user, URL or time."""
    valid_clicks = filter_not_null(clicks, "user_id", "url", "event_time").select(
        "seq", "user_id", "url", "event_time"
    )
    click_pairs = slice_events(valid_clicks, EVENT_ORDER, ["user_id"]).scan(
        next=following(struct("url", "event_time"))
    )
    return click_pairs.selectExpr(
        *valid_clicks.columns, "next.url AS next_url", "next.event_time AS next_time"
    )


def page_rank(
    click_pairs: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_lane: int = 1_000_000,
) -> DataFrame:
    """Compute each ``url``'s PageRank ``score`` from :func:`with_next_click` output, weighting transitions equally.

    Every page gets one unit of teleport mass, so its unnormalized rank (``arrivals``) is 1 plus the contributions
    of other pages. Iteration stops when no page's relative change exceeds ``tolerance``. The ranks are
    materialized every few iterations to truncate lineage.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must be between 0 and 1, got {damping}")
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"tolerance must be at least {_MIN_TOLERANCE}, got {tolerance}"
        )
    transitions = materialize(
        click_pairs.groupBy("url", "next_url").agg(count("*").alias("moves")), "moves"
    )
    vertices = materialize(
        _build_vertices(transitions, damping, links_per_lane), "pages"
    )
    edges = materialize(_build_edges(transitions, vertices), "links")
    is_salted = not vertices.filter("lanes > 1").isEmpty()

    ranks = vertices.select(
        "page",
        "lanes",
        "jumping",
        col("clicks").alias("arrivals"),
        lit(0).alias("before"),
    )
    while True:
        # Rescaling to balance outgoing and incoming teleport mass removes the slowest-decaying error term.
        max_change, scale = ranks.selectExpr(
            "max(abs(1 - before / arrivals))", "1 / avg(arrivals * jumping)"
        ).first()
        if max_change is None or max_change <= tolerance:
            break
        ranks = ranks.withColumn("arrivals", col("arrivals") * scale)
        for _ in range(_ITERATIONS_PER_JOB):
            ranks = _propagate_ranks(ranks, edges, is_salted)
        ranks = materialize(ranks, "arrivals")

    visits = vertices.join(ranks, "page").selectExpr("url", "arrivals * stay AS visits")
    return visits.select(
        "url", (col("visits") / visits.agg(F.sum("visits")).scalar()).alias("score")
    )


def _build_vertices(
    transitions: DataFrame, damping: float, links_per_lane: int
) -> DataFrame:
    """Build one vertex per ``url``, with a ``page`` ID and its transition probabilities.

    Self-loops (reloads) are summed in closed form because iterating over them slows convergence: each arrival
    yields ``stay`` visits. It then takes each outgoing transition with probability ``per_move``, or teleports
    with probability ``jumping``. Pages with many edges are salted into ``lanes`` buckets to avoid join skew.
    """
    totals = transitions.groupBy("url").agg(
        F.sum("moves").alias("clicks"),
        expr("sum(moves) FILTER (WHERE next_url IS NOT NULL)").alias("exits"),
        expr("sum(if(next_url = url, moves, 0))").alias("reloads"),
        ceil(count("*") / links_per_lane).alias("lanes"),
    )
    exits, reloads = col("exits"), col("reloads")
    transition_prob = damping / (exits - damping * reloads)
    return totals.withColumns(
        {
            "page": monotonically_increasing_id(),
            "per_move": transition_prob,
            "stay": 1 + zeroifnull(transition_prob * reloads),
            "jumping": 1 - zeroifnull(transition_prob * (exits - reloads)),
        }
    )


def _build_edges(transitions: DataFrame, vertices: DataFrame) -> DataFrame:
    """Build edges weighted by ``share``, the fraction of a page's rank contributed to each ``target``.

    Every page also gets a zero-weight self-loop, which carries its own columns into the next iteration.
    """
    targets = vertices.selectExpr("url AS next_url", "page AS target")
    out_edges = (
        transitions.filter("url != next_url")
        .join(vertices, "url")
        .join(targets, "next_url")
    )
    weighted_edges = out_edges.selectExpr(
        "page",
        "pmod(xxhash64(target), lanes) AS lane",
        "target",
        "moves * per_move AS share",
    )
    return weighted_edges.unionByName(
        vertices.selectExpr("page", "0L AS lane", "page AS target", "0D AS share")
    )


def _propagate_ranks(ranks: DataFrame, edges: DataFrame, is_salted: bool) -> DataFrame:
    """Run one iteration. Without salting it needs one shuffle, as the join reuses the last iteration's partitioning."""
    if is_salted:
        ranks = ranks.withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
    # Use a sort-merge join: broadcasting the edges would limit parallelism to the small rank table's few partitions.
    contributions = ranks.join(
        edges.hint("merge"), ["page", "lane"] if is_salted else ["page"]
    )
    vertex_columns = {"lanes": "lanes", "jumping": "jumping", "before": "arrivals"}
    vertex_aggs = [
        expr(f"max({column}) FILTER (WHERE page = target) AS {name}")
        for name, column in vertex_columns.items()
    ]
    return contributions.groupBy(col("target").alias("page")).agg(
        *vertex_aggs, expr("1 + sum(arrivals * share) AS arrivals")
    )
