"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from tideline.llm.frames import salted_join, store


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each id to the minimum id of its component, given edges from a ``doc_id`` to a smaller ``root``.

    Returns one edge for every id that is not itself the minimum. The number of iterations is logarithmic
    in the size of the largest component, and no step collects all neighbours of an id in a single task.
    """
    edges = store(edges.select("doc_id", "root").distinct(), "links")
    while True:
        symmetric_edges = edges.toDF("id", "other").union(
            edges.select("root", "doc_id")
        )
        neighbour_stats = store(
            _aggregate_neighbours(symmetric_edges), "neighbourhoods"
        )
        if neighbour_stats.filter("least < id AND size > 1").isEmpty():
            return edges
        larger_neighbours = salted_join(
            symmetric_edges.filter("other > id"), neighbour_stats, "id", ["other"]
        )
        large_stars = store(
            larger_neighbours.select("other", "least").toDF("id", "other").distinct(),
            "large-stars",
        )
        large_star_stats = store(_aggregate_neighbours(large_stars), "neighbourhoods")
        smaller_neighbours = salted_join(
            large_stars, large_star_stats, "id", ["other"]
        ).filter("other != least")
        small_stars = smaller_neighbours.select("other", "least").union(
            large_star_stats.select("id", "least")
        )
        edges = store(small_stars.toDF("doc_id", "root").distinct(), "links")


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """For each ``id``, return its degree (``size``) and the minimum of itself and its neighbours (``least``)."""
    return edges.groupBy("id").agg(
        least(F.min("other"), "id").alias("least"), count("*").alias("size")
    )
