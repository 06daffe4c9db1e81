"""Connected components of a graph given as a table of edges.

Alternating large-star and small-star steps (Kiveris et al., 2014) re-hang every
vertex on a smaller neighbour until each component is a star around its least
vertex.  The number of edges never grows, a step needs two aggregations and two
joins, and long chains shrink by half and more each round.  A vertex with very many
edges is only met as a join key, where adaptive execution splits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglift.sinks.tables import checkpointed


def _state(edges: DataFrame) -> tuple:
    """Differs whenever the set of edges does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of an edge ``(src, dst)``.

    The component is named by its least vertex.  Edges with a null end are
    left out; a vertex whose only edge leads to itself is its own component.
    Rounds go on until nothing changes.
    """
    known = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    vertices = checkpointed(known.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    stars, state = vertices.where("u != v"), None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(down, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = checkpointed(small.unionByName(down.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    alone = vertices.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()
    return alone.join(stars.select(F.col("u").alias("vertex"), F.col("v").alias("component")), "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component"))
