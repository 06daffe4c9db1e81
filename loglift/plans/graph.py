"""Graph views of site-to-site traffic: connected components and hub rank.

Both are iterative DataFrame jobs over the aggregated edge list (one row per
site pair, not per record).  Each round is a join and an aggregation; the
lineage is cut with reliable checkpoints in the shared checkpoint folder so
a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.layouts import LOCAL
from loglift.operators.components import connected_components
from loglift.operators.tagged import branch
from loglift.sinks.tables import checkpointed
from loglift.sources.files import read_table


def _local_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    loc = branch(read_table(spark, data_dir, "tagged_log_lines"), LOCAL)
    return loc.select(F.col("localSiteName").alias("src"), F.col("remoteSiteName").alias("dst")).where(
        F.col("src") != F.col("dst"))


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def site_connectivity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site on a local-to-remote edge with its component and component size."""
    comp = connected_components(_local_edges(spark, data_dir))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("site_name"), "component", "component_size")


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      steps_per_checkpoint: int = 6) -> DataFrame:
    """PageRank over weighted directed edges ``(src, dst, w)``; the rank of
    vertices without outgoing edges is spread evenly.  Returns ``(vertex, rank)``
    with ranks summing to 1.

    With uniform teleport and uniform spreading of dangling rank, the ranks are
    the normalised solution of ``x = d * P' x + (1 - d) / N``, where dangling
    vertices simply have no outgoing transitions.  Each step therefore reads
    the previous vector once (a join and an aggregation), several steps are
    chained between reliable checkpoints, and the vector is normalised once at
    the end.  Steps go on until the ranks change by less than ``tol`` in sum;
    each shrinks the change by the damping factor, so they end.
    """
    spark = edges.sparkSession
    w = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = w.groupBy("src").agg(F.sum("w").alias("out_total"))
    trans = _checkpoint(w.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_total")).alias("p")))
    verts = _checkpoint(w.select(F.col("src").alias("v")).union(w.select(F.col("dst").alias("v"))).distinct())
    n = verts.count()
    if n == 0:
        return spark.createDataFrame([], "vertex string, rank double")
    base = (1 - damping) / n
    x = _checkpoint(verts.select("v", F.lit(1.0 / n).alias("x")))
    while True:
        prev = x
        for _ in range(steps_per_checkpoint):
            contrib = x.withColumnRenamed("v", "src").join(trans, "src").groupBy("dst").agg(
                F.sum(F.col("x") * F.col("p")).alias("c"))
            x = verts.join(contrib.withColumnRenamed("dst", "v"), "v", "left").select(
                "v", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("x"))
        x = _checkpoint(x)
        delta = x.join(prev.withColumnRenamed("x", "old"), "v").agg(
            F.sum(F.abs(F.col("x") - F.col("old")))).first()[0]
        if delta is not None and delta < tol:
            break
    total = x.agg(F.sum("x").alias("_total")).withColumn("_one", F.lit(1))
    return (x.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .select(F.col("v").alias("vertex"), (F.col("x") / F.col("_total")).alias("rank")))


def site_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of sites over the directed local-to-remote graph."""
    e = _local_edges(spark, data_dir).groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    e = e.cache()
    ranks = weighted_pagerank(e)
    out_rows = e.groupBy("src").agg(F.sum("w").cast("long").alias("out_rows")).withColumnRenamed("src", "vertex")
    in_rows = e.groupBy("dst").agg(F.sum("w").cast("long").alias("in_rows")).withColumnRenamed("dst", "vertex")
    return (ranks.join(out_rows, "vertex", "left").join(in_rows, "vertex", "left")
            .select(F.col("vertex").alias("site_name"), "rank",
                    F.coalesce("out_rows", F.lit(0).cast("long")).alias("out_rows"),
                    F.coalesce("in_rows", F.lit(0).cast("long")).alias("in_rows")))
