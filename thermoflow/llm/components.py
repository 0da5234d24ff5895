"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.session import checkpoint_root


def saved(frame: DataFrame) -> DataFrame:
    """The frame with its lineage cut, kept in the shared checkpoint folder."""
    spark = frame.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return frame.checkpoint()


def _nearest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link each vertex's neighbours to the smallest vertex around it.

    Upwards, the neighbours above a vertex move to its smallest neighbour;
    else the vertex and its neighbours below do.
    """
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if upwards else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a")
    if upwards:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges(a, b)``.

    ``component`` is the smallest vertex reachable.  Stars around the smallest
    neighbour grow until nothing moves, in a number of steps that grows with
    the logarithm of the longest path.  Only sums reach the driver.  Edges
    with a null end and loops count as absent; repeated edges count once.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(ordered.where("a > b").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
        edges = saved(_nearest(_nearest(edges, True), False))
