"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge table (a, b) of longs; the root is
    the smallest node of the component.

    Alternates large-star and small-star steps, which take about log(n) rounds
    however long the chains are. Neighbours are never gathered: a node's
    smallest neighbour is a grouped minimum, joined back. Loops and repeated
    edges are allowed; without edges there are no rows.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    mark = [F.count("*"), F.bit_xor(F.xxhash64("a", "b"))]
    seen, now = None, edges.agg(*mark).first()
    while now[0] and now != seen:
        edges = staged(_small_star(_large_star(edges)).distinct(), "edges")
        seen, now = now, edges.agg(*mark).first()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
