"""Connected components of a graph given as an edge table, by rounds of large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.session import cut_lineage


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node, and the node itself, to the least of them.

    With ``larger_only``, each node moves only its larger neighbours and both
    directions of an edge count; else its smaller neighbours and the node itself.
    """
    if larger_only:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = edges.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return moved.select("a", F.col("least").alias("b")).unionAll(moved.select(F.col("b").alias("a"), F.col("least"))) \
        .where("a > b").distinct()


def connected_components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Rows ``node, component`` for every node of ``edges``; ``component`` is the least node reachable from it.

    Edges with a null end or from a node to itself are ignored; a table without
    other edges gives no rows.  Every round is written to the shared checkpoint
    folder, so a lost executor costs one round at most.
    """
    edges = cut_lineage(edges.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct())
    known = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == known or not found[0]:
            break
        known = found
        edges = cut_lineage(_towards_least(_towards_least(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct())
