"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.llm.tables import kept


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link every node's neighbours to its smallest neighbour, or itself if that is smaller.

    ``larger``: the neighbours above the node, from edges read both ways; else
    those below it, and the node too.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    linked = edges.join(smallest, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the ``(a, b)`` edges: the smallest node it is connected with.

    Alternates two steps that hang nodes below ever smaller neighbours, until
    every component is a star; this takes a number of rounds that grows with the
    logarithm of the longest path. A node with many neighbours is only ever an
    aggregate's key or one side of a join. Nulls, loops and repeated edges add nothing.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = kept(_to_smallest(_to_smallest(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
