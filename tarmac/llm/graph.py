"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.workspace import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (two long columns ``a`` and ``b``) with the
    smallest node that links reach: columns ``node`` and ``component``.

    Alternates two steps that hang each node's larger, then its smaller
    neighbours under the smallest one, until every component is a star.  Only
    minima are gathered per node, so a node with very many links does no harm.
    Each round is written to the shared checkpoint folder.  Nodes that are
    linked to themselves only are left out, as are null ends.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = cut_lineage(edges)
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        edges = edges.distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(moved.union(least.select("a", "least")).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
