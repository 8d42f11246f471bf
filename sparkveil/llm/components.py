"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sparkveil.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id, component``: the smallest id reachable from each linked id.

    ``links``, a written table, has the columns ``a, b``.  Each round points all neighbours of a
    vertex at the smallest of them, first the larger and then the smaller ones,
    until every component is a star around its smallest id.  Ids without a link
    to another id don't appear.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both, larger_only=True)
        edges = cut_lineage(_to_smallest(edges, larger_only=False).distinct(), "links")
        if _all_stars(edges):
            break
    ids = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ids.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours ``b`` of each ``a`` to the smallest of a and its neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("hub"), F.least("a", "low").alias("low"))
    joined = edges.join(smallest, F.col("a") == F.col("hub"))
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        smallest.select(F.col("hub").alias("a"), F.col("low").alias("b"))).where("a <> b")


def _all_stars(edges: DataFrame) -> bool:
    """Whether each id points at one smaller id, and that at none."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    counts = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.agg(F.count(F.when(F.col("up") + F.col("down") > 1, 1))).first()[0] == 0
