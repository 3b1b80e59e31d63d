"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable over the links
    ``a``-``b``, for every id that has a link.

    Each round links the larger neighbours of every id to its smallest
    neighbour, then the smaller ones, until only stars around the smallest ids
    remain.  Long chains shrink by a large factor in each round, and no id's
    neighbours are ever gathered in one place.
    """
    edges = materialize(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a")
        edges = materialize(inner.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(least).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
