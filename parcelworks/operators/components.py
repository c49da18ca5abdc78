"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b) with the smallest node it reaches, as ``component_id``.

    Every round links the neighbours of a node to the smallest among them, first those
    above the node, then those below, until nothing changes.  Rounds grow with the
    logarithm of the longest chain.  Nodes may be numbers or texts; a node linked to
    nothing but itself is left out.
    """
    edges, before = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        before = now
