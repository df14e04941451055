"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def _contract(links: DataFrame, upwards: bool) -> DataFrame:
    """Point the larger (``upwards``) or the smaller neighbours of every node at its least neighbour."""
    if upwards:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(least, "a")
    moved = moved.where("b > a").select("b", "m") if upwards else moved.select("b", "m").union(least)
    return moved.toDF("a", "b").where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of longs); the component is its least node.

    Each step is written to the shared folder.  The number of steps grows with
    the logarithm of the longest chain, and no node's links are gathered in one
    place.  Links of a node to itself are ignored, repeated ones count once.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = stored(_contract(_contract(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
