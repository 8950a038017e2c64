"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loupe.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (long columns a, b) to the smallest node it can reach.

    Repeats two steps until nothing changes: link each node's larger
    neighbours, then its smaller ones, to the smallest node known to it. The
    links of a node stay spread over tasks, and only counts reach the driver.
    Returns node and component.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), "least")
        turned = stored(larger.where("a <> least").distinct().withColumnRenamed("least", "b"), "links")
        smaller = _to_smallest(turned)
        links = stored(smaller.select(F.col("b").alias("a"), "least").where("a <> least")
                       .union(smaller.select("a", "least")).distinct().withColumnRenamed("least", "b"), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link with the smallest of its first node and that node's neighbours."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(smallest, "a")
