"""Following links from owner to owner, however long the chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loupe.sources.published import publish


def top_of_chains(links: DataFrame, child: str, parent: str) -> DataFrame:
    """The last parent reached from every child, and the number of links to it.

    ``links`` has one row per child. Each round joins the paths to themselves and so
    doubles their length: a chain of a million links takes twenty rounds. A chain
    that runs into a ring has the ring's smallest member as its ``top`` and no
    ``steps``. Returns ``child``, ``parent``, top and steps.
    """
    # A path leads from a node over ``steps`` links to ``at``; ``least`` is the smallest node on it, the first left out.
    paths = publish(links.select(F.col(child).alias("node"), F.col(parent).alias("parent"), F.col(parent).alias("at"),
                                 F.lit(1).cast("long").alias("steps"), F.col(parent).alias("least"), F.lit(True).alias("open")),
                    None, "paths")
    span, before, left = 1, None, paths.count()
    # No path ended in a round: what is left leads into rings, and paths as long as their number have been all around.
    while left and not (left == before and span >= left):
        onward = paths.select(F.col("node").alias("at"), F.col("at").alias("__at"), F.col("steps").alias("__steps"),
                              F.col("least").alias("__least"), F.col("open").alias("__open"))
        longer = paths.where("open").join(onward, "at", "left").select(
            "node", "parent", F.coalesce("__at", "at").alias("at"), (F.col("steps") + F.coalesce("__steps", F.lit(0))).alias("steps"),
            F.least("least", "__least").alias("least"), F.coalesce("__open", F.lit(False)).alias("open"))
        paths = publish(paths.where("not open").unionByName(longer), None, "paths")
        span, before, left = 2 * span, left, paths.where("open").count()
    rings = paths.where("open").select(F.col("node").alias("at"), F.col("least").alias("__ring"))
    return paths.join(rings, "at", "left").select(
        F.col("node").alias(child), F.col("parent").alias(parent), F.coalesce("__ring", "at").alias("top"),
        F.when(~F.col("open"), F.col("steps")).alias("steps"))
