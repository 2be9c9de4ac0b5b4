"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxcover.runtime import checkpointed


def _stars(links: DataFrame, node: str, other: str) -> DataFrame:
    """Each link with the smallest neighbour of ``node``, itself included."""
    least = links.groupBy(node).agg(F.min(F.least(node, other)).alias("least"))
    return links.join(least, node)


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches.

    ``links`` has long columns ``a`` and ``b``. Nulls and links of a node to itself do
    nothing. Returns ``node`` and ``component``, one row per node that has a link.

    Large and small stars alternate until nothing changes: every node hands its larger,
    then its smaller neighbours to the smallest one it knows. No row ever gathers a node's
    neighbours, and the number of links never grows.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = checkpointed(now), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _stars(large, "a", "b")
        now = checkpointed(small.select("a", F.col("least").alias("b"))
                           .union(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                           .distinct())
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
