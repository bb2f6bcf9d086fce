"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two columns of one integer type, in any order, with repeats and
    self-links allowed; links with a NULL end are ignored. Returns ``node`` and
    ``component`` for every node with a link to another one. Each round moves links
    towards the smallest neighbour by sums per node, never by gathering neighbours, and
    the number of rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    while not _all_stars(edges):
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        lowest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")))
        large = stored(both.where("v > u").join(lowest, "u").select(F.col("v").alias("hi"), F.col("low").alias("lo")).distinct())
        lowest = stored(large.groupBy("hi").agg(F.min("lo").alias("low")))
        small = large.join(lowest, "hi").where("lo != low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        edges = stored(small.union(lowest).distinct())
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one link down, or only links from above."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(edges.select("lo", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return ends.where("down + up > 1").isEmpty()
