"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.sources.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node: the smallest node that it reaches.

    ``links`` has two columns of bigint, one row per undirected link; repeats, loops and nulls
    are harmless. Each round hangs nodes under the smallest neighbour they know, first from
    above and then from below, until every tree is one level deep. Rounds grow with the
    logarithm of the longest chain; each works on the links alone and is written to the shared
    folder.
    """
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("below"))
    tree = saved(ends.where("node <> below").distinct(), "links")
    while not _is_level(tree):
        tree = saved(_lifted(tree), "links")
    return tree.select("node", F.col("below").alias("component"))


def _is_level(tree: DataFrame) -> bool:
    """Whether every node hangs under one other that hangs under none."""
    ends = tree.select(F.col("node").alias("end"), F.lit(1).alias("up")).union(tree.select("below", F.lit(0)))
    counts = ends.groupBy("end").agg(F.sum("up").alias("up"), F.count("*").alias("all"))
    return counts.where("up > 1 or up = 1 and all > 1").isEmpty()


def _lifted(tree: DataFrame) -> DataFrame:
    both = tree.union(tree.select("below", "node"))
    least = both.groupBy("node").agg(F.min("below").alias("hub"))
    least = least.select("node", F.least("node", "hub").alias("hub"))
    above = both.join(least, "node").where("below > node").select(F.col("below").alias("node"), F.col("hub").alias("below"))
    above = above.distinct()
    least = above.groupBy("node").agg(F.min("below").alias("hub"))
    pairs = F.explode(F.array(F.struct("below", "hub"), F.struct(F.col("node").alias("below"), "hub")))
    below = above.join(least, "node").select(pairs.alias("pair")).select("pair.*").toDF("node", "below")
    return below.where("node <> below").distinct()
