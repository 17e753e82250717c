"""Connected components of a link table, by alternating large-star and small-star rounds.

Every round keeps at most as many links as there were and ends in one link from
each node to the smallest node of its component. A hub with very many links is
pre-aggregated to its smallest neighbour before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.groups import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or the node itself."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root"))
    return both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("root").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(smallest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(smallest)


def components(links: DataFrame) -> DataFrame:
    """``links`` has two id columns; returns ``node`` and ``component`` (its smallest node).

    Nodes without a link to another node are left out.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
    links = saved(links.distinct(), "links")
    state = None
    while True:
        links = saved(_small_star(_large_star(links).distinct()).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
