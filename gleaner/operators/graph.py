"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import pin


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where(F.col("b") > F.col("a")).join(least, "a") \
        .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")) \
        .where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(``node``, ``cluster``) for every node of ``edges``; ``cluster`` is the smallest node
    (binary order) of the node's component.

    Each round rewires the edges towards smaller nodes without joining or
    splitting components, until every node links straight to the smallest
    one. Chains shorten by a factor per round, so the number of rounds grows
    with the logarithm of the longest one. A round is two joins on a partial
    ``min``; its edges are checkpointed, so the plan does not grow and a lost
    executor costs one round at most. Edges with a null end are ignored.
    """
    ends = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).where("x is not null and y is not null")
    alone = ends.where("x = y").select(F.col("x").alias("node"), F.col("x").alias("cluster"))
    links = pin(ends.where("x != y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
    print_of = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    before, now = None, tuple(links.agg(*print_of).first())
    while now != before:
        links = pin(_small_star(_large_star(links)))
        before, now = now, tuple(links.agg(*print_of).first())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("cluster"))
    return links.toDF("node", "cluster").unionByName(roots).unionByName(alone) \
        .groupBy("node").agg(F.min("cluster").alias("cluster"))
