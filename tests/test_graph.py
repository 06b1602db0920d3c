"""Connected components against a brute-force union-find on built edges."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from gleaner.operators.graph import connected_components
from gleaner.plans import news


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: min(members[find(n)]) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randrange(60):02d}", f"n{rnd.randrange(60):02d}") for _ in range(70)]
    edges += [("chain0", "chain1"), ("chain1", "chain2"), ("chain2", "chain3"), ("hub", "z1"), ("hub", "z2")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["cluster"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id AS src", "id + 1 AS dst")
    assert connected_components(edges).groupBy("cluster").count().collect() == [(0, 301)]


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_identity_clusters_sizes(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = news.person_identity_clusters(spark, base)
    assert out.count() == out.select("node").distinct().count()
    check = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("m"),
                                       F.max("size").alias("s"))
    assert check.where((F.col("n") != F.col("s")) | (F.col("m") != F.col("cluster"))).count() == 0
