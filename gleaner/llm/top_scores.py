"""Exact top-k search by inner product, as tiles of queries times shards of the table.

Every block of queries meets every shard once. A tile is one matrix product,
from which only each query's best scores leave; the lists of all shards then
merge in a tree, so no task takes in more than a fixed number of lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .vectors import pack_blocks, query_blocks, rank_pairs, search_tiles, task_number, usable

#: Vectors per shard, queries per block, and lists that one step of the tree merges.
SHARD, QUERIES, FAN = 32_768, 2048, 16


def quantised_products(scale: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Inner products of vectors whose components x become floor(scale * x)."""
    def measure(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return np.floor(queries * scale) @ np.floor(vectors * scale).T
    return measure


def search_all(rows: DataFrame, count: int, asked: DataFrame, asking: int,
               measure: Callable[[np.ndarray, np.ndarray], np.ndarray], k: int) -> DataFrame:
    """The ``k`` best of all ``count`` rows for each of the ``asking`` queries, ranked."""
    shards = 1 + count // SHARD

    def own_shard(matrix: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        yield str(task_number() % shards), np.arange(len(matrix))

    def every_shard(matrix: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        for shard in range(shards):
            yield str(shard), np.arange(len(matrix))

    blocks = query_blocks(pack_blocks(asked.repartition(1 + asking // QUERIES, "id"), every_shard))
    tiles = pack_blocks(rows, own_shard).join(blocks, "bucket")
    lists = search_tiles(tiles, measure, k).withColumn("list", F.spark_partition_id())
    while shards > FAN:
        shards = -(-shards // FAN)
        lists = rank_pairs(lists.withColumn("list", F.col("list") % shards), k, "list").drop("rank")
    return rank_pairs(lists.drop("list"), k)


def top_scores(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
               scale: float = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products for every row where ``queries`` holds.

    Components x count as floor(scale * x); products are exact up to 2**53.
    Ties go to the smaller id and a row is not its own match. Null vectors
    and those with a null or non-finite component take no part. Vectors are
    compared with those of their own length. A table with nothing to compare
    gives no rows. Other columns are not read.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), queries.alias("asks")) \
        .where(usable(F.col("vector")))
    count, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    found = search_all(rows, count, rows.where("asks"), asking, quantised_products(scale), k)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def embedding_top_scores(spark: SparkSession, base: str) -> DataFrame:
    """The five highest quantised inner products of every fiftieth embedding."""
    return top_scores(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
