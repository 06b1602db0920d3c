"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects a vector on a few random directions and cuts every
projection into slots; the slots name a bucket. A true neighbour's projection
differs from the query's by a normal deviate whose spread is its distance, so
the chance to find it in any nearby bucket is known. A query visits buckets
from the likeliest on until the chance reaches the recall asked for, all
tables together, and ranks what it finds by exact distance. Queries whose
neighbours lie farther away than that are searched again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import erf

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import pin, ship_package
from ..sources.tables import read_table
from .top_scores import QUERIES, search_all
from .vectors import pack_blocks, query_blocks, rank_pairs, search_tiles, usable

_normal = np.vectorize(lambda x: (1 + erf(x / 2 ** 0.5)) / 2, otypes=[float])


@dataclass(frozen=True)
class Hashing:
    """The tables' random directions and offsets follow from ``seed`` and the vectors' length."""

    reach: float  # distance at which a neighbour should be found
    tables: int = 2
    directions: int = 4
    recall: float = 0.94
    seed: int = 5

    @property
    def slot(self) -> float:
        return 1.5 * self.reach

    def project(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Positions in units of a slot, one column per direction."""
        draw = np.random.default_rng((self.seed, table, vectors.shape[1]))
        directions = draw.normal(size=(vectors.shape[1], self.directions))
        return vectors @ directions / self.slot + draw.uniform(size=self.directions)

    def home(self, vectors: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """Each bucket with the vectors that it stores."""
        for table in range(self.tables):
            slots = np.floor(self.project(vectors, table)).astype(np.int64)
            yield from self._grouped(table, slots, np.arange(len(vectors)))

    def probes(self, vectors: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """Each bucket with the queries that visit it."""
        needed = 1 - (1 - self.recall) ** (1 / self.tables)
        steps = np.arange(-4, 5)
        moves = np.stack(np.meshgrid(*[steps] * self.directions, indexing="ij"), -1).reshape(-1, self.directions)
        for table in range(self.tables):
            at = self.project(vectors, table)
            slots = np.floor(at).astype(np.int64)
            edges = (slots - at)[:, :, None] + np.arange(-4, 6)
            chance = np.diff(_normal(edges * self.slot / self.reach), axis=2)
            visits, who = [], []
            for k in range(len(vectors)):
                success = reduce(np.multiply.outer, chance[k]).ravel()
                order = np.argsort(-success, kind="stable")
                order = order[:np.searchsorted(np.cumsum(success[order]), needed) + 1]
                visits.append(slots[k] + moves[order])
                who.append(np.full(len(order), k))
            yield from self._grouped(table, np.concatenate(visits), np.concatenate(who))

    @staticmethod
    def _grouped(table: int, slots: np.ndarray, members: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        buckets, of = np.unique(slots, axis=0, return_inverse=True)
        order = np.argsort(of.ravel(), kind="stable")
        parts = np.split(members[order], np.cumsum(np.bincount(of.ravel()))[:-1])
        for bucket, part in zip(buckets, parts, strict=True):
            yield f"{table}:{','.join(map(str, bucket))}", part


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Negative Euclidean distances, from the differences themselves, so that equal vectors are at exactly 0."""
    out = np.empty((len(queries), len(vectors)))
    for k, query in enumerate(queries):
        apart = vectors - query
        out[k] = np.einsum("ij,ij->i", apart, apart)
    return -np.sqrt(out)


def sample_vectors(rows: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` vectors fixed by a hash, those of the commonest length."""
    widths: dict[int, list] = {}
    for row in rows.orderBy(F.xxhash64("id"), "id").limit(most).select("vector").collect():
        widths.setdefault(len(row[0]), []).append(row[0])
    return np.array(max(widths.values(), key=len, default=[[0.0]]), float)


def neighbour_distance(queries: np.ndarray, sample: np.ndarray, k: int, share: float = 0.5) -> float:
    """The distance within which ``share`` of the queries have k neighbours in the sample; an upper bound for the table."""
    far = np.sort(-distances(queries, sample), axis=1)
    found = float(np.quantile(far[:, min(k, far.shape[1] - 1)], share))
    return found or float(np.abs(sample).max()) or 1.0


def nearest(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id",
            vector: str = "embedding", recall: float = 0.94) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for every row where ``queries`` holds.

    The score is the Euclidean distance; ties go to the smaller id and a row
    is not its own neighbour. Null and zero vectors, and those with a null or
    non-finite component, take no part. Vectors are compared with those of
    their own length. A table with nothing to compare gives no rows. Other
    columns are not read.

    The fewer vectors lie near a query compared with all others, the fewer
    buckets it visits. Uniformly random vectors have no near ones, and most
    of the table is then searched.

    The first search reaches as far as the usual neighbour. Queries that have
    fewer than ``k`` results within that reach are searched again, with a wider
    reach while they are many, and at last against all vectors.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), queries.alias("asks")) \
        .where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    sample = sample_vectors(rows, 2000)

    def within(reach: float, asked: DataFrame) -> DataFrame:
        hashing = Hashing(reach, recall=recall)
        blocks = query_blocks(pack_blocks(asked, hashing.probes))
        return search_tiles(pack_blocks(rows, hashing.home).join(blocks, "bucket"), distances, k)

    asked, before = rows.where("asks"), float("inf")
    reach = neighbour_distance(sample[:100], sample, k)
    found = pin(rank_pairs(within(reach, asked).distinct(), k))
    while True:
        done = found.where((F.col("rank") == k) & (F.col("score") >= -reach)).select(F.col("query_id").alias("done"))
        asked = pin(asked.join(done, F.col("id") == F.col("done"), "left_anti"))
        left = asked.count()
        if not left:
            break
        widen = QUERIES < left < before / 2
        if widen:
            open_queries = sample_vectors(asked, 100)
            widen = open_queries.shape[1] == sample.shape[1]
        if widen:
            reach, before = max(reach, neighbour_distance(open_queries, sample, k, 0.9)), left
            more = within(reach, asked)
        else:
            more = search_all(rows, rows.count(), asked, left, distances, k)
        both = found.drop("rank").unionByName(more.select("query_id", "vec_id", "score")).distinct()
        found = rank_pairs(both, k)
        if not widen:
            break
        found = pin(found)
    return found.select("query_id", "rank", "vec_id", (-F.col("score")).alias("score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)
