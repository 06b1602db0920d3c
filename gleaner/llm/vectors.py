"""Shared parts of the vector searches: usable rows, blocks of vectors, and lists of the best pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A block of vectors in one row. ``bucket`` is what blocks are joined on.
BLOCK = "bucket string, width int, ids binary, vectors binary"
PAIRS = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for a vector with components that are all present and finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def pack_blocks(rows: DataFrame, buckets: Callable[[np.ndarray], Iterable[tuple[str, np.ndarray]]],
                most: int = 4096) -> DataFrame:
    """Blocks of at most ``most`` vectors of one length that share a bucket.

    ``rows`` has ``id`` and ``vector``. ``buckets`` takes a matrix and yields
    each bucket with the rows that belong to it. Every task packs what it
    reads, so a bucket that holds most of the table stays spread.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype("<f8")
            starts = np.cumsum(sizes) - sizes
            ids = batch["id"].to_numpy().astype("<i8")
            out = []
            for width in np.unique(sizes):
                own = np.flatnonzero(sizes == width)
                matrix = values[starts[own][:, None] + np.arange(width)]
                for bucket, members in buckets(matrix):
                    for at in range(0, len(members), most):
                        part = members[at:at + most]
                        out.append((f"{width}:{bucket}", int(width), ids[own[part]].tobytes(), matrix[part].tobytes()))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("bucket", "width", "ids", "vectors"), row, strict=True)) for row in out],
                pa.schema([("bucket", pa.string()), ("width", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    return rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")) \
        .mapInArrow(pack, BLOCK)


def best_of(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` pairs of highest score of each query, ties to the smaller id; a repeated pair counts once."""
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    fresh = np.ones(len(query), bool)
    fresh[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1]) | (score[1:] != score[:-1])
    query, found, score = query[fresh], found[fresh], score[fresh]
    first = np.searchsorted(query, query, "left")
    keep = np.arange(len(query)) - first < k
    return query[keep], found[keep], score[keep]


def search_tiles(tiles: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], k: int) -> DataFrame:
    """The best ``k`` pairs of every query that each task sees.

    ``tiles`` joins query blocks (``query_ids``, ``queries``) with data blocks;
    ``measure`` scores a matrix of queries against a matrix of vectors. Within
    a tile only scores that reach the query's k-th best are kept.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []
        held = 0
        for batch in batches:
            for row in range(batch.num_rows):
                width, query_ids, queries, ids, vectors = (
                    batch[c][row].as_py() for c in ("width", "query_ids", "queries", "ids", "vectors"))
                query, found = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                score = measure(np.frombuffer(queries, "<f8").reshape(-1, width),
                                np.frombuffer(vectors, "<f8").reshape(-1, width))
                score[query[:, None] == found] = -np.inf
                least = np.partition(score, -k, axis=1)[:, -k, None] if score.shape[1] > k else -np.inf
                at, to = np.nonzero((score >= least) & (score > -np.inf))
                kept.append(best_of(query[at], found[to], score[at, to], k))
                held += len(kept[-1][0])
                if held > 500_000:
                    kept = [best_of(*map(np.concatenate, zip(*kept, strict=True)), k)]
                    if len(kept[0][0]) > 250_000:  # many queries: hand the lists on instead of growing
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, kept.pop())), ["query_id", "vec_id", "score"])
                    held = sum(len(x[0]) for x in kept)
        if kept:
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, best_of(*map(np.concatenate, zip(*kept, strict=True)), k))), ["query_id", "vec_id", "score"])

    return tiles.select("width", "query_ids", "queries", "ids", "vectors").mapInArrow(search, PAIRS)


def query_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.select("bucket", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))


def rank_pairs(pairs: DataFrame, k: int, *within: str) -> DataFrame:
    """Number each query's pairs from 1 by falling score, ties to the smaller id, and keep ``k`` (of each ``within``)."""
    order = Window.partitionBy("query_id", *within).orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def task_number() -> int:
    return TaskContext.get().partitionId()
