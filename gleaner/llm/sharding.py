"""Splitting a corpus into shards of near-equal size that keep equal texts together.

Longest-processing-time scheduling: the largest group goes first, always to
the shard with the least load, which a heap yields. Small groups are first
bundled until a bundle weighs a fixed fraction of a shard, so the schedule
has a bounded number of items however many groups there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import pin
from ..sources.tables import read_table

#: Bundles per shard: a bundle is at most about this part of a shard out of balance.
FINENESS = 1000
#: Groups that one task orders, and rows that one task numbers.
SLICE = 50_000


def longest_first(sizes: dict, shards: int) -> dict:
    """The shard of each item: items by falling size, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item in sorted(sizes, key=lambda k: (-sizes[k], k)):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[item], shard))
        placed[item] = shard
    return placed


def shard_groups(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """(``group``, shard) for every group of ``rows``, balanced by the sum of ``size``.

    The driver schedules at most about ``FINENESS`` bundles per shard and one
    more for every ``SLICE`` groups.
    """
    spark = rows.sparkSession
    groups = rows.groupBy(group).agg(F.sum(size).alias("bytes"))
    count, total = groups.agg(F.count(F.lit(1)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    bundle = max(1, total // (shards * FINENESS))
    slices = 64 + count // SLICE
    largest_first = Window.partitionBy("slice").orderBy(F.desc("bytes"), group) \
        .rowsBetween(Window.unboundedPreceding, -1)
    bundled = pin(groups.withColumn("slice", F.pmod(F.xxhash64(group), F.lit(slices))).withColumn(
        "bundle", F.floor(F.coalesce(F.sum("bytes").over(largest_first), F.lit(0)) / bundle)))
    sizes = {(r["slice"], r["bundle"]): r["bytes"]
             for r in bundled.groupBy("slice", "bundle").agg(F.sum("bytes").alias("bytes")).collect()}
    schedule = spark.createDataFrame([(*k, shard) for k, shard in longest_first(sizes, shards).items()],
                                     "slice long, bundle long, shard int")
    return bundled.join(schedule, ["slice", "bundle"]).select(group, "shard")


def number_within(rows: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in many tasks per group.

    Rows are dealt by a hash of ``order``; each task numbers its own part of
    a group, after the sizes of the parts before it.
    """
    rows = pin(rows)
    rows = rows.withColumn("__part", F.pmod(F.xxhash64(order), F.lit(64 + rows.count() // SLICE)))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, "__part").agg(F.count(F.lit(1)).alias("__n")).select(
        group, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    own = Window.partitionBy(group, "__part").orderBy(order)
    return rows.join(offsets, [group, "__part"]) \
        .withColumn(out, F.row_number().over(own) - 1 + F.col("__first")).drop("__part", "__first")


def shard_documents(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, size, text_crc32, shard, slot) of every row: equal texts share a shard, shards are near-equal in bytes.

    A size is the UTF-8 bytes of the text plus 1. A null text counts as
    empty and is grouped with the empty ones. Repeated rows each get a slot.
    An empty table gives no rows. A group larger than a shard's share fills
    its shard alone. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = pin(docs.select(F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"),
                           F.crc32(body).alias("text_crc32"), F.sha2(body, 256).alias("copies")))
    placed = rows.join(shard_groups(rows, "copies", "size", shards), "copies").drop("copies")
    return number_within(placed, "shard", key, "slot")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    return shard_documents(read_table(spark, base, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
