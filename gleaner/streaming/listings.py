"""Streaming revenue per seller per batch date.

Listing rows arrive as a stream of landed batch files; the manifest is a
static table joined to each micro-batch. Totals per (Fecha, Id) are kept
by Structured Streaming's state store, with no watermark so that a file
landing late still updates its date. Each micro-batch's updated totals are
written as change set ``batch_id`` of a commit table, so replaying a batch
after a restart overwrites instead of doubling, and the current totals are
each key's newest change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from ..plans.sales import daily_revenue, fill_nulls, with_revenue
from ..sources import commits
from ..sources.batches import stack_batches

DAILY_SCHEMA = StructType([
    StructField("Fecha", DateType()),
    StructField("Id", StringType()),
    StructField("revenue", DoubleType()),
    StructField("units", LongType()),
    StructField("lines", LongType()),
])


def start_daily_revenue(rows: DataFrame, manifest: DataFrame, target: str, checkpoint: str,
                        partitions: int | None = None, **trigger) -> StreamingQuery:
    """Start the stream: ``rows`` is a streaming frame of listing rows with ``batch_file``.

    The totals are kept in ``partitions`` parts, by default as many as the session shuffles to.
    Every micro-batch writes files for each part, so take no more than the totals need.
    The first start fixes the number for its checkpoint folder.
    """
    spark = rows.sparkSession
    totals = daily_revenue(with_revenue(fill_nulls(stack_batches(rows, manifest))))

    def write(batch: DataFrame, batch_id: int) -> None:
        commits.write_commit(spark, target, int(batch_id) + 1, batch.select(*DAILY_SCHEMA.fieldNames()),
                             None, keys=["Fecha", "Id"])

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions or usual)
    try:
        return writer.start()  # the stream keeps the settings of its start
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Current totals: each (Fecha, Id)'s newest emitted value."""
    return commits.read_current(spark, target, ["Fecha", "Id"], DAILY_SCHEMA)
