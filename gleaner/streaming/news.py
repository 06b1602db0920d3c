"""Streaming news: latest scrape per url, and mention rows kept current.

Scraped rows arrive as a stream. Each micro-batch is merged into a commit
table with the micro-batch id as its change-set number, so a batch replayed
after a restart overwrites its own output. No row is dropped for arriving
late: a scrape replaces the current row of its url only when it is later,
whatever order the rows arrive in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from ..plans.news import CLEAN_COLUMNS, MENTION_COLUMNS, clean_articles, latest_scrapes, mentions
from ..session import pin
from ..sources import commits


#: What the mention table keeps of each scrape that it has taken.
TAKEN_SCHEMA = StructType([StructField("url", StringType()), StructField("scraped_at", TimestampType())])
MENTION_SCHEMA = StructType([StructField("raw_url", StringType()), *[
    StructField(c, {"syncstartdatetime": TimestampNTZType(), "score_ml": DoubleType()}.get(c, StringType()))
    for c in MENTION_COLUMNS]])


def _newer(spark: SparkSession, latest: DataFrame, target: str, schema: StructType) -> DataFrame:
    """Rows of ``latest`` (one per url) that are later than the url's current scrape."""
    current = commits.read_current(spark, target, ["url"], schema, only=latest.select("url")).select(
        F.col("url").alias("__url"), F.col("scraped_at").alias("__seen"))
    return latest.join(current, latest["url"] == current["__url"], "left").where(
        F.col("__seen").isNull() | (F.col("scraped_at") > F.col("__seen"))).drop("__url", "__seen")


def _winners(batch: DataFrame) -> DataFrame:
    """The batch's latest scrape per url, cached for its two uses in a merge.

    The cache is rebuilt from the micro-batch if an executor is lost, and
    released when the micro-batch is done.
    """
    return latest_scrapes(batch).persist()


def start_news_dedup(news: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the latest scrape of every raw url at ``target``."""
    spark = news.sparkSession
    schema = news.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = _winners(batch)
        commits.write_commit(spark, target, int(batch_id) + 1, _newer(spark, latest, target, schema),
                             None, keys=["url"])
        latest.unpersist()

    writer = news.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_news_dedup(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    return commits.read_current(spark, target, ["url"], schema).select(*schema.fieldNames())


def start_news_mentions(news: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the mention rows of each article's latest scrape at ``target``.

    Each batch notes the scrapes that it takes in ``<target>/latest`` and
    writes their mention rows to ``<target>/rows`` under the same number.
    Readers keep, per raw url, only the rows of the newest change set that
    took a scrape of it, which retracts the older rows as one unit, also when
    the new scrape has no mentions.
    """
    spark = news.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        commit = int(batch_id) + 1
        attempt = commits.new_attempt()
        taken = pin(_newer(spark, latest_scrapes(batch), f"{target}/latest", TAKEN_SCHEMA))
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
        clean = clean_articles(taken.withColumn("raw_url", F.col("url")), keep=("raw_url",)).select(
            "raw_url", *CLEAN_COLUMNS)
        rows = mentions(clean, F.lit(now).cast("timestamp_ntz"), carry=("raw_url",))
        commits.write_commit(spark, f"{target}/rows", commit, rows, None, keys=["raw_url"], attempt=attempt)
        commits.write_commit(spark, f"{target}/latest", commit, taken.select("url", "scraped_at"), None,
                             keys=["url"], attempt=attempt)

    writer = news.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _live_mentions(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """Mention rows of each raw url's newest committed scrape, with their ``commit``."""
    latest = commits.newest_rows(commits.read_data(spark, f"{target}/latest", TAKEN_SCHEMA, upto), ["url"])
    rows = commits.read_data(spark, f"{target}/rows", MENTION_SCHEMA, upto)
    return rows.join(latest, (rows["raw_url"] == latest["url"]) & (rows["commit"] == latest["commit"]), "left_semi")


def read_news_mentions(spark: SparkSession, target: str) -> DataFrame:
    """The current mention rows."""
    return _live_mentions(spark, target).select(*MENTION_COLUMNS)


def compact_news_dedup(spark: SparkSession, target: str, schema: StructType, upto: int | None = None) -> int:
    """Fold the change sets of ``start_news_dedup`` up to ``upto``, or all; return the last one folded."""
    return commits.compact(spark, target, ["url"], schema, upto)


def compact_news_mentions(spark: SparkSession, target: str, upto: int | None = None) -> int:
    """Fold the change sets of ``start_news_mentions`` up to ``upto``, or all; return the last one folded.

    The rows are folded first: they still fit the notes on all scrapes if the
    run stops before those are folded too.
    """
    upto = max(commits.committed(spark, f"{target}/latest"), default=0) if upto is None else upto
    if upto > commits.folded_upto(spark, f"{target}/rows")[0]:
        commits.fold(spark, f"{target}/rows", _live_mentions(spark, target, upto), upto, ["raw_url"])
    return commits.compact(spark, f"{target}/latest", ["url"], TAKEN_SCHEMA, upto)
