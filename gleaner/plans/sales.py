"""Listing sales: stacked dated batches, revenue, seller rankings and reports.

The fact table is the stacked listing rows with nulls filled, revenue
(``facturacion = price * sales``), the batch date as a midnight timestamp
and ``year``/``month`` text. Seller rankings number sellers by revenue
descending with ties broken by ``Id`` in binary order.

Every job here reads ``listing_rows`` and ``batch_manifest`` from the
folder it is given; write jobs also take an output folder (a fresh folder
under the shared checkpoint folder when none is given).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..operators.ordering import number_rows, running_sum, top_k
from ..operators.rows import gathered
from ..session import pin, scratch_path
from ..sources import commits
from ..sources.batches import LISTING_COLUMNS, batch_date, stack_batches
from ..sources.sinks import read_back, replace_partitioned, write_csv, write_partitioned, write_table
from ..sources.tables import read_table

FACT_COLUMNS = (
    "batch_file", "Fecha", "Id", "title", "price", "sales", "facturacion", "year", "month",
)
FACT_SCHEMA = StructType([
    StructField("batch_file", StringType()),
    StructField("Fecha", TimestampType()),
    StructField("title", StringType()),
    StructField("price", DoubleType()),
    StructField("sales", LongType()),
    StructField("facturacion", DoubleType()),
    StructField("year", StringType()),
    StructField("month", StringType()),
    StructField("Id", StringType()),
])
FACT_PARTITION_KEYS = ("year", "month", "Id")


def _blank(c: Column) -> Column:
    """True when the text is empty after removing Unicode white space."""
    return F.regexp_replace(c, r"(?U)\s+", "") == ""


# ---------------------------------------------------------------- building blocks

def listing_union(spark: SparkSession, base: str) -> DataFrame:
    """All listing rows stacked by name and stamped with their batch date."""
    return stack_batches(read_table(spark, base, "listing_rows"),
                         read_table(spark, base, "batch_manifest"))


def fill_nulls(df: DataFrame) -> DataFrame:
    """Null numbers become 0 and null strings ``''``; dates stay null."""
    return df.fillna(0).fillna("")


def with_revenue(df: DataFrame) -> DataFrame:
    """Add ``facturacion = price * sales`` (null if either is null)."""
    return df.withColumn("facturacion", F.col("price") * F.col("sales"))


def filled_union(spark: SparkSession, base: str, fill: bool = True) -> DataFrame:
    union = listing_union(spark, base)
    return with_revenue(fill_nulls(union) if fill else union)


def fact_rows(stacked: DataFrame, fill: bool = True) -> DataFrame:
    """The listing fact table: filled rows, revenue, midnight timestamp, year and month."""
    df = with_revenue(fill_nulls(stacked) if fill else stacked)
    return df.select(
        "batch_file",
        F.col("Fecha").cast("timestamp").alias("Fecha"),
        "Id", "title", "price", "sales", "facturacion",
        F.date_format("Fecha", "yyyy").alias("year"),
        F.date_format("Fecha", "MM").alias("month"),
    )


def money_sum(c: str) -> Column:
    """Sum of a money column as a fixed-point decimal, returned as double.

    Summing doubles depends on the order rows meet in, so equal revenues
    could differ in the last bit between runs and flip ranking ties; the
    decimal sum is exact whatever the partitioning.
    """
    return F.sum(F.col(c).cast("decimal(38,10)")).cast("double")


def seller_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per seller ``Id`` (exact text); partial aggregation absorbs hot sellers."""
    return fact.groupBy("Id").agg(money_sum("facturacion").alias("revenue"))


def rank_order() -> list[Column]:
    """Revenue descending (nulls last), then Id ascending in binary order."""
    return [F.desc_nulls_last("revenue"), F.asc("Id")]


def rank_sellers(revenue: DataFrame) -> DataFrame:
    """Number all sellers 1..n by revenue descending, ties by Id ascending."""
    ranked = number_rows(revenue, [], rank_order(), out="row_num")
    return ranked.select("Id", "revenue", "row_num")


def title_units(fact: DataFrame) -> DataFrame:
    """Units per exact title, for titles that are not ``''``."""
    return (fact.where(F.col("title") != "")
            .groupBy("title").agg(F.sum("sales").alias("units")))


def read_fact(spark: SparkSession, path: str, fill: bool = True) -> DataFrame:
    """Read a written fact table back with its declared types.

    ``''`` and null ``Id`` share Hive's default partition and both read
    back as null; when the table was written with filled nulls no ``Id``
    can be null, so the value is restored to ``''``.
    """
    df = read_back(spark, path, FACT_SCHEMA)
    if fill:
        df = df.withColumn("Id", F.coalesce(F.col("Id"), F.lit("")))
    return df.select(*FACT_COLUMNS)


# ---------------------------------------------------------------- jobs

def listing_batches_union(spark: SparkSession, base: str) -> DataFrame:
    """Every listing row, stacked by column name, stamped with its batch date."""
    return listing_union(spark, base)


def sales_fact_write(spark: SparkSession, base: str, out: str | None = None,
                     fill: bool = True) -> DataFrame:
    """Write the fact table as Parquet partitioned by year, month and Id; return it as written.

    Writing again to the same ``out`` replaces the table for every reader.
    """
    out = out or scratch_path(spark, "sales_fact")
    replace_partitioned(spark, fact_rows(listing_union(spark, base), fill), out, FACT_PARTITION_KEYS)
    return read_fact(spark, out, fill)


def sales_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Entry job: write the fact table, the seller ranking (CSV) and title totals.

    The fact rows are checkpointed once and feed all three outputs, so the
    stacking join runs once and the reports never re-list the many small
    partition folders of the written table. Returns the ranking.
    """
    out = out or scratch_path(spark, "sales_report")
    fact = pin(fact_rows(listing_union(spark, base)))
    write_partitioned(fact, f"{out}/fact", FACT_PARTITION_KEYS)
    ranking = rank_sellers(seller_revenue(fact))
    write_csv(ranking, f"{out}/ranking")
    write_table(title_units(fact), f"{out}/title_units")
    return ranking


def seller_ranking(spark: SparkSession, base: str) -> DataFrame:
    """The full seller ranking without writing anything."""
    return rank_sellers(seller_revenue(filled_union(spark, base)))


def seller_ranking_topk(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the seller ranking."""
    revenue = seller_revenue(filled_union(spark, base))
    return top_k(revenue, k, rank_order()).select("Id", "revenue", "row_num")


def seller_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, units and line count per (batch date, seller)."""
    return daily_revenue(filled_union(spark, base))


def daily_revenue(filled: DataFrame) -> DataFrame:
    return filled.groupBy("Fecha", "Id").agg(
        money_sum("facturacion").alias("revenue"),
        F.sum("sales").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def seller_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per (year, month, seller) with the seller's rank inside the month.

    The rank is numbered with range-partitioned slices rather than one
    window task per month, since a month holds a large share of sellers.
    """
    fact = fact_rows(listing_union(spark, base))
    monthly = fact.groupBy("year", "month", "Id").agg(money_sum("facturacion").alias("revenue"))
    ranked = number_rows(monthly, ["year", "month"], rank_order(), out="month_rank")
    return ranked.select("year", "month", "Id", "revenue", "month_rank")


def title_units_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Units per (year, month, exact title) for titles that are not ``''``."""
    fact = fact_rows(listing_union(spark, base))
    return (fact.where(F.col("title") != "")
            .groupBy("year", "month", "title").agg(F.sum("sales").alias("units")))


def listing_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows that occur more than once, with their number of copies."""
    keys = ["batch_file", *LISTING_COLUMNS]
    rows = gathered(read_table(spark, base, "listing_rows"), keys)
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def listing_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per manifest batch file, counts of the data-quality problems of its rows.

    One pass: identical rows are first collapsed with their multiplicity
    (so ``repeated`` needs no second scan), then totals per file.
    """
    keys = ["batch_file", *LISTING_COLUMNS]
    rows = gathered(read_table(spark, base, "listing_rows"), keys)
    manifest = read_table(spark, base, "batch_manifest")
    distinct = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    per_file = distinct.groupBy("batch_file").agg(
        F.sum("n").alias("rows"),
        weighted(F.col("Id").isNull()).alias("null_id"),
        weighted(F.col("Id").isNotNull() & _blank(F.col("Id"))).alias("empty_id"),
        weighted(F.col("title").isNull()).alias("null_title"),
        weighted(F.col("title").isNotNull() & _blank(F.col("title"))).alias("blank_title"),
        weighted(F.col("price").isNull()).alias("null_price"),
        weighted(F.col("sales").isNull()).alias("null_sales"),
        weighted(F.col("sales") < 0).alias("negative_sales"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
    )
    files = manifest.select("batch_file", batch_date(F.col("batch_date")).alias("batch_date"))
    counts = [c for c in per_file.columns if c != "batch_file"]
    joined = files.join(per_file, "batch_file", "left")
    return joined.select(
        "batch_file", "batch_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


QUARANTINE_REASON = (
    ("no_date", lambda: F.col("Fecha").isNull()),
    ("no_seller", lambda: F.col("Id").isNull() | _blank(F.col("Id"))),
    ("no_price", lambda: F.col("price").isNull()),
    ("no_sales", lambda: F.col("sales").isNull()),
    ("negative", lambda: (F.col("price") < 0) | (F.col("sales") < 0)),
)


def quarantine_reason() -> Column:
    """The first failing check of a stacked listing row, or null when it is fit."""
    expr = None
    for reason, cond in reversed(QUARANTINE_REASON):
        expr = F.when(cond(), F.lit(reason)) if expr is None else F.when(cond(), F.lit(reason)).otherwise(expr)
    return expr


def split_quarantine(stacked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) of stacked listing rows."""
    tagged = stacked.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def listing_quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write clean and quarantined listing rows; return the quarantined rows.

    ``<out>/listing/side=clean`` is the clean table and
    ``<out>/listing/side=quarantine`` the quarantine with its ``reason``.
    Each is a write of its own, as one write of both would first sort all
    rows of a task by their side.
    """
    out = out or scratch_path(spark, "listing_quarantine")
    tagged = listing_union(spark, base).withColumn("reason", quarantine_reason())
    tagged.where(F.col("reason").isNull()).write.parquet(f"{out}/listing/side=clean")
    tagged.where(F.col("reason").isNotNull()).write.parquet(f"{out}/listing/side=quarantine")
    return spark.read.parquet(f"{out}/listing/side=quarantine").select(
        "batch_file", "Fecha", "Id", "title", "price", "sales", "reason")


def batch_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per (batch date, column name), how many of the date's files carry the column.

    The set of names is the union of all manifest column lists, a
    schema-width list collected to the driver; each file row is expanded
    over it, so no cross join is needed.
    """
    manifest = read_table(spark, base, "batch_manifest").select(
        batch_date(F.col("batch_date")).alias("batch_date"),
        F.array_distinct("columns").alias("cols"),
    )
    names = sorted(r[0] for r in manifest.select(F.explode("cols")).distinct().collect())
    if not names:
        return manifest.select("batch_date", F.lit(None).cast("string").alias("column_name"),
                               F.lit(0).cast("long").alias("files"),
                               F.lit(0).cast("long").alias("with_column")).limit(0)
    expanded = manifest.select(
        "batch_date", "cols", F.explode(F.array(*[F.lit(n) for n in names])).alias("column_name"))
    return expanded.groupBy("batch_date", "column_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.array_contains("cols", F.col("column_name"))).alias("with_column"),
    )


def seller_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many sellers of each first month still list in every later month, and what they earn.

    Every cohort has a row for each month up to the latest one of the input.
    Rows without a date or seller are left out. Rows are added up per seller
    and month first, so a seller with many rows weighs no more than others.
    """
    rows = filled_union(spark, base).where("Fecha is not null and Id != ''")
    months = rows.groupBy("Id", F.trunc("Fecha", "month").alias("month")).agg(
        F.sum(F.col("facturacion").cast("decimal(38,10)")).alias("revenue"))
    months = pin(months.withColumn("cohort", F.min("month").over(Window.partitionBy("Id"))))
    active = months.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").cast("double").alias("revenue"))
    latest = months.agg(F.max("month")).first()[0]
    calendar = active.where("cohort = month").select("cohort", F.col("active").alias("size"), F.explode(
        F.sequence("cohort", F.lit(latest).cast("date"), F.expr("interval 1 month"))).alias("month"))
    count = F.coalesce("active", F.lit(0))
    return calendar.join(active, ["cohort", "month"], "left").select(
        "cohort", "month", "size", count.alias("active"), (count / F.col("size")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def late_batches(spark: SparkSession, base: str) -> DataFrame:
    """Batch files that landed after a file of a later business date had landed.

    ``newer_landed`` counts files g with a later date and an earlier
    landing. Dates are numbered 0..D-1 and each file is placed in one
    aligned dyadic block per level; a file's later dates split into at most
    log2(D) blocks, and each block's count of earlier landings is a running
    sum over range-partitioned slices. No pairs of files are formed.
    """
    manifest = read_table(spark, base, "batch_manifest").select(
        "batch_file", batch_date(F.col("batch_date")).alias("d"), "landed_at",
    ).where(F.col("d").isNotNull())
    dates = number_rows(manifest.select("d").distinct(), [], [F.asc("d")], out="di")
    n_dates = dates.agg(F.max("di")).first()[0] or 0
    levels = max(1, int(n_dates).bit_length())
    files = manifest.join(dates, "d").withColumn("idx", F.col("di") - 1)

    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    points = files.select(
        "batch_file", "d", "landed_at", "idx", level,
    ).select(
        "level", F.expr("shiftright(idx, level)").alias("block"), "landed_at",
        F.lit(1).alias("kind"), F.lit(1).cast("long").alias("w"),
        F.lit(None).cast("string").alias("batch_file"), F.lit(None).cast("date").alias("d"),
        F.lit(0).alias("sign"),
    )
    probes = files.withColumn("s", F.col("idx") + 1).select(
        "batch_file", "d", "landed_at", "s", level,
    ).where(
        (F.col("level") == levels) | (F.expr("shiftright(s, level)") % 2 == 1)
    ).select(
        "level",
        F.when(F.col("level") == levels, F.lit(0))
        .otherwise(F.expr("shiftright(s, level)") - 1).alias("block"),
        "landed_at", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("w"),
        "batch_file", "d",
        F.when(F.col("level") == levels, F.lit(1)).otherwise(F.lit(-1)).alias("sign"),
    )
    counted = running_sum(points.unionByName(probes), ["level", "block"],
                          [F.asc("landed_at"), F.asc("kind")], F.col("w"), out="before")
    per_file = (counted.where(F.col("kind") == 0)
                .groupBy("batch_file")
                .agg(F.sum(F.col("sign") * F.col("before")).cast("long").alias("newer_landed"),
                     F.first("d").alias("batch_date"), F.first("landed_at").alias("landed_at")))
    day_us = 86_400_000_000
    lag = F.floor((F.unix_micros("landed_at") - F.unix_date("batch_date").cast("long") * day_us) / day_us)
    return per_file.where(F.col("newer_landed") > 0).select(
        "batch_file", "batch_date", "landed_at", "newer_landed", lag.cast("int").alias("lag_days"))


def approx_distinct_sellers_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct non-empty sellers per batch date.

    A mergeable HyperLogLog sketch per date (lgConfigK 14, about 0.8%
    standard error) is built with partial aggregation, so a day's rows are
    never gathered in one place. Small cardinalities are held as exact
    coupon lists inside the sketch.
    """
    union = listing_union(spark, base)
    seller = F.when(F.col("Id").isNotNull() & (F.col("Id") != ""), F.col("Id"))
    return union.groupBy("Fecha").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(seller, 14)), F.lit(0))
        .cast("long").alias("sellers"))


def approx_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th-percentile price per exact listing title.

    ``percentile_approx`` keeps a mergeable quantile summary per title and
    combines partial summaries across tasks, with rank error about
    1/``accuracy`` of the group size.
    """
    rows = read_table(spark, base, "listing_rows").where(
        F.col("price").isNotNull() & F.col("title").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return rows.groupBy("title").agg(F.count(F.lit(1)).alias("prices"), q.alias("q")).select(
        "title", "prices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ---------------------------------------------------------------- incremental fact table

LOADED_SCHEMA = StructType([StructField("batch_file", StringType()), StructField("landed_at", TimestampType())])


def load_new_batches(spark: SparkSession, rows: DataFrame, manifest: DataFrame, target: str,
                     landed_until=None) -> int:
    """Load the batch files the fact table at ``target`` has not loaded yet.

    Pending manifest rows (optionally only those landed by ``landed_until``)
    are loaded in one commit: their fact rows are written partitioned by
    year, month and Id under ``data/commit=N`` and the (file, landed_at)
    pairs are logged with the commit. A file loaded again supersedes its
    earlier load as one unit, because readers keep only each file's latest
    committed load. A run stopped before its marker is redone in full.
    Returns the commit number, or 0 when nothing was pending.
    """
    m = manifest if landed_until is None else manifest.where(F.col("landed_at") <= F.lit(landed_until))
    loaded = commits.read_log(spark, target, LOADED_SCHEMA)
    pending = m.join(loaded, ["batch_file", "landed_at"], "left_anti")
    if pending.limit(1).count() == 0:
        return 0
    files = pending.select("batch_file")
    new_rows = fact_rows(stack_batches(rows.join(files, "batch_file", "left_semi"), pending))
    commit = commits.next_commit(spark, target)
    commits.write_commit(
        spark, target, commit, new_rows, pending.select("batch_file", "landed_at"),
        write_data=lambda df, path: write_partitioned(df, path, FACT_PARTITION_KEYS))
    return commit


def read_incremental_fact(spark: SparkSession, target: str) -> DataFrame:
    """The fact table at ``target``: each file's rows from its latest committed load."""
    log = commits.read_log(spark, target, LOADED_SCHEMA, with_commit=True)
    latest = log.groupBy("batch_file").agg(F.max("commit").alias("__c"))
    data = commits.read_data(spark, target, FACT_SCHEMA)
    current = data.join(latest, (data["batch_file"] == latest["batch_file"])
                        & (data["commit"] == latest["__c"]), "left_semi")
    return current.withColumn("Id", F.coalesce(F.col("Id"), F.lit(""))).select(*FACT_COLUMNS)


def listing_incremental_merge(spark: SparkSession, base: str, target: str | None = None,
                              runs: int = 1) -> DataFrame:
    """Bring the incremental listing fact table up to date and return it.

    With ``runs`` > 1 the manifest is loaded in that many runs cut at
    landing-time quantiles, as a scheduler would over time.
    """
    target = target or scratch_path(spark, "listing_incremental")
    rows = read_table(spark, base, "listing_rows")
    manifest = read_table(spark, base, "batch_manifest")
    cuts = []
    if runs > 1:
        probs = [i / runs for i in range(1, runs)]
        cuts = manifest.select(F.percentile_approx(F.unix_micros("landed_at"), probs, 10_000)).first()[0]
    for cut in cuts:
        until = manifest.select(F.timestamp_micros(F.lit(cut))).first()[0]
        load_new_batches(spark, rows, manifest, target, until)
    load_new_batches(spark, rows, manifest, target)
    return read_incremental_fact(spark, target)


def seller_concentration_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per batch date, the share of listing rows and revenue held by the top seller.

    Watches the hot seller that dominates the listings: rows and revenue per
    (Fecha, Id) are pre-aggregated (partial aggregation absorbs the hot
    seller), then each date keeps its top seller by rows (ties by Id) with a
    mergeable ``max(struct)``.
    """
    per_seller = filled_union(spark, base).groupBy("Fecha", "Id").agg(
        F.count(F.lit(1)).alias("rows"), money_sum("facturacion").alias("revenue"))
    top = F.max(F.struct(F.col("rows"), F.col("revenue"), F.col("Id")))
    per_day = per_seller.groupBy("Fecha").agg(
        F.sum("rows").alias("rows"), F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("sellers"), top.alias("top"))
    return per_day.select(
        "Fecha", "rows", "revenue", "sellers",
        F.col("top.Id").alias("top_id"), F.col("top.rows").alias("top_rows"),
        (F.col("top.rows") / F.col("rows")).alias("top_row_share"),
        F.when(F.col("revenue") != 0, F.col("top.revenue") / F.col("revenue")).alias("top_revenue_share"),
    )
