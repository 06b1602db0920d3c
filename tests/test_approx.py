"""Approximate jobs against exact brute force on the same rows."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from gleaner.plans import news, sales


def base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


def test_distinct_sellers_by_day(spark):
    for folder in ["sf0.01", "odd"]:
        union = sales.listing_batches_union(spark, base(folder))
        exact = {r["Fecha"]: r["n"] for r in union.groupBy("Fecha").agg(
            F.countDistinct(F.when(F.col("Id") != "", F.col("Id"))).alias("n")).collect()}
        est = {r["Fecha"]: r["sellers"] for r in sales.approx_distinct_sellers_by_day(spark, base(folder)).collect()}
        assert set(est) == set(exact)
        assert all(_within(est[k], exact[k]) for k in exact)


def test_price_quantile_ranks(spark):
    rows = spark.read.parquet(os.path.join(base("sf0.01"), "listing_rows.parquet")).where(
        F.col("price").isNotNull() & F.col("title").isNotNull())
    prices = {}
    for r in rows.select("title", "price").collect():
        prices.setdefault(r["title"], []).append(r["price"])
    got = {r["title"]: r for r in sales.approx_price_quantiles(spark, base("sf0.01")).collect()}
    assert set(got) == set(prices)
    for title, values in prices.items():
        values.sort()
        n = len(values)
        row = got[title]
        assert row["prices"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (title, q)


def test_distinct_people_by_month(spark):
    m = news.news_mention_rows(spark, base("sf0.01")).where(F.col("match_source") == "body_ml").withColumn(
        "month", F.trunc(news.publish_date(F.col("datePublished")), "month"))
    exact = {r["month"]: r["n"] for r in m.groupBy("month").agg(
        F.countDistinct(F.when(F.col("persons_ml_norm") != "", F.col("persons_ml_norm"))).alias("n")).collect()}
    est = {r["month"]: r["people"] for r in news.approx_distinct_people_by_month(spark, base("sf0.01")).collect()}
    assert est == exact
