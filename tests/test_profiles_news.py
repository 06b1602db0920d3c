"""Profile and news jobs: parsing, layers and the laws their outputs keep."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from gleaner.plans import news, sales


def base(folder="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_news_clean_upsert_equals_clean(spark):
    target = tempfile.mkdtemp(prefix="run-")
    clean = news.clean_rows(spark, base())
    merged = news.news_clean_upsert(spark, base(), target, runs=3)
    assert merged.exceptAll(clean).count() == 0 and clean.exceptAll(merged).count() == 0


def test_link_rows_per_article(spark):
    m = news.news_mention_rows(spark, base())
    clean = news.clean_rows(spark, base())
    want = clean.select(F.size(F.filter("lawyer_link", lambda x: x.isNotNull())).alias("n")).agg(F.sum("n")).first()[0]
    assert m.where(F.col("match_source") == "link_html").count() == want


def test_type_check_example(spark):
    df = spark.createDataFrame([(" Deal Brief ",), (None,), ("news",)], "type string")
    assert df.where(news.type_violation(F.col("type"))).count() == 2


def test_listing_quarantine_law(spark):
    out = tempfile.mkdtemp(prefix="run-")
    bad = sales.listing_quarantine(spark, base("odd"), out)
    clean = spark.read.parquet(f"{out}/listing/side=clean").drop("reason")
    union = sales.listing_batches_union(spark, base("odd"))
    assert bad.count() + clean.count() == union.count()
    assert union.exceptAll(clean.unionByName(bad.drop("reason"))).count() == 0


def test_incremental_fact_equals_fact(spark):
    target = tempfile.mkdtemp(prefix="run-")
    tiny = base("sf0.001")
    inc = sales.listing_incremental_merge(spark, tiny, target, runs=2)
    full = sales.fact_rows(sales.listing_union(spark, tiny))
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
    again = sales.listing_incremental_merge(spark, tiny, target)
    assert again.count() == full.count()
