"""Small tables with the cases that are easy to get wrong. All names, articles and profiles are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gleaner.functions.people import sentences
from gleaner.plans import news, sales
from gleaner.sources.batches import stack_batches

NEWS = ("headline string, datePublished string, type string, url string, text string, lawyer_names array<string>, "
        "lawyer_link array<string>, capabilities array<string>, scraped_at timestamp")


@pytest.fixture()
def twins(spark, out_dir):
    """Two articles whose raw urls decode to the same text, and one that names nobody."""
    at = dt.datetime(2024, 7, 1)
    body = "Partner Ana Maria Lucia Fernanda Vidal advised. They deployed 5G. The team met."
    rows = [("A", "2024-07-01", "Deal Brief", "https://x.test/a%20b", body, ["Ana Maria Lucia Fernanda Vidal"], ["/p/ana"], ["Tax"], at),
            ("B", "2024-07-03", "Deal Brief", "https://x.test/a b", body, ["Ana Maria Lucia Fernanda Vidal"], ["/p/ana", None], None, at),
            ("C", None, None, "https://x.test/c", None, None, None, [], at)]
    spark.createDataFrame(rows, NEWS).write.parquet(f"{out_dir}/news_records.parquet")
    return out_dir


def test_an_article_counts_once_whatever_its_raw_url(spark, twins):
    got = news.lawyer_deal_counts(spark, twins).collect()
    assert [tuple(r) for r in got] == [("/p/ana", 1, dt.date(2024, 7, 1), dt.date(2024, 7, 3), 1)]


@pytest.mark.parametrize("job", ["news_publish_dates", "deals_by_firm_month", "person_name_keys", "people_per_capability",
                                 "lawyer_deal_counts", "article_id_collisions"])
def test_reports_do_not_read_article_bodies(spark, twins, job):
    plan = getattr(news, job)(spark, twins)._jdf.queryExecution().executedPlan().toString()
    assert "text:string" not in plan


def test_single_letters_end_sentences_only_after_digits(spark):
    row = spark.createDataFrame([("They deployed 5G. K. Ito met Dr. Lu. Done.",)], "t string")
    assert row.select(sentences(F.col("t"))).first()[0] == ["They deployed 5G.", "K. Ito met Dr. Lu.", "Done."]


def test_clashing_listing_types_are_rejected(spark):
    rows = spark.createDataFrame([("f", 1, "t", 1.0, 2)], "batch_file string, Id long, title string, price double, sales long")
    manifest = spark.createDataFrame([], "batch_file string, batch_date string, columns array<string>")
    with pytest.raises(TypeError, match="Id"):
        stack_batches(rows, manifest)


def test_quarantine_without_unfit_rows_is_empty(spark, out_dir):
    spark.createDataFrame([("f1", "A", "lamp", 10.0, 2)], "batch_file string, Id string, title string, price double, sales bigint") \
        .write.parquet(f"{out_dir}/in/listing_rows.parquet")
    spark.createDataFrame([("f1", "20240701", ["Id", "title", "price", "sales"])], "batch_file string, batch_date string, columns array<string>") \
        .write.parquet(f"{out_dir}/in/batch_manifest.parquet")
    assert sales.listing_quarantine(spark, f"{out_dir}/in", f"{out_dir}/out").count() == 0
    assert [r["side"] for r in spark.read.parquet(f"{out_dir}/out/listing").collect()] == ["clean"]
