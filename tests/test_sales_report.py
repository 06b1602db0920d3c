"""The flagship sales report on the smallest table set: all three outputs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gleaner.plans import sales


def test_sales_report_outputs(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "report")
    ranking = sales.sales_report(spark, base, out)
    n = ranking.count()
    assert sorted(r[0] for r in ranking.select("row_num").collect()) == list(range(1, n + 1))
    csv = spark.read.schema("Id string, revenue double, row_num int").csv(f"{out}/ranking")
    assert csv.count() == n and csv.where(F.col("row_num").isNull()).count() == 0
    units = spark.read.parquet(f"{out}/title_units")
    want = sales.title_units(sales.fact_rows(sales.listing_union(spark, base)))
    assert units.exceptAll(want).count() == 0 and want.exceptAll(units).count() == 0
    fact = spark.read.parquet(f"{out}/fact")
    assert set(fact.columns) >= {"year", "month", "Id", "facturacion"}
    assert fact.count() == spark.read.parquet(os.path.join(base, "listing_rows.parquet")).count()
    with pytest.raises(Exception):
        sales.write_csv(ranking, f"{out}/ranking")


def test_ranking_example(spark):
    rows = spark.createDataFrame(
        [("f1", "A", "lamp", 10.0, 2), ("f1", "B", "", 5.0, 6), ("f1", "C", "lamp", None, 1),
         ("f2", "A", None, 10.0, 1)],
        "batch_file string, Id string, title string, price double, sales bigint")
    manifest = spark.createDataFrame(
        [("f1", "20240701", ["Id", "title", "price", "sales"]), ("f2", "20240802", ["Id", "price", "sales"])],
        "batch_file string, batch_date string, columns array<string>")
    fact = sales.fact_rows(sales.stack_batches(rows, manifest))
    got = [tuple(r) for r in sales.rank_sellers(sales.seller_revenue(fact)).orderBy("row_num").collect()]
    assert got == [("A", 30.0, 1), ("B", 30.0, 2), ("C", 0.0, 3)]
    assert [tuple(r) for r in sales.title_units(fact).collect()] == [("lamp", 3)]
    parts = sorted({(r["year"], r["month"], r["Id"]) for r in fact.collect()})
    assert parts == [("2024", "07", "A"), ("2024", "07", "B"), ("2024", "07", "C"), ("2024", "08", "A")]
    raw = sales.with_revenue(sales.stack_batches(rows, manifest))
    assert raw.where(F.col("Id") == "C").first()["facturacion"] is None
