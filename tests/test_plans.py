"""Physical plan shape: pure-Spark jobs stay in the JVM and scans read only what is used."""

from __future__ import annotations

import os

import pytest

from gleaner.plans import config, ledger, news, sales


def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    sales.seller_daily_revenue, sales.seller_ranking_topk, sales.title_units_by_month,
    sales.listing_quality_report, sales.approx_price_quantiles, sales.approx_distinct_sellers_by_day,
    ledger.ledger_repeated_lines, config.config_validation,
    news.news_type_check,
])
def test_no_python_in_plan(spark, job):
    text = plan_text(job(spark, base()))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_used_columns(spark):
    text = plan_text(sales.seller_daily_revenue(spark, base()))
    listing_scan = [line for line in text.splitlines() if "listing_rows.parquet" in line]
    assert listing_scan and all("title" not in line for line in listing_scan)


def test_manifest_broadcast_after_size_check(spark):
    text = plan_text(sales.seller_daily_revenue(spark, base()))
    assert "BroadcastHashJoin" in text


def test_text_decoding_is_arrow_batched(spark):
    text = plan_text(news.clean_rows(spark, base()))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
