"""Jobs compared with their reference SQL in DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from gleaner.plans import config, ledger, news, sales
from gleaner.plans.reference_sql import statements

TABLES = ["batch_manifest", "listing_rows", "ledger_lines", "column_config", "profile_json", "news_records"]
JOBS = {
    "listing_batches_union": sales.listing_batches_union,
    "seller_daily_revenue": sales.seller_daily_revenue,
    "seller_ranking": sales.seller_ranking,
    "seller_ranking_topk": sales.seller_ranking_topk,
    "seller_concentration_by_day": sales.seller_concentration_by_day,
    "seller_monthly_revenue": sales.seller_monthly_revenue,
    "seller_cohort_retention": sales.seller_cohort_retention,
    "title_units_by_month": sales.title_units_by_month,
    "listing_duplicate_rows": sales.listing_duplicate_rows,
    "late_batches": sales.late_batches,
    "listing_quality_report": sales.listing_quality_report,
    "listing_quarantine": lambda spark, base: sales.listing_quarantine(spark, base, tempfile.mkdtemp(prefix="run-")),
    "batch_schema_drift": sales.batch_schema_drift,
    "config_projection": config.config_projection,
    "config_validation": config.config_validation,
    "ledger_repeated_lines": ledger.ledger_repeated_lines,
    "news_type_check": news.news_type_check,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    sql_rows = con.sql(statements()[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, base).collect()]
    assert _bag(got) == _bag(sql_rows)
