"""Golden cases for text cleaning, name keys, labels and fingerprints."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from gleaner.functions.keys import fingerprint_text
from gleaner.plans.news import publish_date


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_fingerprint_text_nulls_as_empty(spark):
    df = spark.createDataFrame([("x", None)], "a string, b string")
    assert df.select(fingerprint_text(F.col("a"), F.col("b"))).first()[0] == "x||"


def test_publish_date(spark):
    cases = {"2024-7-1": "2024-07-01", "2024-07-01": "2024-07-01", "2024-02-30": None,
             "July 1, 2024": None, "2024-07-01T10:00": None, "": None}
    for text, want in cases.items():
        got = _one(spark, publish_date, text)
        assert (str(got) if got else None) == want, text
