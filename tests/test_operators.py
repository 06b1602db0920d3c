"""Distributed numbering, latest rows and late-batch counting against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from gleaner.operators import rows
from gleaner.operators.ordering import number_rows, running_sum, top_k
from gleaner.operators.rows import drop_empty_array_columns, latest_by


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    groups = ["a", "b", None, "hot"]
    out = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.4 else rnd.choice(groups)
        out.append((g, rnd.choice([1.0, 2.0, 3.0, None]), f"k{i:04d}"))
    return out


def test_number_rows_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double, k string").repartition(5)
    got = {(r["g"], r["k"]): r["rn"] for r in
           number_rows(df, ["g"], [F.desc_nulls_last("v"), F.asc("k")], out="rn").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g],
                         key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        for i, r in enumerate(members, 1):
            want[(g, r[2])] = i
    assert got == want


def test_running_sum_global(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(50)], "i int, w int").repartition(4)
    got = {r["i"]: r["s"] for r in running_sum(df, [], [F.asc("i")], F.col("w").cast("long"), "s").collect()}
    total, want = 0, {}
    for i in range(50):
        total += i % 3
        want[i] = total
    assert got == want


def test_top_k(spark):
    df = spark.createDataFrame([(f"s{i}", float(i % 7)) for i in range(30)], "Id string, revenue double")
    got = [(r["Id"], r["row_num"]) for r in top_k(df, 3, [F.desc("revenue"), F.asc("Id")]).orderBy("row_num").collect()]
    assert got == [("s13", 1), ("s20", 2), ("s27", 3)]


def test_latest_by_keeps_whole_row(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("u1", t, "old"), ("u1", t + dt.timedelta(days=1), "new"), ("u2", t, "only"), (None, t, "n1"),
            (None, t + dt.timedelta(hours=1), "n2")]
    df = spark.createDataFrame(rows, "url string, scraped_at timestamp, body string")
    got = {r["url"]: r["body"] for r in latest_by(df, ["url"], ["scraped_at"]).collect()}
    assert got == {"u1": "new", "u2": "only", None: "n2"}


def test_drop_empty_array_columns(spark):
    df = spark.createDataFrame([([], [None]), (None, [])], "a array<string>, b array<string>")
    assert drop_empty_array_columns(df).columns == ["b"]
    assert drop_empty_array_columns(df.limit(0)).columns == []


def test_grouping_distinct_rows_takes_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 100)
    frame = spark.range(1000).select((F.col("id") % 990).alias("a"), (F.col("id") % 45).cast("string").alias("b"))
    dealt = rows.gathered(frame, ["a", "b"])
    assert dealt.rdd.getNumPartitions() == 11
    twice = dealt.groupBy("a", "b").count()
    assert twice.where("count = 2").count() == 10 and twice.count() == 990
    plan = twice._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
