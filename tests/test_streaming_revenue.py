"""The streamed daily revenue keeps its totals in as many parts as asked for."""

from __future__ import annotations

import datetime as dt
import os

from gleaner.streaming.listings import read_daily_revenue, start_daily_revenue


def test_totals_are_kept_in_the_given_number_of_parts(spark, out_dir):
    """Each part costs files in every micro-batch; the listings are made up."""
    landing = f"{out_dir}/landing"
    listed = "batch_file string, Id string, title string, price double, sales long"
    spark.createDataFrame([("a", "s1", "lamp", 2.0, 3), ("a", "s1", "lamp", 1.0, 1), ("b", None, "", None, 5)], listed) \
        .write.parquet(landing)
    columns = ["Id", "title", "price", "sales"]
    manifest = spark.createDataFrame(
        [("a", "20240701", dt.datetime(2024, 7, 2), columns), ("b", "20240702", dt.datetime(2024, 7, 3), columns)],
        "batch_file string, batch_date string, landed_at timestamp, columns array<string>")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    stream = spark.readStream.schema(listed).parquet(landing)
    start_daily_revenue(stream, manifest, f"{out_dir}/target", f"{out_dir}/checkpoint", partitions=3).awaitTermination()
    parts = [d for d in os.listdir(f"{out_dir}/checkpoint/state/0") if d.isdigit()]
    assert len(parts) == 3 != int(usual)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    rows = {tuple(r) for r in read_daily_revenue(spark, f"{out_dir}/target").collect()}
    assert rows == {(dt.date(2024, 7, 1), "s1", 7.0, 4, 2), (dt.date(2024, 7, 2), "", 0.0, 5, 1)}
