"""Reading landed files: batch files with drifting schemas and JSON documents."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from gleaner.sources.batches import read_batch_files, stack_batches


def test_batch_files_with_missing_columns(spark):
    root = tempfile.mkdtemp(prefix="run-")
    a, b = os.path.join(root, "a.parquet"), os.path.join(root, "b.parquet")
    spark.createDataFrame([("A", "lamp", 10.0, 2), ("B", "", 5.0, 6), ("C", "lamp", None, 1)],
                          "Id string, title string, price double, sales bigint").coalesce(1).write.parquet(a)
    spark.createDataFrame([("A", 10.0, 1)], "Id string, price double, sales bigint").coalesce(1).write.parquet(b)
    rows = read_batch_files(spark, [a, b])
    manifest = spark.createDataFrame(
        [(p, d, cols) for p, d, cols in [
            (r["batch_file"], "20240701" if "/a.parquet/" in r["batch_file"] else "20240802",
             ["Id", "title", "price", "sales"] if "/a.parquet/" in r["batch_file"] else ["Id", "price", "sales"])
            for r in rows.select("batch_file").distinct().collect()]],
        "batch_file string, batch_date string, columns array<string>")
    stacked = stack_batches(rows, manifest)
    got = sorted(((r["Id"], r["title"], str(r["Fecha"])) for r in stacked.collect()), key=repr)
    assert got == sorted([("A", None, "2024-08-02"), ("A", "lamp", "2024-07-01"), ("B", "", "2024-07-01"),
                          ("C", "lamp", "2024-07-01")], key=repr)


def test_batch_file_type_clash_is_rejected(spark):
    root = tempfile.mkdtemp(prefix="run-")
    a = os.path.join(root, "a.parquet")
    spark.createDataFrame([("A", "many")], "Id string, sales string").write.parquet(a)
    with pytest.raises(Exception):
        read_batch_files(spark, [a]).collect()
