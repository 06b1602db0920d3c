"""Line tables of profile lists, and column configurations that repeat a column. All rows are made up."""

from __future__ import annotations

import json

from gleaner.plans import config


def test_a_repeated_column_does_not_stop_the_run(spark, tiny, out_dir, monkeypatch):
    entries = spark.createDataFrame([("ledger_lines", ["belnr", "BELNR", "number"]), ("batch_manifest", ["nothing"]),
                                     ("news_records", ["url"])], "table_name string, column_name0 array<string>")
    read = config.read_table
    monkeypatch.setattr(config, "read_table", lambda s, b, name: entries if name == "column_config" else read(s, b, name))
    got = {r["table_name"]: (r["status"], r["rows"]) for r in config.config_projection_all(spark, tiny, out_dir).collect()}
    assert got == {"ledger_lines": ("ok", read(spark, tiny, "ledger_lines").count()), "batch_manifest": ("unknown_columns", None),
                   "news_records": ("ok", read(spark, tiny, "news_records").count())}
    assert spark.read.parquet(f"{out_dir}/ledger_lines").columns == ["belnr", "belnr_2", "number"]
