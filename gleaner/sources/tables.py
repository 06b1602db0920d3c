"""Reading the landed tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Column selection and filters applied later are pushed into the Parquet
    scan by Catalyst, so callers read only what they use.
    """
    return spark.read.parquet(table_path(base, name))
