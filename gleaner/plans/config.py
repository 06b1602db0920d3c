"""Column configuration: project tables onto the columns a metadata table names.

``column_config`` has one row per entry: a ``table_name`` and the list of
wanted column names (``column_name0``) in output order. Names match the
table's columns ignoring case, as Spark resolves names; the output keeps
the table's own spelling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ..session import scratch_path
from ..sources.tables import read_table

#: Tables a configuration entry may name.
KNOWN_TABLES = (
    "batch_manifest", "listing_rows", "ledger_lines", "column_config", "profile_json", "news_records",
)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep ``names`` in list order, matched ignoring case; an unknown name is an error."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n is None or n.lower() not in by_lower]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[by_lower[n.lower()] for n in names])


def known_columns(spark: SparkSession, base: str, tables: Sequence[str] = KNOWN_TABLES) -> DataFrame:
    """(table_name, lower-cased column names) of the known tables, from their schemas."""
    rows = [(t, [c.lower() for c in read_table(spark, base, t).columns]) for t in tables]
    schema = StructType([StructField("__table", StringType()), StructField("__known", ArrayType(StringType()))])
    return spark.createDataFrame(rows, schema)


def validate_config(config: DataFrame, known: DataFrame) -> DataFrame:
    """Status of every configuration row, repeats kept.

    The first that applies: ``duplicate`` (another row names the same
    table), ``unknown_table``, ``no_columns``, ``unknown_columns`` (with the
    offending names in list order), else ``ok``.
    """
    dup = config.groupBy("table_name").agg(F.count(F.lit(1)).alias("__n"))
    joined = (config.join(dup, "table_name", "left")
              .join(F.broadcast(known), F.col("table_name") == F.col("__table"), "left"))
    unknown = F.filter(
        "column_name0",
        lambda c: ~F.coalesce(F.array_contains(F.col("__known"), F.lower(c)), F.lit(False)),
    )
    status = (
        F.when(F.col("__n") > 1, "duplicate")
        .when(F.col("__table").isNull(), "unknown_table")
        .when(F.col("column_name0").isNull() | (F.size("column_name0") == 0), "no_columns")
        .when(F.size(unknown) > 0, "unknown_columns")
        .otherwise("ok")
    )
    return joined.select(
        "table_name",
        status.alias("status"),
        F.when(status == "unknown_columns", unknown)
        .otherwise(F.array().cast("array<string>")).alias("unknown"),
        "column_name0",
    )


def config_validation(spark: SparkSession, base: str) -> DataFrame:
    """Check every configuration entry against the known tables."""
    config = read_table(spark, base, "column_config")
    return validate_config(config, known_columns(spark, base)).drop("column_name0")


def config_projection(spark: SparkSession, base: str, table: str = "ledger_lines") -> DataFrame:
    """Project ``table`` onto the columns its single configuration entry names.

    Fails when zero or several entries name the table, when the list is
    null or empty, or when a listed name is not a column of the table. The
    configuration table is small and fixed, so its matching entry is read
    on the driver; the projection itself is a pruned scan.
    """
    config = read_table(spark, base, "column_config")
    entries = config.where(F.col("table_name") == table).select("column_name0").limit(2).collect()
    if len(entries) != 1:
        raise ValueError(f"expected exactly one configuration entry for {table!r}, found {len(entries)}")
    names = entries[0][0]
    if not names:
        raise ValueError(f"configuration entry for {table!r} lists no columns")
    return select_columns(read_table(spark, base, table), names)


def distinct_names(df: DataFrame) -> DataFrame:
    """Number a column's second and later occurrences (``a``, ``a_2``), as a file holds each name once."""
    names: list[str] = []
    for c in df.columns:
        new, n = c, 1
        while new.lower() in map(str.lower, [*names, *(df.columns if n > 1 else [])]):
            n += 1
            new = f"{c}_{n}"
        names.append(new)
    return df.toDF(*names)


def config_projection_all(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the projection of every valid configuration entry; report what was written.

    Returns one row per configuration row: its table, status and the
    number of projected rows (null when the entry was skipped). A column
    listed again is written under a numbered name.
    """
    out = out or scratch_path(spark, "config_projection")
    report = []
    checked = validate_config(read_table(spark, base, "column_config"), known_columns(spark, base))
    for row in checked.collect():
        rows = None
        if row["status"] == "ok":
            target = f"{out}/{row['table_name']}"
            distinct_names(select_columns(read_table(spark, base, row["table_name"]), row["column_name0"])) \
                .write.parquet(target)
            rows = spark.read.parquet(target).count()
        report.append((row["table_name"], row["status"], rows))
    schema = StructType([
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
    ])
    return spark.createDataFrame(report, schema)
