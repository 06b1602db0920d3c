"""General-ledger lines: schema conformance and repeated business keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ..session import scratch_path
from ..sources.tables import read_table

#: Declared ledger line schema; the extraction key and business key are required.
LEDGER_SCHEMA = StructType([
    StructField("line_id", LongType(), False),
    StructField("bukrs", StringType(), False),
    StructField("belnr", StringType(), False),
    StructField("gjahr", IntegerType(), False),
    StructField("buzei", IntegerType(), False),
    StructField("number", IntegerType(), True),
    StructField("not_show", IntegerType(), True),
    StructField("hkont", StringType(), True),
    StructField("shkzg", StringType(), True),
    StructField("dmbtr", DecimalType(15, 2), True),
    StructField("waers", StringType(), True),
    StructField("sgtxt", StringType(), True),
    StructField("budat", DateType(), True),
])
BUSINESS_KEY = ("bukrs", "belnr", "gjahr", "buzei")


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Give rows already known to fit ``schema`` its exact types and nullability.

    Required fields are wrapped as ``coalesce(c, <typed zero>)``, which
    Spark knows cannot be null; the zero is never used because the rows
    have been checked.
    """
    def required(f: StructField):
        zero = F.lit("") if isinstance(f.dataType, StringType) else F.lit(0)
        return F.coalesce(F.col(f.name), zero.cast(f.dataType)).alias(f.name)

    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.nullable else required(f) for f in schema.fields]
    return df.select(*cols).to(schema)


def conform(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that fit ``schema`` (cast, with its nullability) and the rest.

    A row breaks the schema when a non-nullable field is null; such rows go
    to the quarantine with the names of the offending fields.
    """
    required = [f.name for f in schema.fields if not f.nullable]
    bad = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull())
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    ok_cond = F.lit(True)
    for c in required:
        ok_cond = ok_cond & F.col(c).isNotNull()
    good = enforce_schema(typed.where(ok_cond), schema)
    quarantine = typed.where(~ok_cond).withColumn("null_fields", bad)
    return good, quarantine


def ledger_conform(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write conforming ledger lines with the declared schema and quarantine the rest."""
    out = out or scratch_path(spark, "ledger_conform")
    good, bad = conform(read_table(spark, base, "ledger_lines"), LEDGER_SCHEMA)
    bad.write.parquet(f"{out}/quarantine")
    good.write.parquet(f"{out}/lines")
    return enforce_schema(spark.read.schema(LEDGER_SCHEMA).parquet(f"{out}/lines"), LEDGER_SCHEMA)


def ledger_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Business keys that occur on more than one line, with their line ids.

    ``identical`` is true when all lines of the key agree on every column
    but ``line_id`` (nulls equal), tested as min(content) <=> max(content)
    so the check stays a mergeable partial aggregate.
    """
    lines = read_table(spark, base, "ledger_lines")
    content = F.struct(*[c for c in lines.columns if c not in ("line_id", *BUSINESS_KEY)])
    grouped = lines.groupBy(*BUSINESS_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("line_id")).alias("line_ids"),
        F.min(content).alias("__lo"),
        F.max(content).alias("__hi"),
    )
    return grouped.where(F.col("copies") > 1).select(
        *BUSINESS_KEY, "copies", "line_ids", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"))
