"""Dated listing batches: stacking batch files that carry drifting schemas.

Each landed batch file has a row in a manifest giving its business date
(``yyyyMMdd`` text) and the columns the file really has. The rows of all
files are stacked by column name; a column the file lacks is null for its
rows, and each row is stamped with its file's business date as ``Fecha``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType


#: The listing columns and their types, as batch files carry them.
LISTING_TYPES: dict[str, DataType] = {
    "Id": StringType(),
    "title": StringType(),
    "price": DoubleType(),
    "sales": LongType(),
}
LISTING_COLUMNS = tuple(LISTING_TYPES)


def batch_date(text: Column) -> Column:
    """Parse ``yyyyMMdd`` text to a date; invalid text gives null."""
    return F.try_to_date(text, "yyyyMMdd")


def read_batch_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read landed batch files into one table with a ``batch_file`` column.

    Files are read in one scan with schema merging, so a column missing
    from some files comes back null for their rows. A file whose column
    type clashes with another (or with the declared listing types) is
    rejected with an error rather than coerced.
    """
    df = spark.read.option("mergeSchema", True).parquet(*paths)
    for name, want in LISTING_TYPES.items():
        match = [f for f in df.schema.fields if f.name.lower() == name.lower()]
        if match and match[0].dataType != want:
            raise TypeError(f"batch column {match[0].name} is {match[0].dataType}, expected {want}")
    cols = [
        (F.col(name) if any(f.name.lower() == name.lower() for f in df.schema.fields)
         else F.lit(None).cast(t)).alias(name)
        for name, t in LISTING_TYPES.items()
    ]
    return df.select(F.col("_metadata.file_path").alias("batch_file"), *cols)


def stack_batches(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Stack listing rows by column name and stamp each with its batch date.

    ``rows`` holds the rows of all batch files with their ``batch_file``;
    ``manifest`` has one row per file (``batch_file``, ``batch_date``,
    ``columns``). A column absent from the file's ``columns`` list is
    nulled for that file's rows (names match ignoring case, as Spark
    resolves columns); rows of a file without a manifest row keep their
    values and get a null ``Fecha``. Repeats are kept and nothing is
    trimmed or filled.

    A listing column of another type than declared is an error, not a cast.
    """
    clashes = {f.name: f.dataType.simpleString() for f in rows.schema
               if f.name in LISTING_TYPES and f.dataType != LISTING_TYPES[f.name]}
    if clashes:
        raise TypeError(f"listing columns have other types than declared: {clashes}")
    meta = manifest.select(
        F.col("batch_file").alias("__mf"),
        batch_date(F.col("batch_date")).alias("Fecha"),
        F.transform("columns", lambda c: F.lower(c)).alias("__cols"),
        F.lit(True).alias("__known"),
    )
    joined = rows.join(meta, rows["batch_file"] == meta["__mf"], "left")

    def present(name: str) -> Column:
        listed = F.array_contains(F.col("__cols"), F.lit(name.lower()))
        return F.when(F.col("__known").isNull() | F.coalesce(listed, F.lit(False)), F.col(name))

    return joined.select(
        "batch_file",
        "Fecha",
        *[present(name).alias(name) for name in LISTING_TYPES],
    )
