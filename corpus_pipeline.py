"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, folder), works on all that the stage before
kept, and returns a DataFrame; ``run`` writes it as Parquet and reads it back
for the next one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.language import UNDETERMINED, fit_languages, identify
from gleaner.llm.mixing import mixed_documents
from gleaner.llm.near_copies import near_copies
from gleaner.llm.packing import pack
from gleaner.session import scratch_path
from gleaner.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without a letter.

    If no document has a label, no language is learned and all texts with a letter are kept.
    """
    model = fit_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify(docs, model, "text", "__found", "__sure") \
        .where(F.col("__found") != UNDETERMINED).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id of every group of near copies, and one row for each id.

    Of rows that share an id, the one of smallest text stays. Rows without an id all stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    kept = near_copies(named).where("doc_id = component_id").select("doc_id").distinct()
    once = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"), F.xxhash64(*docs.columns))
    return named.join(kept, "doc_id", "left_semi").withColumn("__copy", F.row_number().over(once)) \
        .where("__copy = 1").select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the sources in their target weights; a document drawn twice stands there twice."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024, one row per piece."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("language", with_language), ("near copies", one_of_each), ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
