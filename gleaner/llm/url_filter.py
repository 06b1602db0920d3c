"""URL filtering by written rules, and by association rules mined from them for all other URLs.

URLs that a written rule settles serve as labelled examples. Tokens that always
occur together in them count as one item, as no rule can tell them apart.
FP-growth finds the combinations of items that occur with a verdict often
enough; those that imply it with enough confidence become rules. An inverted
index from each rule's rarest item finds the rules that may match a URL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import pin
from ..sources.tables import read_table

#: (verdict, host, path): a rule covers its host, all subdomains, and the paths that start with its path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Verdict and text of the longest rule that fits, as a struct; null if none does."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: the labels of its host and the parts of its path, with digits as ``0``."""
    def tagged(parts: Column, tag: str) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(tag), x))

    plain = F.regexp_replace(path, "[0-9]+", "0")
    return F.array_sort(F.array_distinct(F.concat(tagged(F.split(host, r"\."), "host:"),
                                                  tagged(F.split(plain, "[/.]"), "path:"))))


def token_items(labelled: DataFrame) -> DataFrame:
    """(token, item): tokens that occur in exactly the same rows of ``labelled`` share an item, the least of them.

    The sets of rows are told apart by their size and 128 bits of their hashes.
    """
    kinds = labelled.select("tokens").distinct()
    marks = [F.bit_xor(F.xxhash64("tokens", F.lit(k))).alias(f"mark{k}") for k in range(2)]
    sets = kinds.select("tokens", F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"), *marks)
    least = sets.groupBy("n", "mark0", "mark1").agg(F.min("token").alias("item"))
    return sets.join(least, ["n", "mark0", "mark1"]).select("token", "item")


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """(needs, verdict, confidence, support, anchor) for sets of items that imply a verdict.

    ``labelled`` has ``items`` and ``verdict``. A rule is dropped if one with
    fewer of its items is as confident. ``anchor`` is its rarest item.
    """
    marked = labelled.select(F.array_append("items", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(marked)
    rules = pin(model.associationRules
                .where(F.col("consequent")[0].startswith("verdict:")
                       & ~F.exists("antecedent", lambda x: x.startswith("verdict:")))
                .select(F.array_sort("antecedent").alias("needs"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"),
                        "confidence", "support"))
    simpler = rules.select(F.explode("needs").alias("token"), F.col("needs").alias("fewer"),
                           F.col("confidence").alias("as_sure"))
    beaten = rules.select("needs", "confidence", F.explode("needs").alias("token")).join(simpler, "token").where(
        (F.size("fewer") < F.size("needs")) & (F.size(F.array_except("fewer", "needs")) == 0)
        & (F.col("as_sure") >= F.col("confidence"))).select("needs").distinct()
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    anchors = rules.select("needs", F.explode("needs").alias("token")).distinct().join(counts, "token") \
        .groupBy("needs").agg(F.min(F.struct("freq", "token"))["token"].alias("anchor"))
    return rules.join(beaten, "needs", "left_anti").join(anchors, "needs")


def with_items(rows: DataFrame, items: DataFrame) -> DataFrame:
    """``rows`` with ``items``, those of which ``tokens`` holds any token; rows without one are left out."""
    found = rows.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(items, "token") \
        .groupBy("tokens").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return rows.join(found, "tokens")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, url: str = "url",
               min_support: float = 0.005, min_confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, the written rule that fits (or null) and a verdict.

    A URL without a written rule gets the verdict of the most confident mined
    rule that it matches, and ``default`` if there is none, as for null and
    malformed URLs and when no URL is labelled. Repeated rows are judged
    alike. Columns named like the outputs are replaced.
    """
    outputs = ("host", "path", "rule", "verdict")
    kept = [F.col(c) for c in pages.columns if c not in outputs]
    rows = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")) \
        .withColumn("__written", written_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("__tokens", url_tokens(F.col("host"), F.col("path")))
    labelled = rows.where(F.col("__written").isNotNull()).select(
        F.col("__tokens").alias("tokens"), F.col("__written.verdict").alias("verdict"))
    if labelled.isEmpty():
        judged = rows.withColumn("__mined", F.lit(None).cast("string"))
    else:
        items = pin(token_items(labelled))
        mined = mine_rules(with_items(labelled, items), min_support, min_confidence)
        kinds = with_items(rows.where(F.col("__written").isNull()).select(F.col("__tokens").alias("tokens")).distinct(), items)
        verdicts = kinds.select(F.col("tokens").alias("__tokens"), "items", F.explode("items").alias("anchor")).join(mined, "anchor") \
            .where(F.size(F.array_except("needs", "items")) == 0) \
            .groupBy("__tokens").agg(F.max(F.struct("confidence", "support", "needs", "verdict"))["verdict"].alias("__mined"))
        judged = rows.join(verdicts, "__tokens", "left")
    return judged.select(*kept, "host", "path", F.col("__written.rule").alias("rule"),
                         F.coalesce("__written.verdict", "__mined", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(read_table(spark, base, "pages").select("page_id", "url")).drop("url")
