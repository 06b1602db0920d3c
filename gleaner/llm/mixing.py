"""Mixing sources to target weights, with exact quotas for every output shard.

Each source's documents stand in a random order fixed by a hash, and that
stream of words is cut into blocks. A source's target sets its quota of
blocks; a quota above the source's size starts the stream again. A binary
tree splits the quotas of all sources among the output shards: each half of
the shards draws its blocks without replacement, so the number from each
source follows the multivariate hypergeometric distribution. A leaf then owns
a run of each source's blocks that no other shard has, and shuffles its
documents by another hash. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import pin
from ..sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one task puts in order.
SLICE = 5_000


def uniform(seed: int, *of: Column) -> Column:
    """A number in (0, 1) fixed by ``seed`` and the columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 12) + 0.5) / float(1 << 52)


def draw_hypergeometric(good: Column, bad: Column, draws: Column, u: Column) -> Column:
    """How many of ``draws`` items, taken without replacement, are among the ``good`` ones.

    Inverts the distribution at ``u``, walking the counts within ten standard
    deviations of the mode; each probability follows from the one before.
    """
    good, bad, draws = (x.cast("double") for x in (good, bad, draws))
    every = good + bad
    mode = F.floor((draws + 1) * (good + 1) / (every + 2))
    spread = F.ceil(10 * F.sqrt(draws * good * bad * (every - draws) / F.greatest(every * every * (every - 1), F.lit(1.0)))) + 10
    counts = F.sequence(F.greatest(mode - spread, draws - bad, F.lit(0)).cast("long"),
                        F.least(mode + spread, draws, good).cast("long"))

    def following(weight: Column, k: Column) -> Column:
        return weight * (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))

    whole = F.aggregate(
        counts, F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum")),
        lambda s, k: F.struct(following(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum")),
        lambda s: s["sum"])
    return F.aggregate(
        counts, F.struct(F.lit(1.0).alias("weight"), (u * whole).alias("left"), F.lit(0).cast("long").alias("k")),
        lambda s, k: F.struct(following(s["weight"], k).alias("weight"), (s["left"] - s["weight"]).alias("left"),
                              F.when(s["left"] > 0, k).otherwise(s["k"]).alias("k")),
        lambda s: s["k"])


def draw_quotas(quotas: Column, draws: Column, u: Column) -> Column:
    """Blocks of each source among ``draws`` taken from all: one draw per source, given those before it."""
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda s, q: s + q)
    start = F.struct(F.array().cast("array<long>").alias("taken"), draws.cast("long").alias("open"), total.alias("rest"))

    def one(s: Column, q: Column) -> Column:
        draw = draw_hypergeometric(q, s["rest"] - q, s["open"], uniform(17, u, F.size(s["taken"])))
        return F.transform(F.array(draw), lambda k: F.struct(
            F.concat(s["taken"], F.array(k)).alias("taken"), (s["open"] - k).alias("open"), (s["rest"] - q).alias("rest")))[0]

    return F.aggregate(quotas, start, one, lambda s: s["taken"])


def split_among_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source, cuts): after how many of its blocks each shard's run of a source ends.

    ``quotas`` has one row per source (source, blocks); together they pass
    through one row, so sources must be a catalogue, not a key per document.
    """
    named = F.array_sort(F.collect_list(F.struct("source", "blocks")))
    nodes = quotas.agg(named.alias("all")).select(
        F.col("all.source").alias("sources"), F.col("all.blocks").alias("quotas"),
        F.lit(0).alias("first"), F.lit(shards).alias("width"))
    for _ in range((shards - 1).bit_length()):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q)
        half = F.floor(F.col("width") / 2).cast("int")
        left = draw_quotas(F.col("quotas"), F.floor(total * half / F.col("width")), uniform(seed, "first", "width"))
        nodes = pin(nodes.withColumn("left", F.when(F.col("width") > 1, left))).select("sources", F.inline(F.when(
            F.col("width") > 1, F.array(
                F.struct(F.col("left").alias("quotas"), F.col("first"), half.alias("width")),
                F.struct(F.zip_with("quotas", "left", lambda a, b: a - b).alias("quotas"),
                         (F.col("first") + half).alias("first"), (F.col("width") - half).alias("width")),
            )).otherwise(F.array(F.struct("quotas", "first", "width")))))
    runs = nodes.select("first", F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("quotas").alias("blocks"))))
    upto = F.sum("blocks").over(Window.partitionBy("source").orderBy("first"))
    return runs.select("source", "first", upto.alias("upto")).groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("first", "upto")))["upto"].alias("cuts"))


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, epochs: int) -> DataFrame:
    """Add each source's ``target``: its part of ``share`` times all words by weight, at most ``epochs`` times its size.

    What a full source leaves is shared by weight among the others. So every
    other source gets the same number of words per unit of weight, found by
    filling sources in order of the level at which they are full.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    full = F.col("source_size") * float(epochs)
    known = sizes.withColumn("weight", F.array(*map(F.lit, weights))[place].cast("double")).withColumn("level", full / F.col("weight"))
    filled = Window.orderBy("level", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(filled), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    offered = known.withColumn("offer", rest / open_weight)
    common = F.max(F.when(F.col("offer") <= F.col("level"), F.col("offer"))).over(everything)
    return offered.withColumn("target", F.least(full, F.coalesce(common * F.col("weight"), full))) \
        .drop("weight", "level", "offer")


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, epochs: int = 2, shards: int = 8,
        block_words: int = 1024, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 1) -> DataFrame:
    """``docs`` with size, source_size, target and ``draws``: the copies of each document that the mix takes.

    A draw has the words taken (fewer than the document's only where the
    target ends inside it), its output shard, and its random place there.
    Sources take the weights in turn by code point, null last. Null and empty
    texts have no words and are not drawn. Repeated rows are drawn each. An
    empty table gives no rows. Columns named like the outputs are replaced.
    The same input always gives the same mix.
    """
    outputs = ("size", "source_size", "target", "draws")
    kept = [F.col(c) for c in docs.columns if c not in outputs]
    slices = F.lit(64 + docs.count() // SLICE)
    place = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    rows = docs.select(*kept, F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("__source"),
                       F.pmod(place, slices).alias("__slice"), place.alias("__place"))
    parts = pin(rows.groupBy("__source", "__slice").agg(F.sum("size").alias("words")))
    sizes = parts.groupBy("__source").agg(F.sum("words").alias("source_size")).select(
        "__source", "source_size", F.when(F.col("__source") != "", F.substring("__source", 2, 1 << 30)).alias("source"))
    targets = pin(source_targets(sizes, weights, share, epochs).withColumn("__end", F.round("target").cast("long")))
    quotas = targets.select(F.col("__source").alias("source"), F.ceil(F.col("__end") / block_words).alias("blocks"))
    cuts = split_among_shards(quotas, shards, seed).withColumnRenamed("source", "__source")
    before = Window.partitionBy("__source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("__source", "__slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("__first")) \
        .join(targets.drop("source").join(cuts, "__source"), "__source")
    within = Window.partitionBy("__source", "__slice").orderBy("__place", key, "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, ["__source", "__slice"]).withColumn(
        "__at", F.col("__first") + F.coalesce(F.sum("size").over(within), F.lit(0)))

    def drawn(copy: Column) -> Column:
        start = F.col("__at") + copy * F.col("source_size")
        block = F.floor(start / block_words)
        return F.struct(F.least(F.col("size"), F.col("__end") - start).alias("words"),
                        F.size(F.filter("cuts", lambda cut: cut <= block)).alias("shard"),
                        F.xxhash64(F.lit(seed + 1), F.col("__place"), copy).alias("place"))

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.lit(epochs - 1)), drawn), lambda d: d["words"] > 0)
    return placed.select(*kept, "size", "source_size", "target", draws.alias("draws"))


def mixed_documents(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text", source: str = "source",
                    **options) -> DataFrame:
    """The documents of the mix with their own columns, each as often as it is drawn, in shard order.

    A copy that the end of a target cuts stays whole if at least half of it was drawn.
    """
    rows = docs.select(key, text, source, F.struct(*docs.columns).alias("whole"))
    copies = mix(rows, shards=shards, key=key, text=text, source=source, **options) \
        .select("whole", "size", F.explode("draws").alias("draw")).where(F.col("draw.words") * 2 >= F.col("size"))
    return copies.repartitionByRange("draw.shard", "draw.place").sortWithinPartitions("draw.shard", "draw.place") \
        .select("whole.*")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target.

    ``shards`` and ``places`` hold the output shard of each draw and its random place there.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", F.aggregate(
        "draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"]).alias("taken"),
        F.col("draws.shard").alias("shards"), F.col("draws.place").alias("places"))
