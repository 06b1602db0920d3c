"""Near copies by a grouped prefix join on word shingles.

If two sets are similar enough, they share one of the first few shingles in
any common order. Rare shingles come first in it, so passages that many
documents quote seldom lead to candidates. Documents with the same first
shingles and the same size form one group, which enters the join once. Lists
of groups that share a shingle give candidate pairs of groups, those expand
to their distinct texts, and exact set sizes decide.

What is wanted is which documents hang together, not every pair. So each
list first compares its texts with one member of its largest component.
Groups with texts still apart after that are paired with all others of their
lists, as far as sizes and the places of the shared shingle allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import pin, ship_package
from ..sources.tables import read_table
from .shingles import scramble, shingle_sets

#: The frequency table has this many slots of one byte, whatever the size of the corpus.
SLOT_BITS = 20
#: Shingles counted together in a task before the repeated ones leave it.
COUNTED = 4_000_000
#: Shingles seen less often than this count as rare.
COMMON = 8
#: Bits of the table that tells which ids may be needed, whatever the number of ids.
SIEVE = 1 << 22
#: Rows whose sets a worker holds at once.
HELD_ROWS = 256
#: Bits of a set's parity sketch.
SKETCH = 4096


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to hold the sets of."""
    for batch in batches:
        for start in range(0, len(batch), HELD_ROWS):
            yield batch.slice(start, HELD_ROWS)


def shingle_frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """A fixed-size table of how common shingles are: the logarithm of the count of the commonest in each slot.

    All texts are counted. Each task sends on only the shingles that it has
    seen more than once, which finds every shingle that is common overall.
    The table decides an order, so a slot that shingles share costs time, not
    results.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            found, count = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(found[count > 1].view(np.int64)), pa.array(count[count > 1])],
                                              ["shingle", "n"])

        size = 0
        for batch in few_rows(batches):
            for found in shingle_sets(batch["text"].to_pylist(), words):
                held.append(found)
                size += len(found)
                if size > COUNTED:
                    yield flush()
                    size = 0
        yield flush()

    slots = texts.mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= COMMON).groupBy(F.shiftrightunsigned("shingle", 64 - SLOT_BITS).alias("slot")) \
        .agg(F.floor(F.log2(F.max("n"))).cast("int").alias("level")).toArrow()
    table = np.zeros(1 << SLOT_BITS, np.uint8)
    table[slots["slot"].to_numpy()] = np.minimum(slots["level"].to_numpy(), 63)
    return table


def set_prefixes(rows: DataFrame, words: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """(id, size, same, group, prefix, sketch) of each row.

    ``same`` is equal for equal sets, ``group`` for equal prefixes and sizes.
    ``sketch`` tells for each slot whether an odd number of shingles falls in it.
    """
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            out = []
            for found in shingle_sets(batch["text"].to_pylist(), words):
                size = len(found)
                level = frequency[found >> np.uint64(64 - SLOT_BITS)].astype(np.uint64)
                order = (level << np.uint64(57)) | (found >> np.uint64(7))
                length = size - -(-percent * size // 100) + 1 if size else 0
                prefix = np.sort(np.partition(order, length - 1)[:length]) if size else order
                summary = np.array([scramble(found).sum(), np.bitwise_xor.reduce(found, initial=0), size], np.uint64)
                group = scramble(prefix * (2 * np.arange(length, dtype=np.uint64) + 1)).sum() + np.uint64(size)
                odd = np.bincount((found % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1
                out.append((size, summary.tobytes(), int(np.uint64(group).view(np.int64)), prefix.view(np.int64),
                            np.packbits(odd.astype(np.uint8)).view(np.int64)))
            size, same, group, prefix, sketch = zip(*out, strict=True) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(size, pa.int64()), pa.array(same, pa.binary()), pa.array(group, pa.int64()),
                 pa.array(prefix, pa.list_(pa.int64())), pa.array(sketch, pa.list_(pa.int64()))],
                ["id", "size", "same", "group", "prefix", "sketch"])

    return rows.mapInArrow(prefixes, f"id {rows.schema['id'].dataType.simpleString()}, size long, same binary, "
                                     "group long, prefix array<long>, sketch array<long>")


def sets_of(ids: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """(id, shingles) of the rows named by ``ids``, and of few others as long as those are few.

    A table of fixed size, which the driver reads, tells which rows may be
    named. It spares the join after it from moving sets that cannot match.
    """
    def slot(name: str):
        return F.pmod(F.xxhash64(name), F.lit(SIEVE))

    at = slot(ids.columns[0])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
    marked = ids.groupBy(F.floor(at / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(SIEVE // 64, np.int64)
    marks[marked["word"].to_numpy()] = marked["bits"].to_numpy()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            place = batch["slot"].to_numpy()
            batch = batch.filter(pa.array((marks[place // 64] >> (place % 64) & 1).astype(bool)))
            found = [x.view(np.int64) for x in shingle_sets(batch["text"].to_pylist(), words)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    return rows.select("id", "text", slot("id").alias("slot")).mapInArrow(
        sets, f"id {rows.schema['id'].dataType.simpleString()}, shingles array<long>")


def group_lists(found: DataFrame) -> DataFrame:
    """(group, list, place): the groups that share a prefix shingle with another one.

    ``place`` counts the shingles before it in the group's prefix. Near copies
    share most of their prefixes, so many shingles name the very same groups.
    The first of these in the common order, so in each prefix, stands for all.
    """
    posts = found.where("size > 0").select(F.posexplode("prefix").alias("place", "list"), "group")
    shared = posts.groupBy("list").agg(F.min("group").alias("one"), F.max("group").alias("other")) \
        .where("one != other").select("list")
    members = pin(posts.join(shared, "list").groupBy("list", "group").agg(F.min("place").alias("place")))
    marks = [F.bit_xor(F.xxhash64("group", F.lit(k))) for k in range(2)]
    kept = members.groupBy("list").agg(F.struct(F.count(F.lit(1)), *marks).alias("groups")) \
        .groupBy("groups").agg(F.min("list").alias("list")).select("list")
    return members.join(kept, "list", "left_semi").select("group", "list", "place")


def reachable(size: str, place: str, other_size: str, other_place: str, percent: int):
    """Whether two sets can be similar enough if the shingle at these places is the first that they share.

    Nothing before it is shared, so what follows bounds the intersection. A
    similar pair passes in the list of its first shared shingle, if in no other.
    """
    most = F.least(F.col(size) - F.col(place), F.col(other_size) - F.col(other_place))
    return most * (100 + percent) >= (F.col(size) + F.col(other_size)) * percent


def plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their sketches do not rule out.

    Every slot in which two sketches differ holds a shingle that only one of
    the sets has, so no pair that is similar enough is lost.
    """
    both = pairs.join(sketches.toDF("a", "x_size", "x"), "a").join(sketches.toDF("b", "y_size", "y"), "b")
    apart = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    return both.where(apart * (100 + percent) <= (F.col("x_size") + F.col("y_size")) * (100 - percent)).select("a", "b")


def confirmed(pairs: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union."""
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), rows, words)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared * 100 >= (F.size("x") + F.size("y") - shared) * percent).select("a", "b")


def group_pairs(marked: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts (id, other) still apart, from the pairs of groups that can be similar enough.

    Groups are paired and filtered first, each pair once whatever the number
    of lists that it shares; only what is left expands to texts.
    """
    groups = marked.join(pivots.select("list", "main"), "list").groupBy("list", "main", "group", "size", "place") \
        .agg(F.min("part").alias("low"), F.max("part").alias("high")) \
        .withColumn("apart", (F.col("low") != F.col("main")) | (F.col("high") != F.col("main")))
    others = groups.select("list", *(F.col(c).alias(f"other_{c}") for c in ("group", "size", "place", "low", "high", "apart")))
    pairs = groups.where("apart").join(others, "list").where(
        reachable("size", "place", "other_size", "other_place", percent)
        & F.expr("(low != high OR other_low != other_high OR low != other_low) AND (NOT other_apart OR group <= other_group)")) \
        .select("group", "other_group").distinct()
    texts = marked.select("group", "id", "part").distinct()
    return pairs.join(texts, "group").join(texts.toDF("other_group", "other", "other_part"), "other_group") \
        .where("part != other_part")


def link_lists(lists: DataFrame, sketches: DataFrame, rows: DataFrame, words: int, percent: int, rounds: int = 3) -> DataFrame:
    """Links (a, b) that connect every two texts in the same component of the similarity graph.

    ``lists`` has (list, group, place, id, size): texts that share a list may be similar.
    ``sketches`` has (id, size, sketch), and ``rows`` the texts themselves.
    """
    links = tested = None
    for turn in range(rounds + 1):
        if links is None:
            marked = lists.withColumn("part", F.col("id"))
        else:
            parts = connected_components(links, "a", "b").toDF("id", "root")
            marked = lists.join(parts, "id", "left").withColumn("part", F.coalesce("root", "id")).drop("root")
        marked = pin(marked)
        # The text with the fewest rare shingles is the likeliest original of a list, so it is tried first.
        rank = F.col("place") if turn == 0 else F.lit(0)
        pivots = marked.groupBy("list", "part").agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct(rank.alias("rank"), F.xxhash64(F.lit(turn), "id").alias("draw"), "id", "size", "place")).alias("pivot")) \
            .groupBy("list").agg(
                F.max(F.struct("n", (-F.col("pivot.rank")).alias("rank"), F.xxhash64("part").alias("tie"),
                               F.col("part").alias("main"), "pivot")).alias("top"),
                F.sum("n").alias("all")).where(F.col("top.n") < F.col("all")) \
            .select("list", "top.main", F.col("top.pivot.id").alias("other"), F.col("top.pivot.size").alias("other_size"),
                    F.col("top.pivot.place").alias("other_place"))
        pivots = pin(pivots)
        if links is not None and pivots.isEmpty():
            break
        if turn < rounds:
            pairs = marked.join(pivots, "list").where(
                (F.col("part") != F.col("main")) & reachable("size", "place", "other_size", "other_place", percent))
        else:
            pairs = group_pairs(marked, pivots, percent)
        pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        pairs = pin(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        tested = pairs if tested is None else tested.unionByName(pairs)
        found = pin(confirmed(pin(plausible(pairs, sketches, percent)), rows, words, percent))
        links = found if links is None else links.unionByName(found)
    return links


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_shingles, component_id) of every row.

    Documents are linked if their shingle sets share at least ``percent`` of
    their union; ``component_id`` is the smallest key reachable by links, the
    document's own included. Null, empty and blank texts have no shingles and
    no links. Rows with the same key are one document. An empty table gives
    no rows. Columns other than ``key`` and ``text`` are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    frequency = shingle_frequencies(rows.select("text"), words)
    found = pin(set_prefixes(rows, words, percent, frequency))
    texts = pin(found.where("size > 0").groupBy("group", "same", "size").agg(F.min("id").alias("id")))
    within = texts.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "group", F.col("group").alias("list"), F.lit(0).alias("place"))
    lists = pin(group_lists(found).unionByName(within).join(texts, "group").select("list", "group", "place", "id", "size"))
    links = link_lists(lists, found.select("id", "size", "sketch"), rows, words, percent)
    parts = connected_components(links, "a", "b").toDF("text_id", "root")
    named = texts.select("same", F.col("id").alias("text_id")).join(parts, "text_id", "left") \
        .select("same", F.coalesce("root", "text_id").alias("component_id"))
    return found.join(named, "same", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy components of all documents: four-word shingles, 85 percent of the union shared."""
    return near_copies(read_table(spark, base, "documents"), words=4, percent=85)
