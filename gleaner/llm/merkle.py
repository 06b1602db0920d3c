"""A Merkle manifest of a table: one digest for each part, one for the whole, and a proof for every row.

The rows of each part are leaves in a fixed order. Every ``FANOUT`` neighbours
are pivoted into the columns of one row; the columns joined are hashed into
the parent, and all but a child's own column are that child's siblings. The
parts' digests are the leaves of a last tree. So a row's digest and the
siblings on its way up give the digest of the whole table, and a changed,
missing or added row is found without reading the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import running_sum
from ..session import pin

#: Children of one parent.
FANOUT = 8
SLOTS = tuple(f"slot{k}" for k in range(FANOUT))
#: A run that holds all that is left of its tree: the one node is the tree's digest.
ALONE = "run = 0 and slot1 is null"
#: Of each level from a node upwards: the siblings' digests to the left and to the right, each run joined.
PATH_TYPE = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its byte count, a colon and its text, or as ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, lowest level first and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The table's digest as it follows from a row's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda own, p: F.sha2(F.concat(p["left"], own, p["right"]), 256))


def _pivot(nodes: DataFrame) -> DataFrame:
    """One row for every run of ``FANOUT`` neighbours, with their digests side by side and their parent's."""
    slots = [F.max(F.when(F.col("place") % FANOUT == k, F.col("digest"))).alias(s) for k, s in enumerate(SLOTS)]
    runs = nodes.groupBy("tree", F.expr(f"place div {FANOUT}").alias("run")).agg(*slots)
    return pin(runs.withColumn("digest", F.sha2(F.concat_ws("", *SLOTS), 256)))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The runs of every level of all trees, lowest first. Each level has an eighth of the rows of the one below."""
    levels, left = [], None
    while left != 1:
        left = -(-left // FANOUT) if levels else 1 + (nodes.agg(F.max("place")).first()[0] or 0)
        levels.append(_pivot(nodes))
        nodes = levels[-1].where(f"not ({ALONE})").select("tree", F.col("run").alias("place"), "digest")
    return levels


def _under(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Give each node the digests and the path of its run, led by its own siblings."""
    slot = F.col("place") % FANOUT
    left = F.concat_ws("", *[F.when(slot > k, F.col(s)) for k, s in enumerate(SLOTS)])
    right = F.concat_ws("", *[F.when(slot < k, F.col(s)) for k, s in enumerate(SLOTS)])
    own = F.array(F.struct(left.alias("left"), right.alias("right")))
    above = runs.select(F.col("tree").alias("__tree"), "run", *SLOTS, "subroot", "root", F.col("path").alias("__above"))
    return nodes.join(above, (F.col("tree") == F.col("__tree")) & (F.expr(f"place div {FANOUT}") == F.col("run"))) \
        .withColumn("path", F.when(F.expr(ALONE), F.col("__above")).otherwise(F.concat(own, "__above"))) \
        .drop("__tree", "run", *SLOTS, "__above")


def _with_paths(levels: list[DataFrame], tops: DataFrame | None) -> DataFrame:
    """The lowest runs with their paths; above a tree's digest stands what ``tops`` holds for it, or nothing."""
    found = None
    for runs in reversed(levels):
        ended = runs.where(ALONE).withColumn("subroot", F.col("slot0"))
        ended = ended.join(tops, "tree") if tops is not None else \
            ended.withColumn("root", F.col("slot0")).withColumn("path", F.array().cast(PATH_TYPE))
        if found is not None:
            inner = runs.where(f"not ({ALONE})").select("tree", F.col("run").alias("place"), F.struct("*").alias("node"))
            ended = ended.unionByName(_under(inner, found).select("node.*", "subroot", "root", "path"))
        found = ended
    return found


def manifest(rows: DataFrame, part: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to ``rows``, whose column ``leaf`` holds a digest of each.

    Leaves stand in each ``part`` by ``order`` (nulls first), rows of equal
    ``order`` by digest; repeated rows are a leaf each. Parts stand in byte
    order, the null part first. ``fold`` gives back ``root`` from any leaf and
    its ``path``. An empty table gives no rows. Columns of ``rows`` named like
    the three new ones are replaced.

    Numbering and pivots work on digests alone and spread each part over many
    tasks, however large it is.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    named = rows.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(leaf).alias("digest"),
                        F.col(order).alias("order"))
    placed = pin(running_sum(named, ["tree"], [F.asc_nulls_first("order"), F.asc("digest")], out="place")
                 .select("row", "tree", "digest", (F.col("place") - 1).alias("place")))
    levels = _levels(placed.select("tree", "place", "digest"))
    ends = [runs.where(ALONE).select(F.col("tree").alias("part"), F.lit("").alias("tree"),
                                     F.col("slot0").alias("digest")) for runs in levels]
    parts = ends[0]
    for more in ends[1:]:
        parts = parts.unionByName(more)
    parts = pin(running_sum(parts, [], [F.asc("part")], out="place").withColumn("place", F.col("place") - 1))
    tops = _under(parts, _with_paths(_levels(parts.select("tree", "place", "digest")), None))
    tops = pin(tops.select(F.col("part").alias("tree"), "root", "path"))
    return _under(placed, _with_paths(levels, tops)).select("row.*", "subroot", "root", "path")
