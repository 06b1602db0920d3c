"""Shared beginnings of conversations: every distinct first part with who shares it and what it would save.

A conversation is a path of nodes, one for each of its first turns, from a
root without turns. A node is known by a 128-bit hash of all turns up to it.
Each task gathers the paths that it meets in a z-fast trie, which holds a
chain of nodes without a branch as one edge, and passes on every node once
with its counts; Spark adds up the tasks' counts. The sums over subtrees need
no walk: each node belongs to its smallest member, and what a member's nodes
add up to is handed to the nodes above them on its path.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import running_sum
from ..session import pin, ship_package

#: Nodes of one conversation in one row, so that no row grows with a conversation.
SEGMENT = 256
#: Nodes a task gathers before it passes them on and starts anew.
GATHERED = 1_000_000
#: Conversation ids of one row of a list that is hashed as a whole.
ID_RANGE = 10_000
NODE = "depth long, a long, b long, up_a long, up_b long, size long, members long, conv_id long"


def fattest(above: int, end: int) -> int:
    """The number in (above, end] that the highest power of two divides."""
    return end & (-1 << (above ^ end).bit_length() - 1)


class Edge:
    """A chain of nodes of one path, at ``above`` < position <= ``end``; only its last node branches.

    ``siblings`` is the table of edges that the edge itself stands in.
    """

    __slots__ = ("above", "end", "keys", "sizes", "first", "members", "least", "below", "siblings")

    def __init__(self, above: int, end: int, keys: list[bytes], sizes: list[int], first: int):
        self.above, self.end, self.keys, self.sizes, self.first = above, end, keys, sizes, first
        self.members, self.least, self.below = 0, None, {}

    def key(self, position: int) -> bytes:
        return self.keys[position - self.first]

    def hang(self, siblings: dict[bytes, Edge]) -> None:
        siblings[self.key(self.above + 1)] = self
        self.siblings = siblings


class ZFastTrie:
    """Paths of keys, where a key stands for a position and all that comes before it.

    ``handles`` finds an edge by the key at its two-fattest position, so the
    edge where a path leaves the trie is found in as many steps as the path's
    length has binary digits. Paths may start at any position; those that do
    not start at the root hang from the key before their first one.
    """

    def __init__(self):
        self.handles: dict[bytes, Edge] = {}
        self.tops: dict[bytes, Edge] = {}
        self.before: dict[bytes, bytes | None] = {}
        self.size = 0

    def _exit(self, keys: list[bytes], first: int) -> tuple[Edge | None, int]:
        """The edge of the last node that the path shares with the trie, and that node's position."""
        low = first - 1
        high = end = low + len(keys)
        edge = None
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(keys[middle - first])
            if found is None:
                high = middle - 1
            elif found.end <= end and found.key(found.end) == keys[found.end - first]:
                edge, low = found, found.end
            else:
                edge = found
                break
        else:
            below = self.tops if edge is None else edge.below
            follows = below.get(keys[low + 1 - first]) if low < end else None
            if follows is None:
                return edge, low
            edge = follows
        places = range(edge.above + 1, min(edge.end, end) + 1)
        return edge, edge.above + bisect_left(places, True, key=lambda p: edge.key(p) != keys[p - first])

    def insert(self, keys: list[bytes], sizes: list[int], first: int, member: int, before: bytes | None) -> None:
        """Add a path of ``member`` whose first key stands at position ``first``, after the key ``before``."""
        end = first + len(keys) - 1
        self.before[keys[0]] = before
        edge, shared = self._exit(keys, first)
        if edge is not None and shared < edge.end:
            upper = Edge(edge.above, shared, edge.keys, edge.sizes, edge.first)
            upper.hang(edge.siblings)
            edge.above = shared
            edge.hang(upper.below)
            self.hold(upper, edge)
            edge = upper
        if shared < end:
            rest = Edge(shared, end, keys, sizes, first)
            rest.hang(self.tops if edge is None else edge.below)
            self.hold(rest)
            self.size += end - shared
            edge = rest
        edge.members += 1
        edge.least = member if edge.least is None else min(edge.least, member)

    def hold(self, *edges: Edge) -> None:
        for edge in edges:
            self.handles[edge.key(fattest(edge.above, edge.end))] = edge

    def nodes(self) -> Iterator[tuple[int, bytes, bytes | None, int, int, int]]:
        """Every node once: position, key, key before it, size, members, smallest member."""
        edges = list(self.tops.values())
        for edge in edges:
            edges += edge.below.values()
        for edge in reversed(edges):
            for branch in edge.below.values():
                edge.members += branch.members
                edge.least = branch.least if edge.least is None else min(edge.least, branch.least)
        for edge in edges:
            for p in range(edge.above + 1, edge.end + 1):
                key = edge.key(p)
                yield (p, key, edge.key(p - 1) if p > edge.first else self.before[key], edge.sizes[p - edge.first],
                       edge.members, edge.least)


def _key_bytes(a: pa.Array, b: pa.Array) -> list[bytes]:
    both = np.stack([a.to_numpy(), b.to_numpy()], 1).tobytes()
    return [both[i:i + 16] for i in range(0, len(both), 16)]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert path segments batch by batch and pass on the nodes of each trie that is full, and of the last."""
    trie = ZFastTrie()
    for batch in batches:
        paths = batch.column("path")
        bounds = (paths.offsets.to_numpy() - paths.offsets[0].as_py()).tolist()
        turns = paths.flatten()
        keys = _key_bytes(turns.field("a"), turns.field("b"))
        sizes = turns.field("size").to_pylist()
        depths = turns.field("depth").to_numpy()
        before = _key_bytes(batch.column("up_a"), batch.column("up_b"))
        for k, member in enumerate(batch.column("conv_id").to_pylist()):
            own = slice(bounds[k], bounds[k + 1])
            depth = int(depths[own.start])
            trie.insert(keys[own], sizes[own], depth + 1, member, before[k] if depth else None)
        if trie.size > GATHERED:
            yield from _rows_of(trie)
            trie = ZFastTrie()
    yield from _rows_of(trie)


def _rows_of(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
    nodes = trie.nodes()
    while rows := list(islice(nodes, 50_000)):
        place, key, up, size, members, least = zip(*rows, strict=True)
        a, b = np.frombuffer(b"".join(key), np.int64).reshape(-1, 2).T
        up_a, up_b = np.frombuffer(b"".join(u or bytes(16) for u in up), np.int64).reshape(-1, 2).T
        top = np.array([u is None for u in up])
        yield pa.record_batch([
            pa.array(np.array(place, np.int64) - 1), pa.array(a.copy()), pa.array(b.copy()),
            pa.array(up_a.copy(), mask=top), pa.array(up_b.copy(), mask=top), pa.array(size, pa.int64()),
            pa.array(members, pa.int64()), pa.array(least, pa.int64())], [f.split()[0] for f in NODE.split(", ")])


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the id lists of each node, whose parts arrive in order, without holding a list."""
    names = ["a", "b", "ends"]
    last, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "ids")], strict=True):
            if (a, b) == last:
                state.update(b"," + ids.encode())
                continue
            if last:
                done.append((*last, state.hexdigest()))
            last, state = (a, b), sha256(ids.encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], names)
    if last:
        yield pa.record_batch([pa.array([v]) for v in (*last, state.hexdigest())], names)


def path_segments(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, segment, path, up_a, up_b): each conversation's nodes from the root on, ``SEGMENT`` to a row.

    ``up_a`` and ``up_b`` are the key of the node before the first one.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    short = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.char_length(text).cast("long").alias("size"))
    placed = running_sum(short, ["conv_id"], [F.asc_nulls_first("turn"), F.asc("a"), F.asc("b")], out="depth").select(
        "conv_id", "depth", *[F.xxhash64("depth", c).alias(c) for c in ("a", "b")], "size")
    all_ids = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.select("conv_id"))
    roots = all_ids.where("conv_id is not null").distinct().select("conv_id", *[F.lit(0).cast("long").alias(c)
                                                                               for c in ("depth", "a", "b", "size")])
    so_far = Window.partitionBy("conv_id", "segment").orderBy("depth")
    rows = placed.unionByName(roots).withColumn("segment", F.expr(f"depth div {SEGMENT}")) \
        .withColumns({c: F.bit_xor(c).over(so_far) for c in ("a", "b")})
    segments = rows.groupBy("conv_id", "segment").agg(F.array_sort(F.collect_list(F.struct("depth", "a", "b", "size"))).alias("path"))
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    last = F.element_at("path", -1)
    begun = segments.withColumns({f"up_{c}": F.coalesce(F.bit_xor(last[c]).over(earlier), F.lit(0)) for c in ("a", "b")})
    return begun.withColumn("path", F.transform("path", lambda x: F.struct(
        x["depth"].alias("depth"), x["a"].bitwiseXOR(F.col("up_a")).alias("a"),
        x["b"].bitwiseXOR(F.col("up_b")).alias("b"), x["size"].alias("size"))))


def prefix_nodes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns stand in ascending order, null first, equal ones in a fixed order of
    their own; a repeated row is a turn of its own. A null role or text counts
    as empty, rows without ``conv_id`` are left out, other columns are not
    read. ``ids`` may name conversations that have no turns. Without any
    conversation there are no rows; otherwise the root, of depth 0, is one.

    Returned per node: conv_id (its smallest member), depth, parent_conv_id,
    n_convs (members), n_children, n_leaves (nodes without children in its
    subtree), saved_tokens (over its subtree, code points of each node's last
    text times members but one) and ends_sha256 (over the ids of the members
    that end there, joined by commas).
    """
    ship_package(turns.sparkSession)
    segments = pin(path_segments(turns, ids))
    nodes = pin(segments.mapInArrow(_gather, NODE).groupBy("depth", "a", "b").agg(
        *[F.max(c).alias(c) for c in ("up_a", "up_b", "size")], F.sum("members").alias("members"),
        F.min("conv_id").alias("conv_id")))
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    saved = F.col("size") * (F.col("members") - 1)
    # a member's own nodes are the last of its path: each saves what it and those below it save
    nodes = pin(running_sum(nodes, ["conv_id"], [F.desc("depth")], saved, "own"))
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max("own").alias("own"),
                                          F.min("n_children").alias("branches"))
    handed = segments.join(owners, "conv_id").select("first", "own", "branches", F.explode("path").alias("node")) \
        .groupBy("node.a", "node.b").agg(
            F.sum(F.when(F.col("node.depth") < F.col("first"), F.col("own")).otherwise(0)).alias("handed"),
            F.count_if(F.col("branches") == 0).alias("n_leaves"))
    lists = segments.groupBy("conv_id").agg(F.max(F.element_at("path", -1)).alias("end")) \
        .groupBy("end.a", "end.b", (F.col("conv_id") - F.pmod("conv_id", F.lit(ID_RANGE))).alias("part")) \
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = lists.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "ids") \
        .mapInArrow(_list_digests, "a long, b long, ends string")
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(handed, ["a", "b"]).join(ends, ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", F.col("members").alias("n_convs"), "n_children", "n_leaves",
        (F.col("own") + F.col("handed")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
