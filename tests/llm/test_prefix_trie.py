"""Shared beginnings against a brute-force count. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from gleaner.llm import prefix_trie
from gleaner.llm.prefix_trie import ZFastTrie, fattest, prefix_nodes

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(convs):
    members = defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:depth])].append(conv)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    rows = []
    for path, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(convs[i]) == len(path))
        rows.append((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids),
                     sum(len(q) == len(path) + 1 for q in below[path]), sum(len(below[q]) == 1 for q in below[path]),
                     sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[path] if q),
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(frame):
    assert frame.columns == list(COLUMNS)
    return sorted((tuple(r) for r in frame.collect()), key=str)


def turns_of(spark, convs):
    rows = [(c, i, role, text, 1, 2) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, a long, depth long")


@pytest.mark.parametrize("segment", [2, 256])
def test_nodes_equal_brute_force(spark, monkeypatch, segment):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 7)
    pick = random.Random(segment)
    convs = {i: [(pick.choice("ua"), "é" * pick.randint(0, 2)) for _ in range(pick.randint(1, 6))] for i in range(-40, 260)}
    convs |= {1000 + i: [("u", "hot"), ("a", "hot too")] for i in range(60)}
    convs[2000] = [("u", "hot")] * 40
    assert found(prefix_nodes(turns_of(spark, convs))) == expected(convs)


def test_odd_rows(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "u", "first"), (2, 6, "", ""), (None, 1, "u", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(7,), (2,), (7,)], "conv_id long")
    convs = {1: [("u", "first"), ("", ""), ("", "")], 2: [("u", "first"), ("", "")], 7: []}
    assert found(prefix_nodes(turns, ids)) == expected(convs)
    assert found(prefix_nodes(turns.limit(0))) == []


def test_trie_finds_edges_by_their_handles():
    assert [fattest(0, 7), fattest(4, 7), fattest(5, 7), fattest(7, 9)] == [4, 6, 6, 8]
    trie, pick = ZFastTrie(), random.Random(5)
    paths = [bytes(pick.choice(b"ab") for _ in range(pick.randint(1, 40))) for _ in range(400)]
    for member, path in enumerate(paths):
        trie.insert([path[:i] for i in range(1, len(path) + 1)], [1] * len(path), 1, member, None)
    nodes = {key: (members, least) for _, key, _, _, members, least in trie.nodes()}
    assert nodes == {p[:i]: (sum(q.startswith(p[:i]) for q in paths), min(k for k, q in enumerate(paths) if q.startswith(p[:i])))
                     for p in paths for i in range(1, len(p) + 1)}
