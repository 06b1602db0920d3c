"""The manifest against one built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gleaner.llm.merkle import fold, leaf_digest, manifest, proof_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root over ``nodes``, and the siblings of each on its way up, left to right."""
    siblings = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    siblings[leaf] += [nodes[j] for j in run if j != k]
        owners = [[leaf for k in run for leaf in owners[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], siblings


def expected(rows):
    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    inner = {p: climb([x[2] for x in sorted(parts[p])]) for p in names}
    root, above = climb([inner[p][0] for p in names])
    return sorted((x[2], inner[p][0], root, digest(*siblings, *above[names.index(p)]))
                  for p in names for x, siblings in zip(sorted(parts[p]), inner[p][1], strict=True))


#: 600 rows in one part, 8 and 9 in two, single rows, a null part, null ids, and repeated rows.
ROWS = [(i, "big", f"Text {i}") for i in range(600)] + [(i, "eight", "x") for i in range(8)] \
    + [(i, "É nine", None) for i in range(9)] + [(5, "", "one"), (7, None, ""), (8, None, "É漢"), (None, "null id", "a")] \
    + [(1, "twice", "same")] * 3


@pytest.mark.parametrize("rows", [ROWS, [(3, "only", "row")], [(i, None, "t") for i in range(65)]])
def test_manifest_equals_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, "id long, part string, text string").withColumns(
        {"leaf": leaf_digest(F.col("id"), F.col("part"), F.col("text")), "root": F.lit(1), "tree": F.lit(2)})
    proven = manifest(docs, "part", "id")
    got = proven.select("leaf", "subroot", "root", proof_digest(F.col("path")), fold(F.col("leaf"), F.col("path")))
    found = [tuple(r) for r in got.collect()]
    assert sorted(r[:4] for r in found) == expected(rows)
    assert all(r[4] == r[2] for r in found)
    assert proven.where(fold(F.sha2("leaf", 256), F.col("path")) == F.col("root")).isEmpty()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id long, part string, leaf string")
    assert manifest(docs, "part", "id").count() == 0
