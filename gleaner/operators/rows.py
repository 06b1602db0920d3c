"""Row-level table operators: latest row per key, previous row, list columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from .ordering import number_rows

#: Rows that one task groups, about.
ROWS_PER_TASK = 2_000_000


def gathered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring rows of equal ``keys`` together, in as many tasks as the number of rows asks for.

    For grouping rows that are nearly all different: combining them before
    the shuffle would only hold every row of a large scan task in memory.
    """
    return df.repartition(1 + df.count() // ROWS_PER_TASK, *keys)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the greatest by ``order`` (nulls lowest).

    Done as ``max(struct(order..., row))``, a partial aggregate: each task
    first keeps its own best row per key, so a key holding a large share
    of the rows never gathers in one place. Rows tied on every order
    column are interchangeable; the tie is broken by the remaining columns.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                      F.struct(*others).alias("__row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, "__best.__row.*").select(*df.columns)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    seq: str = "seq",
) -> DataFrame:
    """Number rows per key by ``order`` (``seq`` = 1..n) and add ``prev_<c>`` for ``carry``.

    The previous row is found by an equi-join on (key, seq - 1) rather
    than ``lag`` over a per-key window, so a hot key is spread over many
    join partitions instead of one window task.
    """
    numbered = number_rows(df, list(keys), [F.asc_nulls_first(c) for c in order], out=seq)
    prev = numbered.select(
        *[F.col(k).alias(f"__p_{k}") for k in keys],
        (F.col(seq) + 1).alias("__p_seq"),
        *[F.col(c).alias(f"prev_{c}") for c in carry],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__p_{k}")) for k in keys] + [F.col(seq) == F.col("__p_seq")]
    joined = numbered.join(prev, on=cond, how="left")
    return joined.drop(*[f"__p_{k}" for k in keys], "__p_seq")


def array_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]


def drop_empty_array_columns(df: DataFrame) -> DataFrame:
    """Drop list columns that are null or empty in every row.

    One aggregate over all list columns decides; a list holding only a
    null element is not empty, and a table with no rows loses all lists.
    """
    lists = array_columns(df)
    if not lists:
        return df
    sizes = df.agg(*[F.max(F.coalesce(F.size(c), F.lit(0))).alias(c) for c in lists]).first()
    empty = [c for c in lists if not sizes[c]]
    return df.drop(*empty)


def union_same_schema(*frames: DataFrame) -> DataFrame:
    """Stack frames whose column names and types must agree, keeping repeats."""
    first = frames[0]
    for other in frames[1:]:
        if [(f.name, f.dataType) for f in other.schema.fields] != [(f.name, f.dataType) for f in first.schema.fields]:
            raise ValueError("schemas differ: %s vs %s" % (first.schema.simpleString(), other.schema.simpleString()))
        first = first.unionByName(other)
    return first
