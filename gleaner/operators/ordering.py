"""Running sums and row numbers that stay parallel when a group is huge.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one
task, and a window without ``partitionBy`` sends the whole table to one
task. Here the rows are range-partitioned on (group, order) instead, so a
hot group is cut across many tasks:

1. range-partition and sort on the group and order keys, tag each row with
   its partition and an increasing sequence number, and checkpoint;
2. take the running sum inside each (partition, group) slice;
3. total every slice (one row per slice, so at most groups + partitions
   rows), turn the totals into offsets with a small window per group;
4. add each slice's offset back with a join on (partition, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import pin

_PID = "__slice_pid"
_SEQ = "__slice_seq"
_W = "__slice_w"
_LOCAL = "__slice_local"
_TOT = "__slice_total"
_OFF = "__slice_offset"


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def running_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    value: Column | None = None,
    out: str = "running",
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` (default 1) per group.

    ``partition_by`` names the group columns (null keys form their own
    group); ``order_by`` holds sort expressions such as ``F.desc("x")``.
    Rows tied on every order key are numbered in an arbitrary but fixed
    order.
    """
    groups = list(partition_by)
    weight = F.lit(1).cast("long") if value is None else value
    keys = [F.col(g).asc_nulls_first() for g in groups] + _cols(order_by)
    staged = (
        df.withColumn(_W, weight)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
    )
    staged = pin(staged)

    slice_keys = [_PID, *groups]
    local = staged.withColumn(
        _LOCAL,
        F.sum(_W).over(
            Window.partitionBy(*slice_keys)
            .orderBy(_SEQ)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = staged.groupBy(*slice_keys).agg(F.sum(_W).alias(_TOT))
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    renamed = {k: f"__o{i}" for i, k in enumerate(slice_keys)}
    offsets = totals.select(
        *[F.col(k).alias(renamed[k]) for k in slice_keys],
        F.coalesce(F.sum(_TOT).over(before), F.lit(0)).alias(_OFF),
    )
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in slice_keys]
    joined = local.join(offsets, on=cond, how="inner")
    return joined.select(*df.columns, (F.col(_LOCAL) + F.col(_OFF)).alias(out))


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    out: str = "row_num",
) -> DataFrame:
    """``row_number()`` per group as an int column, without a single-task window."""
    numbered = running_sum(df, partition_by, order_by, None, "__rn")
    return numbered.withColumn(out, F.col("__rn").cast("int")).drop("__rn")


def top_k(df: DataFrame, k: int, order_by: Sequence[str | Column], out: str = "row_num") -> DataFrame:
    """The first ``k`` rows by ``order_by``, numbered 1..k.

    Each task keeps only its own best ``k`` rows before the merge
    (``TakeOrderedAndProject``), so only ``k`` rows per task move.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = _cols(order_by)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))
