"""Numbering and running totals within ordered groups, safe under skew.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sends each
group to one task.  A fork whose backlog holds a third of all pending
commits, or a check run with millions of output lines, would then be sorted
and numbered by a single task.  Here the rows are range-partitioned on
(group, order) instead, so a large group is split over many tasks in order:

1. ``repartitionByRange`` on the group and order columns (sampled bounds),
   materialized once in the checkpoint folder.
2. Running totals within each (partition, group) slice: a window over a
   slice, whose size is bounded by the range partition, never the group.
3. Per (partition, group) totals, a small table, give each slice its offset:
   the sum over the group's earlier partitions.
4. Offset plus local total is the group-wide running total.

Order columns must make the order total within a group (callers end it with
a unique column such as the sha), so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forklens.session import cut_lineage


def _ranged(df: DataFrame, by: list[str], order_cols: list[Column]) -> DataFrame:
    """``df`` range-partitioned on (by, order), materialized once, with ``_pid``.

    Both the per-slice windows and the slice totals read these rows.  The
    reliable checkpoint evaluates the input once, fixes every row's
    partition, and survives the loss of the executors that computed it.
    """
    ranged = cut_lineage(df.repartitionByRange(*[F.col(c) for c in by], *order_cols))
    return ranged.withColumn("_pid", F.spark_partition_id())


def running_totals(
    df: DataFrame,
    by: list[str],
    order: list[str | Column],
    values: dict[str, Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add, for each ``name -> value`` of ``values``, the running sum of
    ``value`` over the rows of the same ``by`` group up to this row in
    ``order`` (this row included, unless ``inclusive`` is false).  Sums are
    bigint."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tmp = df.select("*", *[v.cast("bigint").alias(f"_v_{k}") for k, v in values.items()])
    ranged = _ranged(tmp, by, order_cols)
    slice_w = (
        Window.partitionBy("_pid", *by)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select(
        "*", *[F.sum(f"_v_{k}").over(slice_w).alias(f"_l_{k}") for k in values]
    )
    slice_totals = ranged.groupBy("_pid", *by).agg(
        *[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values]
    )
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        "_pid",
        *by,
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values],
    )
    joined = local.join(offsets, ["_pid", *by])
    out = []
    for k in values:
        total = F.col(f"_o_{k}") + F.col(f"_l_{k}")
        if not inclusive:
            total = total - F.col(f"_v_{k}")
        out.append(total.cast("bigint").alias(k))
    helper = {"_pid", *[f"_{p}_{k}" for k in values for p in "vlo"]}
    keep = [c for c in joined.columns if c not in helper and c not in values]
    return joined.select(*keep, *out)


def number_within(
    df: DataFrame, by: list[str], order: list[str | Column], name: str = "pos"
) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``by`` group in ``order`` (ascending), as int.

    Numbering needs no window: the range-partitioned rows are sorted within
    their partition and materialized, so a row's place inside its
    (partition, group) slice is its row id minus the slice's first row id
    (row ids of a materialized partition are fixed).  Only the small table
    of slice sizes is aggregated, so no second shuffle of the rows is needed.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    by_cols = [F.col(c) for c in by]
    ranged = cut_lineage(df.repartitionByRange(*by_cols, *order_cols).sortWithinPartitions(*by_cols, *order_cols))
    rows = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    slices = rows.groupBy("_pid", *by).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_pid", *by, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o"))
    joined = rows.join(offsets, ["_pid", *by])
    pos = (F.col("_o") + F.col("_rid") - F.col("_first") + 1).cast("int")
    keep = [c for c in df.columns if c != name]
    return joined.select(*keep, pos.alias(name))


def running_min(
    df: DataFrame,
    by: list[str],
    order: list[str | Column],
    values: dict[str, Column],
) -> DataFrame:
    """Add, for each ``name -> value``, the least non-null ``value`` over the
    rows of the same ``by`` group up to this row in ``order`` (inclusive).

    Same partition-then-offset scheme as :func:`running_totals`; values may
    be structs, which compare field by field.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tmp = df.select("*", *[v.alias(f"_v_{k}") for k, v in values.items()])
    ranged = _ranged(tmp, by, order_cols)
    slice_w = (
        Window.partitionBy("_pid", *by)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select("*", *[F.min(f"_v_{k}").over(slice_w).alias(f"_l_{k}") for k in values])
    slice_mins = ranged.groupBy("_pid", *by).agg(*[F.min(f"_v_{k}").alias(f"_t_{k}") for k in values])
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_mins.select(
        "_pid", *by, *[F.min(f"_t_{k}").over(before).alias(f"_o_{k}") for k in values]
    )
    joined = local.join(offsets, ["_pid", *by])
    out = [F.least(F.col(f"_o_{k}"), F.col(f"_l_{k}")).alias(k) for k in values]
    helper = {"_pid", *[f"_{p}_{k}" for k in values for p in "vlo"]}
    keep = [c for c in joined.columns if c not in helper and c not in values]
    return joined.select(*keep, *out)
