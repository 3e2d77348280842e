"""Ranks, running totals and top-k lists that never put a large group into one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyreckon.runtime import (
    SizedTable,
    materialize_with_size,
    rows_per_task,
    materialize,
    materialize_as_parquet,
)

Order = Sequence[Column | str]
Weights = Mapping[str, Column | str]

_MAX_RANGE_PARTITIONS = 20_000


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int, into: str | None = None
) -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1 in ``into`` if that is given.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark cuts every group to ``k``
    rows before the shuffle, so a hot group costs no more than any other. Beyond that, the rows of
    each input partition are cut in a shuffle of their own.
    """
    rank = into or "_rank"

    def first_rows(rows: DataFrame, *keys: str) -> DataFrame:
        numbered = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn(rank, numbered).filter(f"{rank} <= {k}")

    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        sourced = df.withColumn("_source", F.spark_partition_id())
        df = first_rows(sourced, *by, "_source").drop("_source")
    return first_rows(df, *by) if into else first_rows(df, *by).drop(rank)


def running_totals(
    table: DataFrame | SizedTable,
    by: Sequence[str],
    order: Order,
    weight: Column | str | Weights,
) -> DataFrame:
    """Place every row within its group, by summed ``weight``.

    Adds ``before`` (rows earlier in the order), ``tied`` (rows equal in it, this one included) and
    ``total`` (the whole group). Equal rows share a task, so aggregate repeats into weights first.
    Several weights can be summed at once, as a mapping from a suffix for those three names.

    If any group is too large for one task, the table is cut into slices of the sort order. Each
    slice is summed on its own, and then offset by the totals of the slices before it.
    """
    table = materialize_with_size(table)
    weights = weight if isinstance(weight, Mapping) else {"": weight}
    limit = rows_per_task(table.frame.sparkSession)
    if table.rows <= limit or (by and _max_group_size(table.frame, by) <= limit):
        return _window_totals(table.frame, by, order, weights)

    sliced, slices = _range_partition(table, by, order)
    part = F.struct("_slice", *by).alias("_part")
    sums = [F.sum(weight).alias(f"_weight{s}") for s, weight in weights.items()]
    parts = sliced.groupBy("_slice", *by).agg(*sums)
    figures = [name + s for s in weights for name in ("before", "total")]
    # Only groups that cross a boundary need an offset: at most two per slice.
    offsets = (
        _window_totals(parts, by, ["_slice"], {s: f"_weight{s}" for s in weights})
        .filter(" OR ".join(f"tied{s} != total{s}" for s in weights))
        .select(part, F.struct(*figures).alias("_all"))
    )
    overall = {
        f"before{s}": f"before{s} + coalesce(_all.before{s}, 0)" for s in weights
    }
    overall |= {f"total{s}": f"coalesce(_all.total{s}, total{s})" for s in weights}
    return (
        _window_totals(
            sliced.repartitionById(slices, "_slice"), ["_slice", *by], order, weights
        )
        .withColumn("_part", part)
        .join(F.broadcast(offsets), "_part", "left")
        .withColumns({name: F.expr(formula) for name, formula in overall.items()})
        .drop("_part", "_slice", "_all")
    )


def running_maximum(
    table: DataFrame | SizedTable,
    by: Sequence[str],
    order: Order,
    value: Column,
    into: str,
) -> DataFrame:
    """Add the greatest ``value`` of each row's group up to that row, equal rows included.

    Each slice of the sort order is scanned on its own, and then raised to the maximum of the slices
    before it. Equal rows share a task, so aggregate repeats first.
    """
    sliced, slices = _range_partition(materialize_with_size(table), by, order)
    part = F.struct("_slice", *by).alias("_part")
    earlier = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that began in an earlier slice carries anything over: at most one per slice.
    carried = (
        sliced.groupBy("_slice", *by)
        .agg(F.max(value).alias("_most"))
        .select(part, F.max("_most").over(earlier).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    within = F.max(value).over(Window.partitionBy("_slice", *by).orderBy(*order))
    return (
        sliced.repartitionById(slices, "_slice")
        .withColumns({into: within, "_part": part})
        .join(F.broadcast(carried), "_part", "left")
        .withColumn(into, F.greatest(into, "_carried"))
        .drop("_part", "_slice", "_carried")
    )


def _range_partition(
    table: SizedTable, by: Sequence[str], order: Order
) -> tuple[DataFrame, int]:
    """The rows with their ``_slice`` of the sort order, and the number of slices."""
    spark = table.frame.sparkSession
    needed = math.ceil(table.rows / rows_per_task(spark))
    slices = min(
        max(needed, spark.sparkContext.defaultParallelism), _MAX_RANGE_PARTITIONS
    )
    ranged = table.frame.repartitionByRange(slices, *by, *order)
    # Range boundaries come from a sample, so the slices are stored before they are used twice.
    return materialize(ranged.withColumn("_slice", F.spark_partition_id())), slices


def _max_group_size(df: DataFrame, by: Sequence[str]) -> int:
    sizes = df.groupBy(*by).agg(F.expr("count(1) AS _rows"))
    return sizes.selectExpr("coalesce(max(_rows), 0)").first()[0]


def _window_totals(
    df: DataFrame, by: Sequence[str], order: Order, weights: Weights
) -> DataFrame:
    ordered = Window.partitionBy(*by).orderBy(*order)
    so_far = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    equal = ordered.rangeBetween(Window.currentRow, Window.currentRow)
    whole = ordered.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = {}
    for suffix, weight in weights.items():
        summed = F.sum(weight)
        totals[f"before{suffix}"] = summed.over(so_far) - summed.over(equal)
        totals[f"tied{suffix}"] = summed.over(equal)
        totals[f"total{suffix}"] = summed.over(whole)
    return df.withColumns(totals)


def number_rows(
    table: DataFrame | SizedTable, order: Order, into: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group from 0 without gaps. ``order`` must leave no ties."""
    placed = running_totals(table, by, order, {"__rows": F.lit(1)})
    return placed.withColumnRenamed("before__rows", into).drop(
        "tied__rows", "total__rows"
    )


def sort_and_number(df: DataFrame, order: Order, into: str) -> DataFrame:
    """Stage a wide table in sorted order, numbered from 0; tied rows are numbered in any order.

    Unlike :func:`number_rows`, this moves the rows only once. Each sorted partition numbers its own
    rows, and the partition sizes turn those numbers into overall ones.
    """
    # The input partition comes last in the order so that a run of tied rows can still be split.
    ordered = df.withColumn("_source", F.spark_partition_id()).orderBy(
        *order, "_source"
    )
    placed = materialize_as_parquet(
        ordered.drop("_source").withColumns(
            {
                "_slice": F.spark_partition_id(),
                into: F.monotonically_increasing_id() % 2**33,
            }
        )
    )
    sizes = dict(placed.groupBy("_slice").count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    start = F.expr(f"array({', '.join(f'{n}L' for n in starts)})[_slice]")
    return placed.withColumn(into, start + F.col(into)).drop("_slice")
