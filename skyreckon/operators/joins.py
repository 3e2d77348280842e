"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from skyreckon.functions.columns import quoted, row_count
from skyreckon.runtime import SizedTable, materialize_with_size, rows_per_task

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 2000
_SAMPLED_ROWS_PER_SALT = 200


def lookup(
    facts: DataFrame,
    table: DataFrame | SizedTable,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a table with few rows per key (``left``, ``inner``, ``semi`` or ``anti``).

    The table is broadcast if its measured size allows. Otherwise both sides are shuffled, with hot
    keys salted across several tasks. If ``facts`` is expensive to compute, as in a chain of
    lookups, pass a cheaper DataFrame with the same hot keys as ``like`` for skew detection.
    """
    table, on = materialize_with_size(table), list(on)
    if table.broadcastable:
        joined = facts.join(F.broadcast(table.frame), on, how)
    elif (hot_keys := _find_hot_keys(facts if like is None else like, on)).rows:
        replicated = _replicate_hot_keys(table.frame, hot_keys.frame, on).drop("_salts")
        joined = _salt_hot_keys(facts, hot_keys.frame, on).join(
            replicated.hint("merge"), [*on, "_salt"], how
        )
    else:
        joined = facts.join(table.frame.hint("merge"), on, how)
    return _restore_column_order(joined, facts)


def prefilter_by_keys(table: DataFrame, keys: DataFrame | SizedTable) -> DataFrame:
    """Filter a large table to the rows matching ``keys`` ahead of a downstream join.

    A broadcast semi join avoids a shuffle. If ``keys`` is too large to broadcast, this is a no-op.
    """
    keys = materialize_with_size(keys)
    if not keys.broadcastable:
        return table
    return _restore_column_order(
        table.join(F.broadcast(keys.frame), keys.frame.columns, "semi"), table
    )


def enrich_left(parents: DataFrame, details: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join details to parents. Assumes unique join keys on both sides, and so no skew."""
    return parents.join(details, list(on), "left")


def join_fanout(
    parents: DataFrame,
    children: DataFrame,
    on: Sequence[str],
    defaults: Mapping | None = None,
) -> DataFrame:
    """Left join parents to children (one-to-many), keeping parents without children.

    ``defaults`` fill null child columns. Spark cannot split the right side of a skewed left join,
    so hot keys are salted in the children and the parent row is replicated for each salt.
    """
    on = list(on)
    children = children.dropna(subset=on)
    if (hot_keys := _find_hot_keys(children, on)).rows:
        salted = _salt_hot_keys(children, hot_keys.frame, on).withColumn(
            "_matched", F.lit(True)
        )
        joined = (
            _replicate_hot_keys(parents, hot_keys.frame, on)
            .join(salted, [*on, "_salt"], "left")
            .filter("_salts IS NULL OR _matched")
            .drop("_salts", "_matched")
        )
    else:
        joined = parents.join(children, on, "left")
    joined = _restore_column_order(joined, parents)
    return joined.fillna(dict(defaults)) if defaults else joined


def filter_top_groups(
    df: DataFrame, column: str, n: int, weight: str | None = None
) -> DataFrame:
    """Keep rows with the ``n`` most frequent non-null values of a column, breaking ties by value.

    ``weight`` names a column of counts if the rows are already aggregated.
    """
    counts = (
        df.dropna(subset=[column]).groupBy(column).agg(row_count(weight).alias("count"))
    )
    top_groups = counts.orderBy(F.desc("count"), column).limit(n).select(column)
    return _restore_column_order(df.join(F.broadcast(top_groups), column, "semi"), df)


def _find_hot_keys(df: DataFrame, on: list[str]) -> SizedTable:
    """Return the keys that need salting, including null, each with its salt count ``_salts``.

    Sampling is sufficient because it affects only partitioning, not the join result.
    """
    rows_per_salt = max(1, rows_per_task(df.sparkSession) // 10)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    counts = (
        df.select(F.struct(*on).alias("_hot"))
        .sample(fraction, seed=0)
        .groupBy("_hot")
        .count()
    )
    threshold = fraction * rows_per_salt
    hot_keys = (
        counts.filter(f"count > {threshold}")
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    salt_count = f"int(least(ceil(count / {threshold}), {_MAX_SALTS})) AS _salts"
    return materialize_with_size(hot_keys.selectExpr("_hot", salt_count))


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame, on: list[str]) -> DataFrame:
    return (
        df.withColumn("_hot", F.struct(*on))
        .join(F.broadcast(hot_keys), "_hot", "left")
        .drop("_hot")
    )


def _salt_hot_keys(df: DataFrame, hot_keys: DataFrame, on: list[str]) -> DataFrame:
    """Salt by row content and partition ID, so duplicates spread and retries are deterministic."""
    atomic_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    salt = f"nvl2(_salts, pmod(hash(spark_partition_id(), {', '.join(atomic_cols)}), _salts), 0)"
    return (
        _with_salt_counts(df, hot_keys, on)
        .withColumn("_salt", F.expr(salt))
        .drop("_salts")
    )


def _replicate_hot_keys(df: DataFrame, hot_keys: DataFrame, on: list[str]) -> DataFrame:
    all_salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    return _with_salt_counts(df, hot_keys, on).withColumn("_salt", all_salts)


def _restore_column_order(joined: DataFrame, facts: DataFrame) -> DataFrame:
    """Restore the column order after a join moves the keys to the front, and drop the salt."""
    names = dict.fromkeys([*facts.columns, *joined.columns])
    return joined.selectExpr(*[quoted(name) for name in names if name != "_salt"])
