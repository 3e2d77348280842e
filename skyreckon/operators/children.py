"""Aggregate child tables to one row per parent, and audit their referential integrity."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import quoted, require_columns
from skyreckon.functions.numbers import as_long, nan_to_null


def first_non_null(
    df: DataFrame,
    key: str,
    order_by: str,
    columns: Sequence[str],
    count_alias: str | None = None,
) -> DataFrame:
    """Return each column's first non-null, non-NaN value per non-null key, by ``order_by``.

    Columns are resolved independently, so one result row can combine several child rows.
    ``count_alias`` names an optional output column with the number of child rows.
    """
    require_columns(df, [key, order_by, *columns])
    sort_key, agg_exprs = F.col(order_by), []
    for name in columns:
        agg_exprs.append(
            F.min_by(name, F.when(F.isnotnull(nan_to_null(df, name)), sort_key)).alias(
                name
            )
        )
    if count_alias:
        agg_exprs.append(F.count("*").alias(count_alias))
    return df.filter(F.isnotnull(key)).groupBy(key).agg(*agg_exprs)


def aggregate_child_counts(
    df: DataFrame, key: str, count_column: str, into: str
) -> DataFrame:
    """Sum a count column per non-null key, and report the number of ``rows`` and ``bad_values``.

    Counts are truncated to integers and invalid values count as 0. If the column is missing, each
    row counts as 1.
    """
    require_columns(df, [key], "The child table")
    parsed_count = as_long(df, count_column) if count_column in df.columns else F.lit(1)
    return (
        df.filter(F.isnotnull(key))
        .select(key, parsed_count.alias("number"))
        .groupBy(key)
        .agg(
            F.expr(f"coalesce(sum(number), 0) AS {quoted(into)}"),
            F.expr("count(1) AS rows"),
            F.expr("count(1) - count(number) AS bad_values"),
        )
    )


def audit_referential_integrity(
    parents: DataFrame,
    children: Mapping[str, DataFrame],
    key: str,
    ignore: Collection[str] = (),
) -> DataFrame:
    """Report null keys, orphans, parent-child cardinality and duplicate rows per child table.

    Rows are duplicates if they match on all columns not in ``ignore``. All tables are reduced to
    counts per key and combined in one aggregation, which avoids join skew on hot keys.
    """
    key_dfs = [
        parents.selectExpr(f"{quoted(key)} AS key", "-1 AS source", "1L AS copies")
    ]
    key_aggs = [F.expr("bool_or(source = -1) AS linked")]
    audits = []
    for i, (name, child) in enumerate(children.items()):
        grouped = child.groupBy(*[quoted(c) for c in child.columns if c not in ignore])
        distinct = grouped.agg(F.count("*").alias("_rows"))
        key_dfs.append(
            distinct.selectExpr(
                f"{quoted(key)} AS key", f"{i} AS source", "_rows copies"
            )
        )
        key_aggs.append(F.expr(f"sum(if(source = {i}, copies, 0)) AS rows{i}"))
        key_aggs.append(F.expr(f"count_if(source = {i}) AS distinct{i}"))
        metrics = (
            f"coalesce(sum(rows{i}), 0) AS row_count",
            f"coalesce(sum(rows{i}) FILTER (WHERE key IS NULL), 0) AS null_key_rows",
            f"coalesce(sum(rows{i}) FILTER (WHERE key IS NOT NULL AND NOT linked), 0) orphan_rows",
            f"count_if(linked AND rows{i} = 0) AS parents_without",
            f"count_if(linked AND rows{i} = 1) AS parents_with_one",
            f"count_if(linked AND rows{i} > 1) AS parents_with_many",
            f"coalesce(max(rows{i}) FILTER (WHERE linked), 0) AS most_rows",
            f"coalesce(sum(rows{i} - distinct{i}), 0) AS repeated_rows",
        )
        audits.append(F.struct(F.lit(name).alias("child_table"), *map(F.expr, metrics)))
    key_counts = reduce(DataFrame.unionByName, key_dfs).groupBy("key").agg(*key_aggs)
    return key_counts.agg(F.array(*audits).alias("audits")).selectExpr("inline(audits)")
