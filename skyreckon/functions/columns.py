"""Helpers for handling column names and building expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "The input"
) -> None:
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnError(
            f"{input_name} lacks the column(s) {', '.join(missing)}"
        )


def quoted(name: str) -> str:
    """Quote a column name with backticks for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's, is sensitive to null positions."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return F.expr(f"xxhash64({hash_args})")


def row_count(weight_col: str | None = None) -> Column:
    """Return a row count aggregate, weighted by ``weight_col`` if given."""
    return F.sum(quoted(weight_col)) if weight_col else F.count("*")


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return (
        reduce(lambda left, right: left & right, conditions)
        if conditions
        else F.lit(True)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, no matter how often ``body`` references it.

    An intermediate column is not enough: filter pushdown inlines its expression at every reference.
    """
    return F.get(F.transform(F.array(value), body), 0)


def computed_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a pushdown barrier so that downstream filters do not recompute expensive columns.

    The columns pass through a single-row generator; Spark cannot push filters on them below it.
    """
    bound_df = df.withColumn(
        "_bound", F.explode(F.array(F.struct(*map(quoted, columns))))
    )
    return bound_df.withColumns({name: F.col("_bound")[name] for name in columns}).drop(
        "_bound"
    )
