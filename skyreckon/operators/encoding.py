"""Encode category labels as integers in order of first appearance, and decode them.

The dictionary is a table rather than an in-memory list because column cardinality is unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import quoted
from skyreckon.functions.draws import random_normal
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import number_rows
from skyreckon.operators.profile import stack_labels
from skyreckon.runtime import SizedTable, materialize_with_size


def code_column_name(column: str) -> str:
    """Return the name of the column that holds a categorical column's codes."""
    return f"{column}_code"


@dataclass(frozen=True)
class CategoryDictionary:
    """A lookup table between category labels and integer codes.

    ``entries`` has ``column_name``, ``label``, ``code``, ``first_seen`` and ``records``.
    """

    entries: SizedTable

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_code`` for each column; null and unknown labels get a null code."""
        join_keys = {name: f"_label{i}" for i, name in enumerate(columns)}
        labelled = df.selectExpr(
            "*", *[f"string({quoted(c)}) AS {key}" for c, key in join_keys.items()]
        )
        encoded = labelled
        for name, key in join_keys.items():
            encoded = lookup(
                encoded,
                self._pairs(name, key, code_column_name(name)),
                [key],
                like=labelled,
            )
        return encoded.drop(*join_keys.values())

    def decode(
        self,
        df: DataFrame,
        column: str,
        codes: str | None = None,
        into: str | None = None,
        unknown: str | None = None,
    ) -> DataFrame:
        """Add the labels for ``column``'s codes; unmatched non-null codes get ``unknown``."""
        codes = codes or code_column_name(column)
        joined = lookup(df, self._pairs(column, "_label", codes), [codes])
        label = F.coalesce("_label", F.when(F.isnotnull(codes), unknown))
        return joined.withColumn(into or column, label).drop("_label")

    def _pairs(self, column: str, label_alias: str, code_alias: str) -> SizedTable:
        column_entries = self.entries.frame.filter(F.col("column_name") == column)
        return self.entries.reduced(
            column_entries.select("label", "code").toDF(label_alias, code_alias)
        )


def encode_first_seen(
    df: DataFrame, columns: Sequence[str], order_by: str
) -> CategoryDictionary:
    """Assign codes 0, 1, ... to each column's non-null labels by their lowest ``order_by`` value.

    The values of ``order_by`` must be unique.
    """
    labels = (
        stack_labels(df, columns, [order_by])
        .filter("label IS NOT NULL")
        .groupBy("column_name", "label")
        .agg(F.min(order_by).alias("first_seen"), F.count("*").alias("records"))
    )
    encoded = number_rows(labels, ["first_seen"], into="code", by=["column_name"])
    entries = encoded.selectExpr(
        "column_name", "label", "int(code) AS code", "first_seen", "records"
    )
    return CategoryDictionary(materialize_with_size(entries))


def jitter(
    df: DataFrame, key: str, x: str, y: str, sigma: float = 0.12, seed: int = 0
) -> DataFrame:
    """Add ``x`` and ``y``: two code columns plus Gaussian noise, to separate overlapping points."""
    axes = {"x": x, "y": y}
    return df.withColumns(
        {
            axis: F.col(code) + random_normal(key, seed, axis) * sigma
            for axis, code in axes.items()
        }
    )
