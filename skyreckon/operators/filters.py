"""Projections and row filters. None of them shuffles, and simple predicates are pushed down."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import all_of, quoted, require_columns
from skyreckon.functions.places import is_blank, is_valid_location


def select_existing(
    df: DataFrame, columns: Iterable[str], required: Sequence[str] = ()
) -> DataFrame:
    """Select the ``columns`` that exist in the input, in the requested order."""
    require_columns(df, required)
    existing = set(df.columns)
    return df.selectExpr(*[quoted(name) for name in columns if name in existing])


def filter_since(df: DataFrame, column: str, start_date: str) -> DataFrame:
    """Keep rows dated on or after ``start_date``. Rows with null dates are dropped."""
    return df.filter(
        F.col(column) >= F.lit(start_date).cast(df.schema[column].dataType)
    )


def drop_blank(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any given string column is null, whitespace or a missing-value marker."""
    return df.filter(all_of(~is_blank(F.col(name)) for name in columns))


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of the given columns."""
    require_columns(df, columns)
    # Unlike dropna, an explicit IS NOT NULL predicate is pushed down to the scan.
    not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    return df.filter(not_null).dropna(subset=list(columns))


def filter_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null, NaN or infinity in any of the given numeric columns."""
    require_columns(df, columns)
    is_finite = "{0} > double('-inf') AND {0} < double('inf')"
    return df.filter(" AND ".join(is_finite.format(quoted(name)) for name in columns))


def filter_coordinates(
    df: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Keep rows whose latitude and longitude are non-null and within the valid range."""
    return df.filter(is_valid_location(F.col(latitude), F.col(longitude)))


def filter_caps(df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Drop rows where a capped column is null, NaN or above its cap. Values are not clipped."""
    require_columns(df, caps)
    return df.filter(all_of(F.col(name) <= cap for name, cap in caps.items()))


def summarise_cap_impact(df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Report outlier count, largest outlier, missing count and rows left for each cap in order."""
    within_caps, cap_stats = F.lit(True), []
    for cap_no, (name, cap) in enumerate(caps.items(), start=1):
        value = F.col(name)
        outlier = F.when((value > cap) & (value <= math.inf), value.cast("double"))
        within_caps = within_caps & (value <= cap)
        cap_stats.append(
            F.struct(
                F.lit(cap_no).alias("cap_no"),
                F.lit(name).alias("column_name"),
                F.lit(float(cap)).alias("cap"),
                F.count(outlier).alias("over_cap"),
                F.max(outlier).alias("largest"),
                F.count_if(F.isnull(value) | F.isnan(value)).alias("missing"),
                F.count_if(within_caps).alias("remaining"),
            )
        )
    return df.agg(F.array(*cap_stats).alias("costs")).selectExpr("inline(costs)")
