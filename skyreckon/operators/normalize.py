"""Parse raw strings into typed columns. Invalid values become null instead of failing the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.functions import dates, places
from skyreckon.functions.columns import quoted, require_columns
from skyreckon.functions.numbers import as_double, as_long, is_string_column


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types. NaN becomes null, and integer casts truncate."""
    require_columns(df, types)

    def cast_column(name: str, dtype: str) -> Column:
        if dtype == "double":
            return as_double(df, name)
        value = as_long(df, name) if dtype.endswith("int") else F.col(quoted(name))
        return value.try_cast(dtype)

    casts = {
        n: dtype
        for n, dtype in types.items()
        if not (dtype == "string" and is_string_column(df, n))
    }
    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in casts.items()}
    )


def parse_dates(
    df: DataFrame,
    column: str,
    formats: Sequence[str],
    into: str | None = None,
    year: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse strings as timestamps without time zone, using whichever format matches each value.

    ``year`` names an extra column for the year. With ``strict``, unparseable values fail the job.
    """
    text, into = F.col(column), into or column
    parsed = dates.parse_timestamp(text, formats)
    if strict:
        parse_error = F.raise_error(
            F.concat(F.lit(f"Unreadable date in {column}: "), text)
        )
        parsed = F.coalesce(parsed, F.when(text != "", parse_error))
    df = df.withColumn(into, parsed)
    return df.withColumn(year, F.year(into)) if year else df


def normalize_clock(df: DataFrame, column: str, into: str | None = None) -> DataFrame:
    """Format numeric HHMM times such as ``930.0`` as ``09:30``; invalid times become null."""
    minutes = dates.hhmm_to_minutes(as_double(df, column))
    formatted = dates.minutes_to_clock(F.col("_minutes"))
    return (
        df.withColumn("_minutes", minutes)
        .withColumn(into or column, formatted)
        .drop("_minutes")
    )


def clock_minutes(df: DataFrame, column: str, into: str) -> DataFrame:
    """Convert an ``HH:MM`` column to minutes since midnight, stored in ``into``."""
    return df.withColumn(into, dates.clock_to_minutes(column))


def normalize_latitude(
    df: DataFrame, column: str = "latitude", into: str | None = None
) -> DataFrame:
    """Parse latitude strings to decimal degrees, without range validation."""
    return df.withColumn(into or column, places.decode_latitude(F.col(column)))


def normalize_longitude(
    df: DataFrame, column: str = "longitude", into: str | None = None
) -> DataFrame:
    """Parse longitude strings to decimal degrees, without range validation."""
    return df.withColumn(into or column, places.decode_longitude(F.col(column)))


def uppercase_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Uppercase labels for case-insensitive grouping. Whitespace is not trimmed."""
    return df.withColumns({name: F.upper(name) for name in columns})


def derive_age(
    df: DataFrame, date_col: str, year_built_col: str, into: str
) -> DataFrame:
    """Add the age in years as of the date; null if negative or if an input is null or absent."""
    if date_col not in df.columns or year_built_col not in df.columns:
        return df.withColumn(into, F.lit(None).cast("double"))
    age = F.year(date_col) - as_double(df, year_built_col)
    return df.withColumn(into, F.when(age >= 0, age))
