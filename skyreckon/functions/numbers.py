"""Lenient numeric parsing: values that are not plain decimals become null instead of raising."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from skyreckon.functions.columns import quoted

PADDING_PATTERN = r"\p{IsWhite_Space}*+"
# Stricter than a cast, which also accepts Java number formats such as "12D", "NaN" and "0x1p3".
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def padded_pattern(pattern: str) -> str:
    """Anchor a pattern to match an entire field, allowing surrounding whitespace."""
    return rf"\A{PADDING_PATTERN}{pattern}{PADDING_PATTERN}\z"


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def is_decimal(text: Column) -> Column:
    return text.rlike(padded_pattern(DECIMAL_PATTERN))


def is_integer(text: Column) -> Column:
    """Check whether the text is an optionally signed integer that fits a bigint; null if null."""
    is_bigint = (
        regexp_extract_or_null(text, padded_pattern("([+-]?[0-9]++)"))
        .try_cast("bigint")
        .isNotNull()
    )
    return F.when(text.isNotNull(), is_bigint)


def parse_decimal(text: Column | str) -> Column:
    return finite_or_null(
        regexp_extract_or_null(text, padded_pattern(f"({DECIMAL_PATTERN})")).cast(
            "double"
        )
    )


def parse_whole(text: Column | str) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero; null on overflow.

    Only values with an exponent or without leading digits are cast through a double, so that large
    integers do not lose precision.
    """
    integer_part = regexp_extract_or_null(
        text, padded_pattern(r"([+-]?[0-9]++)(?:\.[0-9]*+)?")
    )
    fallback = regexp_extract_or_null(
        text, padded_pattern(rf"(?=[+-]?\.|.*[eE])({DECIMAL_PATTERN})")
    ).cast("double")
    return F.coalesce(integer_part.try_cast("bigint"), fallback.try_cast("bigint"))


def is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def as_double(df: DataFrame, name: str) -> Column:
    """Cast a column to double, returning null for NaN and non-numeric strings."""
    if is_string_column(df, name):
        return parse_decimal(quoted(name))
    return F.expr(f"nanvl(double({quoted(name)}), NULL)")


def as_long(df: DataFrame, name: str) -> Column:
    """Cast a column to bigint, truncating toward zero; null for invalid or out-of-range values."""
    if is_string_column(df, name):
        return parse_whole(quoted(name))
    return F.expr(f"try_cast({quoted(name)} AS bigint)")


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in a floating-point column; other types are returned unchanged."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.expr(f"nanvl({quoted(name)}, NULL)")
    return F.expr(quoted(name))
