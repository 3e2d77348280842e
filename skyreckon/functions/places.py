"""Parsing and validation for place names and coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyreckon.functions.numbers import (
    DECIMAL_PATTERN,
    PADDING_PATTERN,
    regexp_extract_or_null,
    finite_or_null,
    padded_pattern,
)

# Case-insensitive tokens that represent a missing value in a location field.
NULL_COORDINATE_TOKENS = ("nan", "none", "na")
MAX_LATITUDE = 90
MAX_LONGITUDE = 180


def is_blank(text: Column) -> Column:
    """Check for null, blank text or an unpadded ``NULL_COORDINATE_TOKENS`` entry; never null."""
    return text.isNull() | text.rlike(
        rf"(?i)\A(?:{PADDING_PATTERN}|{'|'.join(NULL_COORDINATE_TOKENS)})\z"
    )


def decode_latitude(text: Column) -> Column:
    """Parse ``DDMMSS`` or a decimal number, with an optional N or S suffix, into degrees north."""
    return _parse_coordinate(text, digits=6, positive="N", negative="S")


def decode_longitude(text: Column) -> Column:
    """Parse ``DDDMMSS`` or a decimal number, with an optional E or W suffix, into degrees east."""
    return _parse_coordinate(text, digits=7, positive="E", negative="W")


def _parse_coordinate(
    text: Column, digits: int, positive: str, negative: str
) -> Column:
    hemisphere = f"(?iu:[{positive}{negative}])?"
    dms = regexp_extract_or_null(
        text, padded_pattern(f"([0-9]{{{digits}}}){hemisphere}")
    ).cast("int")
    dms_degrees = (
        F.floor(dms / 10000) + F.floor(dms / 100) % 100 / 60 + dms % 100 / 3600
    )
    decimal_degrees = finite_or_null(
        regexp_extract_or_null(
            text, padded_pattern(f"({DECIMAL_PATTERN}){PADDING_PATTERN}{hemisphere}")
        ).cast("double")
    )
    sign = F.when(text.rlike(rf"(?iu){negative}{PADDING_PATTERN}\z"), -1.0).otherwise(
        1.0
    )
    return F.coalesce(dms_degrees, decimal_degrees) * sign


def within(degrees: Column, limit: float) -> Column:
    """Check whether the value is in ``[-limit, limit]``; false for null and NaN."""
    return degrees.isNotNull() & degrees.between(-limit, limit)


def is_valid_location(latitude: Column, longitude: Column) -> Column:
    return within(latitude, MAX_LATITUDE) & within(longitude, MAX_LONGITUDE)
