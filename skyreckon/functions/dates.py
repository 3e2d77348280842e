"""Date and time-of-day expressions that are independent of time zones."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyreckon.functions.columns import let
from skyreckon.functions.numbers import regexp_extract_or_null, padded_pattern

# Supported date format fields and the regex for each. "S" is fractional seconds.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "[0-9]{2}",
    "mm": "[0-9]{2}",
    "ss": "[0-9]{2}",
    "S": "[0-9]{1,9}",
}
_FIELD_RE = re.compile("|".join(_FIELD_PATTERNS))


def parse_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Parse each value with the first exactly matching format; null if none yields a valid date.

    Spark's formatters use the session time zone and may raise on dates that the legacy calendar
    accepted, so the fields are rearranged into ISO order and cast instead.
    """
    return F.coalesce(*[_parse_with_format(text, fmt) for fmt in formats])


def _parse_with_format(text: Column, fmt: str) -> Column:
    fmt_regex = _FIELD_RE.sub(
        lambda match: f"(?<{match[0]}>{_FIELD_PATTERNS[match[0]]})", re.escape(fmt)
    )
    pattern = rf"\A{fmt_regex}\z"
    parts = {"MM": "01", "dd": "01"} | {
        name: f"${{{name}}}" for name in _FIELD_RE.findall(fmt)
    }
    iso_template = _FIELD_RE.sub(
        lambda match: parts.get(match[0], "00"), "yyyy-MM-dd HH:mm:ss.S"
    )
    iso_text = F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, iso_template)
    )
    return iso_text.try_cast("timestamp_ntz")


def months_since_epoch(date: Column | str) -> Column:
    """Return the number of calendar months since January 1970."""
    return F.year(date) * 12 + F.month(date) - (1970 * 12 + 1)


def month_end(month_index: Column | str) -> Column:
    """Return the last day of the month for a :func:`months_since_epoch` index."""
    return F.last_day(F.add_months(F.expr("DATE'1970-01-01'"), month_index))


def hhmm_to_minutes(time_col: Column) -> Column:
    """Convert a numeric HHMM time, such as 930 or 1415.0, to minutes after midnight.

    2400 is midnight. Values that are larger, negative or have more than 59 minutes become null.
    """

    def to_minutes(value: Column) -> Column:
        hhmm = value.try_cast("int")
        minutes = F.floor(hhmm / 100) * 60 + hhmm % 100
        return F.when(hhmm.between(0, 2400) & (hhmm % 100 < 60), minutes % 1440).cast(
            "int"
        )

    return let(time_col, to_minutes)


def clock_to_minutes(text: Column | str) -> Column:
    """Convert an ``H:MM`` or ``HH:MM`` string to minutes after midnight."""
    pattern = padded_pattern("0*([0-9]{1,2}):0*([0-9]{1,2})")
    hour, minute = (
        regexp_extract_or_null(text, pattern, group).cast("int") for group in (1, 2)
    )
    return hhmm_to_minutes(hour * 100 + minute)


def minutes_to_clock(minutes: Column) -> Column:
    """Format minutes after midnight as zero-padded ``HH:MM``, preserving nulls."""
    return F.concat(
        F.lpad(F.floor(minutes / 60), 2, "0"), F.lit(":"), F.lpad(minutes % 60, 2, "0")
    )
