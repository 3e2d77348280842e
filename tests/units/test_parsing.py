"""Parser tests with hand-computed results. The malformed inputs are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyreckon.aviation import EVENT_DATE_FORMATS
from skyreckon.functions import dates, numbers, places
from skyreckon.functions.columns import MissingColumnError
from skyreckon.operators import filters, normalize
from tests.support import assert_same_rows


def make_unparseable_cases(*texts):
    return dict.fromkeys((None, "", *texts))


CASES = {
    "decimal": (
        numbers.parse_decimal,
        {"930.0": 930.0, "\t-2.5e1\n": -25.0, "+.5": 0.5, "7.": 7.0, "\u00a04": 4.0}
        | make_unparseable_cases(
            "12D", "4F", "1,200", "NaN", "Infinity", "0x10", "٤", "1 2", ".", "1e999"
        ),
    ),
    "whole": (
        numbers.parse_whole,
        {
            "1.9": 1,
            "-1.9": -1,
            " 2 ": 2,
            "2.5e1": 25,
            "-.5": 0,
            str(2**63 - 1): 2**63 - 1,
        }
        | make_unparseable_cases("3D", str(2**63), "1e19"),
    ),
    "date": (
        lambda text: dates.parse_timestamp(text, EVENT_DATE_FORMATS),
        {
            "2012-02-29": datetime(2012, 2, 29),
            "03/04/2009": datetime(2009, 3, 4),
            "2019-03-10 02:30:59": datetime(2019, 3, 10, 2, 30, 59),
            "1582-10-10": datetime(1582, 10, 10),
        }
        | make_unparseable_cases(
            "2013-02-29", "31/12/2009", "0000-01-01", "2013-2-3", "2013-02-03\n"
        )
        | make_unparseable_cases(
            "2013-02-03 24:00:00", "2013-02-03 23:59:60", "2013-02-03T01:00:00"
        ),
    ),
    "clock number": (
        lambda text: dates.minutes_to_clock(
            dates.hhmm_to_minutes(numbers.parse_decimal(text))
        ),
        {
            "930": "09:30",
            "930.7": "09:30",
            "5": "00:05",
            "2400": "00:00",
            "2359": "23:59",
        }
        | make_unparseable_cases(
            "2401", "1260", "-5", "12005", "noon", "09:30", "1e30"
        ),
    ),
    "clock text": (
        dates.clock_to_minutes,
        {"09:30": 570, " 9:30\t": 570, "24:00": 0, "009:5": 545}
        | make_unparseable_cases(
            "24:01", "9:60", "9:30:00", "1415", "none", "99999999999:00"
        ),
    ),
    "latitude": (
        places.decode_latitude,
        {
            "403000N": 40.5,
            " 333000s\t": -33.5,
            "109000N": 11.5,
            "-12.5S": 12.5,
            "40300N": 40300.0,
        }
        | make_unparseable_cases("N", "NaN", "44.5D", "403000W", "403000NN"),
    ),
    "longitude": (
        places.decode_longitude,
        {
            "1221500W": -122.25,
            "0023036E": 2.51,
            "98.5W": -98.5,
            "983000W": -983000.0,
            "1E2E": 100.0,
        }
        | make_unparseable_cases("W", "12 30 W"),
    ),
    "blank": (
        places.is_blank,
        dict.fromkeys((None, "", " \t", "NaN", "None", "nA"), True)
        | dict.fromkeys((" na ", "na\n", "Nantes"), False),
    ),
}


@pytest.mark.parametrize("kind", CASES)
def test_parser(table, cramped, kind):
    parse, expected = CASES[kind]
    df = table("text string", *expected, session=cramped)
    assert_same_rows(df.withColumn("parsed", parse(F.col("text"))), expected.items())


def test_strict_date_parsing_rejects_malformed_values_but_allows_missing(table):
    def parse(*texts):
        df = table("day string", *texts)
        return normalize.parse_dates(
            df, "day", EVENT_DATE_FORMATS, strict=True
        ).toArrow()

    assert parse("2020-01-01", None, "")["day"].null_count == 2
    with pytest.raises(PySparkException, match="Unreadable date in day: soon"):
        parse("2020-01-01", "soon")


def test_coercion_converts_nan_to_null_and_truncates_to_int(table):
    df = table(
        "id bigint, `a.b` double, n double", (1, math.nan, 2.9), (2, 0.5, math.nan)
    )
    coerced_df = normalize.coerce_types(
        df, {"id": "string", "a.b": "double", "n": "int"}
    )
    assert_same_rows(coerced_df, [("1", None, 2), ("2", 0.5, None)])


def test_age_is_null_when_source_columns_are_missing(table):
    assert_same_rows(
        normalize.derive_age(table("id int", 1), "day", "built", "age"), [(1, None)]
    )


def test_select_existing_skips_missing_columns_unless_required(table):
    df = table("a int, b int, c int", (1, 2, 3))
    assert filters.select_existing(df, ["c", "x", "a"]).columns == ["c", "a"]
    with pytest.raises(MissingColumnError, match="x"):
        filters.select_existing(df, ["a", "x"], required=["x"])
