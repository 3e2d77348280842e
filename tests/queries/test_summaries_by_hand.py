"""Tests for profiles, charts and time series on synthetic rows with hand-computed results."""

from datetime import date, datetime
from math import nan

from skyreckon.queries import (
    charting,
    classification,
    clustering,
    forecasting,
    profiling,
    wording,
)
from tests.queries.test_by_hand import records, rows
from tests.support import assert_same_rows

DAY = datetime(2000, 1, 1)


def test_completeness(run):
    values = [
        (DAY, 1, 1, 1990),
        (DAY, nan, 1, 1990),
        (DAY, 1, 1, 2001),
        (None, 1, 1, 1990),
    ]
    table = records("ev_date latitude longitude acft_year", *values)
    expected = [("location", 2000, 3, 2, 1), ("location", -1, 1, 1, 0)]
    expected += [("location_age", 2000, 3, 1, 2), ("location_age", -1, 1, 0, 1)]
    for name in ("categories", "regression"):
        expected += [(name, 2000, 3, 0, 3), (name, -1, 1, 0, 1)]
    assert_same_rows(
        run(profiling.completeness_by_year, accident_records=table), expected
    )


def test_numeric_columns_require_parse_rate_above_90_percent(run):
    actual = run(
        profiling.numeric_source_columns,
        raw_injury=rows("ev_id", *["1e3"] * 9, "12D"),
        raw_narratives=rows("ev_id", *[" -2.5 "] * 10, None),
    )
    expected = [
        ("raw_injury", "ev_id", 10, 9, False),
        ("raw_narratives", "ev_id", 11, 10, True),
    ]
    assert_same_rows(actual.filter("parsed > 0"), expected)


def test_null_group_key_excludes_row_from_that_dimension_only(run):
    values = [("US", "ACC", 1), ("US", None, 4), (None, "ACC", 2), ("us", "INC", None)]
    table = records("ev_country ev_type inj_total", *values)
    expected = [("ev_country", "US", 2, 5, 2.5), ("ev_country", "us", 0, 0, None)]
    expected += [("ev_type", "ACC", 2, 3, 1.5), ("ev_type", "INC", 0, 0, None)]
    assert_same_rows(
        run(profiling.injury_by_country_and_type, accident_records=table), expected
    )


def test_null_event_id_counts_toward_injuries_but_not_events(run):
    values = [
        ("M", "X", "e", 1),
        ("M", "X", "e", None),
        ("M", "X", None, 4),
        ("N", "X", "f"),
        "N",
    ]
    table = records("acft_make acft_model ev_id inj_total", *values)
    expected = [("M", "X", 2, 5, 2.5), ("N", "X", 1, 0, None)]
    assert_same_rows(
        run(profiling.injury_by_aircraft, accident_records=table), expected
    )


def test_category_dictionary_uses_only_complete_records(run):
    values = [(light, "D", "M", "US", "ACC") for light in ("NITE", "", "NITE", "DAYL")]
    table = records("light_cond damage acft_make ev_country ev_type", "DAYL", *values)[
        ::-1
    ]
    actual = run(classification.category_dictionary, accident_records=table)
    expected = [("NITE", 0, 1, 2), ("", 1, 2, 1), ("DAYL", 2, 4, 1)]
    assert_same_rows(
        actual.filter("column_name = 'light_cond'").drop("column_name"), expected
    )


def test_nearest_centroid_searches_all_countries_and_breaks_ties_by_code_point(run):
    values = [("a", 0, 0), ("a", 0, 8), ("B", 0, 10), (None, 3, 7), ("B", nan, 0)]
    table = records("ev_country latitude longitude", *values)
    expected = [(0, "a", "a", 0.0, 4.0)]
    expected += [
        (key, country, "B", 0.0, 10.0)
        for key, country in enumerate(["a", "B", None], 1)
    ]
    assert_same_rows(
        run(clustering.nearest_country_centroid, accident_records=table), expected
    )


def test_monthly_series_uses_per_country_date_range(run):
    march = datetime(2000, 3, 31, 23)
    values = [
        ("A", DAY, "e", 2),
        ("A", march, None, 3),
        ("B", march, "f"),
        (None, DAY, "g", 9),
    ]
    table = records("ev_country ev_date ev_id inj_total", *values)
    expected = [
        ("A", date(2000, 1, 31), 0, 1, 2),
        ("A", date(2000, 2, 29), 1, 0, 0),
        ("A", date(2000, 3, 31), 2, 0, 3),
        ("B", date(2000, 3, 31), 0, 1, 0),
    ]
    assert_same_rows(
        run(forecasting.monthly_series_by_country, accident_records=table), expected
    )


def test_word_cloud_normalises_plurals_and_keeps_numbers_only_in_bigrams(run):
    table = records("narr_cause", *["Wings 42"] * 3, "wing glass glas")
    expected = [
        ("word", "wing", 4, 1.0),
        ("word", "glass", 1, 0.25),
        ("word", "glas", 1, 0.25),
    ]
    expected += [("bigram", "wings_42", 3, 1.0)]
    assert_same_rows(run(wording.cloud_term_weights, accident_records=table), expected)


def test_chart_tables(run):
    table = records(
        "ev_date ev_type acft_make inj_total latitude longitude vis_sm wind_vel_kts",
        (DAY, "ACC", "M", 0, 1, 2, 10, 5),
        (DAY, "ACC", None, 30, 3, 4, nan, 5),
        (datetime(2002, 1, 1), None, "M", 15),
    )
    expected = [
        ("histogram", None, x + 0.0, x + 1.0, float(x in (0, 15, 29)))
        for x in range(30)
    ]
    expected += [
        ("box", "ACC", 7.5, 22.5, 15.0),
        ("makes", "M", None, None, 2.0),
        ("makes", "<NA>", None, None, 1.0),
        ("types", "ACC", None, None, 2.0),
        ("types", "<NA>", None, None, 1.0),
        ("map", None, 2.0, 1.0, 10.0),
        ("map", None, 4.0, 3.0, 110.0),
        ("weather", None, 10.0, 5.0, None),
        ("years", None, 2000.0, None, 2.0),
        ("years", None, 2002.0, None, 1.0),
    ]
    assert_same_rows(run(charting.chart_tables, accident_records=table), expected)
