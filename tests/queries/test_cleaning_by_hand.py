"""Test loading, cleaning and imputation on small synthetic inputs against hand-computed results."""

from datetime import datetime
from math import nan

from skyreckon.queries import assembly, cleaning, exchange, imputation
from tests.queries.test_by_hand import EVENT, records, rows
from tests.support import assert_same_rows

NO_WEATHER = {"vis_sm": None, "wind_vel_kts": nan, "wx_temp": None}
OTHER_WEATHER = {"vis_sm": 3.0, "wind_vel_kts": 9.0, "wx_temp": 80.0}
EVENT_OVERRIDES = {
    "a": {
        "ev_time": "930.7",
        "light_cond": "DAWN",
        "ev_highest_injury": "FATL",
        "inj_tot_t": 2.0,
    },
    "b": {"ev_date": "01/02/1980", "ev_time": "noon", "latitude": " -14.25s "}
    | NO_WEATHER,
    "c": {"ev_date": "1980-01-01 06:00:00", "ev_time": "2400", "ev_city": " na "}
    | OTHER_WEATHER,
    "d": {"ev_city": "None", "ev_country": "", "ev_time": "431", "vis_sm": 1000.0},
    "e": {"ev_date": "1979-12-31", "ev_time": "2300", "ev_city": None},
    "f": {"ev_date": "2001-02-30"},
    "g": {"ev_country": " "},
    "h": {"latitude": "41150N", "longitude": "x"},
    "i": {"longitude": None},
}
EVENTS = [
    EVENT | override | {"ev_id": ev_id} for ev_id, override in EVENT_OVERRIDES.items()
]


def aircraft(columns: str, *values) -> list[dict]:
    return [{"acft_make": "M"} | row for row in rows(columns, *values, number="row_no")]


def test_clean_events(run):
    cleaned = run(cleaning.clean_events, raw_events=EVENTS).toArrow()
    # Event d is included in the mean time, (570 + 0 + 271) / 3 minutes, but is filtered out
    # before the medians are computed.
    expected = [
        ("a", datetime(2001, 2, 3), "09:30", "Town", None, "USA", 10.5, -20.25),
        ("b", datetime(1980, 1, 2), "04:40", "Town", None, "USA", 14.25, -20.25),
        ("c", datetime(1980, 1, 1, 6), "00:00", " na ", None, "USA", 10.5, -20.25),
    ]
    assert_same_rows(cleaned.select(range(8)), expected)
    expected = [
        ("a", None, "DAWN", 10.0, 5.0, 50.0, "FATL", 2.0),
        ("b", None, "DUSK", 6.5, 7.0, 65.0, "NONE", 0.0),
        ("c", None, "NITE", 3.0, 9.0, 80.0, "NONE", 0.0),
    ]
    assert_same_rows(cleaned.select([0, *range(8, 15)]), expected)


def test_rejected_events_report_first_failed_rule(run):
    expected = [
        ("d", "no_city", "None"),
        ("e", "before_1980", "1979-12-31"),
        ("f", "bad_date", "2001-02-30"),
        ("g", "no_country", " "),
        ("h", "bad_latitude", "41150N"),
        ("i", "bad_longitude", None),
    ]
    assert_same_rows(run(cleaning.event_rejects, raw_events=EVENTS), expected)


def test_mean_time_is_not_circular_and_rounds_half_to_even(run):
    events = rows(
        "ev_id ev_time", ("a", "2300"), ("b", " 101 "), ("c", "1260"), ("d", "-5")
    )
    expected = [("a", "23:00", 1380, False), ("b", "01:01", 61, False)]
    expected += [(ev_id, "12:00", 720, True) for ev_id in "cd"]
    assert_same_rows(run(cleaning.repaired_event_times, raw_events=events), expected)


def test_decoded_coordinates(run):
    values = [("a", "217500N", "\t0013000w"), ("b", "41150N", "5"), ("c", "N", "44.5D")]
    events = rows("ev_id latitude longitude", *values)
    expected = [
        ("a", 22.25, -1.5, True),
        ("b", 41150.0, 5.0, False),
        ("c", None, None, False),
    ]
    assert_same_rows(run(cleaning.decoded_coordinates, raw_events=events), expected)


def test_weather_imputation_includes_outliers_and_skips_all_null_columns(run):
    values = [
        ("a", 1, 10),
        ("b", 4, nan),
        ("c", 100, 40),
        ("d", 2, 40),
        ("e", None, None),
    ]
    imputed = run(
        imputation.filled_weather, raw_events=rows("ev_id vis_sm wx_temp", *values)
    )
    expected = [("b", 4.0, None, 30.0, 1), ("e", 3.0, None, 30.0, 2)]
    assert_same_rows(imputed.filter("filled > 0"), expected)


def test_light_condition_is_imputed_from_time_of_day(run):
    input_rows = records(
        "ev_time light_cond", "9:30", "24:00", "18:00", "24:01", ("03:59", "DAWN")
    )
    expected = [(0, 570, "DAYL", True), (1, 0, "NITE", True), (2, 1080, "DUSK", True)]
    expected += [(3, None, None, False), (4, 239, "DAWN", False)]
    assert_same_rows(
        run(imputation.filled_light_conditions, accident_records=input_rows), expected
    )


def test_damage_is_imputed_from_truncated_injury_counts(run):
    counts = [("a", "1.9"), ("a", "1.9"), ("b", "x"), (None, "5")]
    imputed = run(
        imputation.filled_damage,
        raw_aircraft=aircraft("ev_id damage", "a", "b", None, ("a", "DEST")),
        raw_injury=rows("ev_id inj_person_count", *counts),
    )
    expected = [
        (0, "a", 2, "SUBS", True),
        (1, "b", 0, "MINR", True),
        (2, None, 0, "MINR", True),
    ]
    assert_same_rows(imputed, [*expected, (3, "a", 2, "DEST", False)])


def test_engine_count_mode_breaks_ties_by_smallest_numeric_value(run):
    values = [("x", 10), ("X", 2, "N"), ("X", None), ("Y", nan), ("X", 10, None)]
    input_rows = aircraft("acft_model num_eng acft_make", *values)
    expected = [(0, "X", 10.0, "given"), (1, "X", 2.0, "given")]
    expected += [(2, "X", 2.0, "model"), (3, "Y", 1.0, "default")]
    assert_same_rows(
        run(imputation.filled_engine_counts, raw_aircraft=input_rows), expected
    )


def test_overall_seat_median_is_computed_before_imputation(run):
    values = [("x", "2"), ("X", " 5 "), ("X", "n/a"), ("Y", None), ("Z", "400")]
    imputed = run(
        imputation.filled_seats,
        raw_aircraft=aircraft("acft_model total_seats", *values),
    )
    expected = [(2, "X", 3.5, "model"), (3, "Y", 5.0, "overall")]
    assert_same_rows(imputed.filter("origin != 'given'"), expected)


def test_build_year_after_its_event_is_still_used_to_impute_later_events(run):
    values = [("new", "X", "1970"), ("old", "X", "1990"), ("new", "X"), ("old", "Y")]
    values += [("new", "Y", "9999"), ("bad", "X", "1900")]
    repaired = run(
        imputation.repaired_build_years,
        raw_events=rows(
            "ev_id ev_date", ("old", "1975-01-01"), ("new", "01/01/2000"), "bad"
        ),
        raw_aircraft=aircraft("ev_id acft_model acft_year", *values),
    )
    expected = [
        (0, "X", 2000, 1970.0, "given"),
        (1, "X", 1975, 1970.0, "model"),
        (2, "X", 2000, 1980.0, "model"),
        (3, "Y", 1975, 1975.0, "overall"),
        (4, "Y", 2000, 1990.0, "overall"),
    ]
    assert_same_rows(repaired, expected)


def test_only_narrative_join_fans_out_events(run):
    joined = run(
        assembly.events_with_children,
        raw_events=rows("ev_id ev_type", ("a", "ACC"), "b"),
        raw_aircraft=aircraft(
            "ev_id acft_make acft_model", ("a", None, "x"), ("a", "m", "y"), "z"
        ),
        raw_injury=rows(
            "ev_id inj_person_count", ("a", "2.9"), ("a", " 1 "), ("A", "7")
        ),
        raw_narratives=rows(
            "ev_id narr_cause", ("a", "Ice"), ("a", "Ice"), "a", ("z", "Fog")
        ),
    )
    expected = [("a", "ACC", "m", "x", 3, text) for text in ("Ice", "Ice", "missing")]
    assert_same_rows(joined, [*expected, ("b", None, None, None, 0, "missing")])


def test_csv_field_report_infers_types_without_schema(run):
    values = [("a", "NONE", " 2 "), ("a\nb", "N/A", "1e3"), ("None", "", None)]
    report = run(
        exchange.csv_field_report,
        raw_injury=rows("ev_id injury_level inj_person_count", *values),
    )
    expected = [
        ("ev_id", "text", 3, 1, 4),
        ("injury_level", "text", 3, 2, 4),
        ("inj_person_count", "number", 3, 1, 6),
    ]
    assert_same_rows(
        report.filter("table_name = 'raw_injury'").drop("table_name"), expected
    )


def test_master_csv_round_trip_loses_only_empty_strings_and_fractional_seconds(run):
    timestamp = datetime(2001, 2, 3, 4, 5, 6)
    text = ' "Ice",\r\n\\ é '
    values = ("None", timestamp.replace(microsecond=7), "", 0.1, text)
    input_rows = records("ev_id ev_date ev_city latitude narr_cause", values, None)
    expected = [
        (0, "None", timestamp, None, None, 0.1, None, None, None, text),
        (1, *[None] * 9),
    ]
    assert_same_rows(
        run(exchange.records_loaded_from_csv, accident_records=input_rows), expected
    )
