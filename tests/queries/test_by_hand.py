"""Test queries on small synthetic inputs against hand-computed results."""

import math
from collections import Counter
from datetime import date, datetime
from itertools import pairwise

from skyreckon.queries import (
    assembly,
    charting,
    cleaning,
    forecasting,
    streams,
    wording,
)
from tests.support import assert_same_rows, checks

EVENT = {
    "ev_date": "2001-02-03",
    "ev_city": "Town",
    "ev_country": "USA",
    "latitude": "103000N",
    "longitude": "0201500W",
    "vis_sm": 10.0,
    "wind_vel_kts": 5.0,
    "wx_temp": 50.0,
}


def rows(columns: str, *values, number: str | None = None) -> list[dict]:
    row_dicts = [
        dict(zip(columns.split(), v if isinstance(v, tuple) else (v,))) for v in values
    ]
    return (
        [row | {number: i} for i, row in enumerate(row_dicts)] if number else row_dicts
    )


def records(columns: str, *values) -> list[dict]:
    return rows(columns, *values, number="record_no")


def test_source_link_audit(run):
    audit = run(
        assembly.source_link_audit,
        raw_events=rows("ev_id", "a", "b", "c"),
        raw_aircraft=rows("ev_id", "a", "a", "b", *"zzz", None, number="row_no"),
        raw_narratives=rows(
            "ev_id narr_cause", ("a", "x"), ("a", "X"), (None, None), (None, None)
        ),
    )
    expected = [
        ("raw_aircraft", 7, 1, 3, 1, 1, 1, 2, 3),
        ("raw_injury", 0, 0, 0, 3, 0, 0, 0, 0),
        ("raw_narratives", 4, 2, 0, 2, 0, 1, 2, 1),
    ]
    assert_same_rows(audit, expected)


def test_attrition_imputes_seats_after_narrative_join(run):
    overrides = [
        {"ev_date": "1979-12-31"},
        {"ev_city": "None"},
        {"latitude": "91"},
        {},
        {},
        {},
        {},
    ]
    aircraft = [("4", "M", "X", "700"), ("5", "M", "X", "2"), ("6", "M", "X", None)]
    attrition = run(
        assembly.master_attrition,
        raw_events=[
            EVENT | override | {"ev_id": str(i)} for i, override in enumerate(overrides)
        ],
        raw_aircraft=rows(
            "ev_id acft_make acft_model total_seats", *aircraft, number="row_no"
        ),
        raw_narratives=rows("ev_id", "0", "4", "4", "4", "5", "5"),
    )
    # Event 6 is imputed with the median of 700, 700, 700, 2 and 2 seats, so it exceeds the cap
    # along with event 4.
    expected = [
        (1, 7, 7),
        (2, 6, 6),
        (3, 5, 5),
        (4, 4, 4),
        (5, 7, 4),
        (6, 6, 3),
        (7, 2, 1),
    ]
    assert_same_rows(attrition.drop("stage"), expected)


def test_cap_violations(run):
    values = [
        (100, 600, 120, 100),
        (101, 2, 500, 0),
        (math.nan, None, 121, 0),
        (-5, 601, 0, 0),
    ]
    input_rows = records("vis_sm total_seats wind_vel_kts wx_temp", *values)
    expected = [
        (1, "vis_sm", 100.0, 1, 101.0, 1, 2),
        (2, "total_seats", 600.0, 1, 601.0, 1, 1),
        (3, "wind_vel_kts", 120.0, 2, 500.0, 0, 1),
        (4, "wx_temp", 100.0, 0, None, 0, 1),
    ]
    assert_same_rows(
        run(cleaning.cap_violations, accident_records=input_rows), expected
    )


def test_first_non_null_values_can_come_from_different_aircraft(run):
    values = [
        ("a", None, "", math.nan),
        ("a", "M", "X", None),
        ("a", "N", "Y", 2.0),
        (None, "Z"),
    ]
    input_rows = rows("ev_id acft_make acft_model num_eng", *values, number="row_no")[
        ::-1
    ]
    expected = [("a", "M", "", None, 2.0, None, None, 3)]
    assert_same_rows(
        run(assembly.aircraft_first_values, raw_aircraft=input_rows), expected
    )


def test_box_plot_statistics(run):
    values = [("A", v) for v in (-20, 1, 2, 3, 4, 7, None)] + [
        ("I", v) for v in (5, 5, 5, 5, 6)
    ]
    input_rows = records("ev_type vis_sm", *values, (None, 1))
    expected = [
        ("vis_sm", "A", 6, 1.25, 2.5, 3.75, 1.0, 7.0, 1, 0),
        ("vis_sm", "I", 5, 5.0, 5.0, 5.0, 5.0, 5.0, 0, 1),
    ]
    assert_same_rows(
        run(charting.box_stats_by_type, accident_records=input_rows), expected
    )


def test_outliers_are_strictly_outside_iqr_bounds(run):
    values = [("A", n) for n in (1, 2, 3, 4, 8)] + [("B", n) for n in (1, 2, 3, 4, 7)]
    input_rows = records("acft_make inj_total", *values)
    outliers = run(charting.injury_outliers_by_make, accident_records=input_rows)
    assert_same_rows(outliers, [(4, None, "A", 8, -1.0, 7.0)])


def test_category_shares(run):
    input_rows = records("damage", None, None, "Otros", *"gfedcba")
    shares = run(charting.category_shares, accident_records=input_rows).filter(
        "column_name = 'damage'"
    )
    singletons = [
        (rank, label, 1, 10.0) for rank, label in enumerate(["Otros", *"abcdef"], 2)
    ]
    expected = [(1, "<NA>", 2, 20.0), *singletons, (9, "Otros", 1, 10.0)]
    assert_same_rows(shares.drop("column_name"), expected)


def test_density_grid(run):
    values = [(-0.2, 0.9, 4), (-1, 0, None), (90, 180, 1), (5, 5, None), (91, 0, 9)]
    input_rows = records("latitude longitude inj_total", *values)
    expected = [(-1, 0, 2, 4, 110.0), (90, 180, 1, 1, 35.0), (5, 5, 1, 0, 10.0)]
    assert_same_rows(
        run(charting.event_density_grid, accident_records=input_rows), expected
    )


def test_forecasts_by_model_use_same_month_range(run):
    values = [("e", "X", datetime(2020, 3, 9))] * 2 + [
        ("e", "Y", datetime(2020, 1, 31))
    ]
    input_rows = records("ev_id acft_model ev_date", *values)
    forecasts = run(forecasting.forecast_by_model, accident_records=input_rows)
    april = date(2020, 4, 30)
    expected = [
        ("X", april, 3, -1 / 3, 1.0, 8 / 3),
        ("Y", april, 3, 5 / 6, -0.5, -2 / 3),
    ]
    assert_same_rows(forecasts.filter("t = 3"), expected)
    assert forecasts.count() == 40


def test_backtest_on_constant_series_with_one_spike(run):
    months = [datetime(2000 + t // 12, t % 12 + 1, 1) for t in [*range(26), 24]]
    input_rows = records("ev_id ev_date", *[("e", month) for month in months])
    # The first 24 months are constant, so the forecast is 1. Including the spike to 2, the trend
    # is 1.04 at t = 12 with a slope of 12 / 1300 per month, giving 1.16 at t = 25.
    expected = [
        (1, 2, -0.42, 0.58, math.sqrt((1 + 0.16**2) / 2)),
        (2, 1, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        run(forecasting.forecast_backtest, accident_records=input_rows), expected
    )


def test_word_trends(run):
    texts = [
        (2000, "ice ice"),
        (2000, "Ice, fog"),
        (2001, "ice"),
        (2001, "fog"),
        (2002, "wind"),
    ]
    values = [
        (datetime(year, 1, 1), text)
        for year, text in [*texts, (2003, None), (2004, "a")]
    ]
    trends = run(
        wording.word_trends, accident_records=records("ev_date narr_cause", *values)
    )
    assert_same_rows(trends, [("ice", 3, 2000, 2001, -0.5)])


def test_top_words_by_make(run):
    texts = [("A", "wing and ice"), ("A", "Fog, fog."), ("B", None), (None, "ice")]
    top_words = run(
        wording.top_words_by_make,
        accident_records=records("acft_make narr_cause", *texts),
        stop_words=rows("word list_name", ("and", "general")),
    )
    expected = [
        ("A", 1, "fog", 2, 0.5),
        ("A", 2, "wing", 1, 0.25),
        ("A", 3, "ice", 1, 0.25),
    ]
    assert_same_rows(top_words, expected)


def test_message_intake_deduplicates_and_validates(run):
    overrides = [
        {},
        {"ev_date": "2001-02-30", "ev_city": ""},
        {"ev_date": "12/31/1979"},
    ]
    overrides += [
        {"ev_city": "NA"},
        {"ev_country": " "},
        {"latitude": "x"},
        {"longitude": "180.5"},
    ]
    messages = [
        EVENT | override | {"update_id": i, "ev_id": "e"}
        for i, override in enumerate(overrides)
    ]
    actual = run(streams.message_intake, event_updates=messages * 2)
    day = datetime(2001, 2, 3)
    expected = [
        (0, "accepted", day, 10.5, -20.25),
        (1, "bad_date", None, 10.5, -20.25),
        (2, "before_1980", datetime(1979, 12, 31), 10.5, -20.25),
        (3, "no_city", day, 10.5, -20.25),
        (4, "no_country", day, 10.5, -20.25),
        (5, "bad_latitude", day, None, -20.25),
        (6, "bad_longitude", day, 10.5, 180.5),
    ]
    assert_same_rows(actual.drop("ev_id"), expected)


@checks(wording.document_bigram_matrix, wording.clean_narratives)
def test_bigram_matrix_matches_per_document_counts(tables):
    stop_words = set(tables.table("stop_words").word)
    term_freq = {}
    for record_no, text in tables.result(wording.clean_narratives).itertuples(
        index=False
    ):
        words = [
            word for word in text.split() if len(word) > 1 and word not in stop_words
        ]
        term_freq[record_no] = Counter(map(" ".join, pairwise(words)))
    doc_freq = Counter(bigram for counts in term_freq.values() for bigram in counts)
    vocab = {
        b: i for i, b in enumerate(sorted(b for b, n in doc_freq.items() if n >= 3))
    }
    expected = [
        (r, vocab[b], b, n)
        for r in term_freq
        for b, n in term_freq[r].items()
        if b in vocab
    ]
    assert_same_rows(tables.arrow(wording.document_bigram_matrix), expected)
