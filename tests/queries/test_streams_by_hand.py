"""Tests for upserts and streaming queries on synthetic rows with hand-computed results."""

from datetime import date, datetime
from math import nan, sqrt

from skyreckon import aviation
from skyreckon.queries import assembly, streams
from tests.queries.test_by_hand import records, rows
from tests.support import assert_same_rows

EARLY = datetime(2020, 1, 31)
LATE = datetime(2020, 3, 1)
VERSIONS = rows(
    "update_id ev_id changed_at ev_city",
    (1, "late first", LATE, "won"),
    (2, "late first", EARLY, "stale"),
    (3, "tied", EARLY, "lost"),
    (4, "tied", EARLY, None),
    (5, "undated", EARLY, "won"),
    (6, "undated", None, "lost"),
    (2, "late first", EARLY, "stale"),
    (7, "Tied", None, "new"),
)


def test_latest_events_keeps_latest_version_and_deduplicates_redeliveries(run):
    latest = run(streams.latest_events, event_updates=VERSIONS)
    expected = [
        ("late first", "won", 1, 2),
        ("tied", None, 4, 2),
        ("undated", "won", 5, 2),
    ]
    expected += [("Tied", "new", 7, 1)]
    assert_same_rows(
        latest.select("ev_id", "ev_city", "update_id", "versions"), expected
    )


def test_upsert_replaces_existing_event_unless_update_is_older(run):
    existing = [
        ("late first", LATE, "lost"),
        ("undated", LATE, "kept"),
        ("alone", None, "kept"),
    ]
    events = rows("ev_id changed_at ev_city", *existing, ("tied", None, "lost"))
    merged = run(assembly.merged_events, raw_events=events, event_updates=VERSIONS)
    expected = [("late first", "won", 1), ("tied", None, 4), ("Tied", "new", 7)]
    expected += [("undated", "kept", None), ("alone", "kept", None)]
    assert_same_rows(merged.select("ev_id", "ev_city", "update_id"), expected)


def test_monthly_counts_include_late_records_and_empty_months(run):
    values = [(LATE, "a", 1), (LATE, "a", None), (None, "b", 9), (EARLY, None, 4)]
    table = records("ev_date ev_id inj_total", *values)
    expected = [
        (date(2020, 1, 31), 0, 4),
        (date(2020, 2, 29), 0, 0),
        (date(2020, 3, 31), 2, 1),
    ]
    assert_same_rows(
        run(streams.running_monthly_counts, accident_records=table), expected
    )


def test_running_profile(run):
    values = [
        *[("A", value) for value in (1, 2, 3, 10, nan)],
        *[("I", 5)] * 3,
        (None, 7),
    ]
    profile = run(
        streams.running_profile, accident_records=records("ev_type vis_sm", *values)
    )
    # Deviations -3, -2, -1 and 6 give 2nd, 3rd and 4th central moments of 12.5, 45 and 348.5.
    skewness = 45 / 12.5**1.5 * sqrt(12) / 2
    kurtosis = (5 * (348.5 / 12.5**2 - 3) + 6) * 3 / 2
    expected = [
        ("vis_sm", "A", 4, 1.0, 4.0, 10.0, sqrt(12.5), skewness, kurtosis),
        ("vis_sm", "I", 3, 5.0, 5.0, 5.0, 0.0, 0.0, None),
    ]
    assert_same_rows(profile, expected)


def test_running_word_counts(run):
    counts = run(
        streams.running_word_counts,
        raw_narratives=rows(
            "narr_cause", *["Ice, ICE and a fog"] * 2, "Icé", "Missing.", None
        ),
        stop_words=rows("word list_name", ("and", "general")),
    )
    assert_same_rows(counts, [("ice", 5, 3), ("fog", 2, 2)])


def test_message_scores_use_first_non_null_aircraft_values(run):
    # Within the caps, the training data fits inj_total = 1 + 2 * vis_sm + total_seats exactly.
    features = aviation.REGRESSION_FEATURES
    slopes = {"vis_sm": 2, "total_seats": 1}
    overrides = [{name: 1, "inj_total": 1 + slopes.get(name, 0)} for name in features]
    overrides += [{"inj_total": 1}, {"vis_sm": 101, "inj_total": 0}]
    training_rows = [
        dict.fromkeys(features, 0) | row | {"record_no": i}
        for i, row in enumerate(overrides)
    ]
    scores = run(
        streams.message_scores,
        accident_records=training_rows,
        event_updates=rows(
            "update_id ev_id vis_sm", *[(1, "a", 300)] * 2, (2, "b", nan)
        ),
        raw_aircraft=rows(
            "ev_id total_seats", "a", ("a", " 4 "), ("a", "9"), number="row_no"
        ),
    )
    assert_same_rows(scores, [(1, "a", 605.0), (2, "b", 1.0)])
