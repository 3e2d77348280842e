import pytest

from skyreckon import cli
from skyreckon.plans import fill_quality
from tests.awkward import write_tables
from tests.support import assert_same_rows, read_csv


def test_imputation_errors_match_known_values_and_reset_on_empty_rerun(spark, tmp_path):
    event_rows = [
        ("a", "1990-01-01", 1.0, 10.0),
        ("b", "never", 2.0, 40.0),
        ("c", None, 9.0, None),
    ]
    events = [
        dict(zip(("ev_id", "ev_date", "vis_sm", "wx_temp"), row)) for row in event_rows
    ]
    aircraft_rows = [
        (1, "a", "M", "x", 2.0, "4", "1980"),
        (2, "a", "M", "X", 2.0, "8", "2020"),
        (3, "b", "M", "Y", 4.0, " 3 ", "1950"),
        (4, "a", None, "X", 9.0, "99", "1900"),
    ]
    columns = "row_no ev_id acft_make acft_model num_eng total_seats acft_year".split()
    aircraft = [dict(zip(columns, row)) for row in aircraft_rows]
    write_tables(tmp_path / "full", {"raw_events": events, "raw_aircraft": aircraft})
    expected = [
        ("vis_sm", 0, 3, 0.0, 5.0, 28.5**0.5),
        ("wind_vel_kts", 3, 0, None, None, None),
        ("wx_temp", 1, 2, 0.0, 30.0, 30.0),
        ("num_eng", 0, 3, -1.0, 1.0, 3**0.5),
        ("total_seats", 0, 3, 1.0, 11 / 3, (41 / 3) ** 0.5),
        ("acft_year", 1, 1, 10.0, 10.0, 10.0),
    ]
    cli.main(["fill-errors", str(tmp_path / "full"), str(tmp_path / "out")])
    assert_same_rows(read_csv(tmp_path / "out/imputation_errors"), expected)

    write_tables(tmp_path / "empty", {})
    rerun_report = fill_quality.run(
        spark, str(tmp_path / "empty"), str(tmp_path / "out")
    )
    assert_same_rows(
        rerun_report, [(name, 0, 0, None, None, None) for name, *_ in expected]
    )


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_events"):
        fill_quality.run(spark, str(tmp_path), str(tmp_path / "out"))
