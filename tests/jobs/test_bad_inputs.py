"""Tests for job behaviour on missing, incomplete or corrupt input. All data is synthetic."""

import shutil

import pytest

from skyreckon import aviation
from skyreckon.functions.columns import MissingColumnError
from skyreckon.plans import (
    associations,
    charts,
    clusters,
    descriptive,
    exchange,
    forecast,
    injury_model,
    intake,
    master,
    rank_tests,
)
from skyreckon.plans.study import get_analyses
from tests.support import assert_same_rows, read_csv, collect_rows

JOBS = get_analyses() | {
    "master": master.run,
    "intake": intake.run,
    "correlations": associations.correlate,
    "cross_tables": associations.cross_tabulate,
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_missing_input_fails_before_writing_output(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_master_reports_required_column_missing_from_export(spark, exports, tmp_path):
    export_dir = shutil.copytree(exports, tmp_path / "exports")
    (export_dir / "raw_injury.csv").write_text("event,inj_person_count\na,1\n")
    with pytest.raises(
        MissingColumnError, match=r"raw_injury.csv lacks the column\(s\) ev_id"
    ):
        master.run(spark, str(export_dir), str(tmp_path / "out"))


def test_failed_load_leaves_stored_table_unchanged(spark, tmp_path):
    def load(header, record_no: str):
        (tmp_path / "in.csv").write_text(f"{','.join(header)}\n{record_no}{',' * 22}\n")
        return exchange.load_master_csv(
            spark, str(tmp_path / "in.csv"), str(tmp_path / "table")
        )

    load(aviation.RECORDS_SCHEMA, "1")
    stored_table = load(aviation.RECORDS_SCHEMA, "2")
    with pytest.raises(ValueError, match="header"):
        load(reversed(aviation.RECORDS_SCHEMA), "3")
    with pytest.raises(Exception, match="MALFORMED"):
        load(aviation.RECORDS_SCHEMA, "four")
    assert collect_rows(stored_table.read().select("record_no")) == [(2,)]


def test_charts_fail_or_are_skipped_independently(spark, table, tmp_path):
    stale_df = table("x double", 1999.0)
    stale_df.write.parquet(str(tmp_path / "chart=years"))
    records = table(
        "acft_make string, vis_sm double, wind_vel_kts double", (None, 1.0, None)
    )
    failing_chart = charts.Chart(
        (), lambda df: df.selectExpr("double(raise_error('broken')) AS x")
    )
    result = charts.run(
        spark, records, str(tmp_path), charts.CHARTS | {"map": failing_chart}
    )
    assert_same_rows(result.table, [("makes", "<NA>", None, None, 1.0)])
    status = read_csv(tmp_path / "status").set_index("chart")
    assert status.status[["makes", "map", "years"]].tolist() == [
        "ok",
        "failed",
        "skipped",
    ]
    assert status.note[["weather", "years"]].tolist() == [
        "no data",
        "no column ev_date",
    ]


def test_rank_tests_report_missing_variable_and_continue(spark, table, tmp_path):
    records = table("ev_type string, vis_sm int", *zip("aabb", range(4)))
    results = rank_tests.run(spark, records, str(tmp_path), ["vis_sm", "wx_temp"]).table
    assert_same_rows(
        results["variable", "status"], [("vis_sm", "ok"), ("wx_temp", "absent")]
    )


def test_regression_requires_target_column(spark, table, tmp_path):
    with pytest.raises(MissingColumnError, match="no target.*inj_total"):
        injury_model.run(spark, table("vis_sm double", 1.0), str(tmp_path))


def test_clustering_requires_record_with_all_features(spark, table, tmp_path):
    records = table("record_no int, latitude double, longitude double", (1, 2.0, 3.0))
    with pytest.raises(ValueError, match="No record has all of"):
        clusters.run(
            spark, records, str(tmp_path), features=aviation.LOCATION_AND_AGE_COLUMNS
        )


def test_forecast_rejects_invalid_date(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "ev_id,ev_date,inj_total\na,2020-01-01,1\nb,2020-02-30,1\n"
    )
    with pytest.raises(Exception, match="Unreadable date in ev_date: 2020-02-30"):
        forecast.run(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))


def test_rerun_with_fewer_columns_clears_stale_summary(spark, table, tmp_path):
    records = table(
        "ev_country string, ev_type string, inj_total long", ("USA", "ACC", 2)
    )
    descriptive.run(spark, records, str(tmp_path))
    assert len(read_csv(tmp_path / "injury_by_country")) == 1
    descriptive.run(spark, records.drop("ev_country"), str(tmp_path))
    assert len(read_csv(tmp_path / "injury_by_country")) == 0
    assert_same_rows(read_csv(tmp_path / "injury_by_type"), [("ACC", 1, 2, 2.0)])
    status = read_csv(tmp_path / "status").set_index("output")
    assert tuple(status.loc["injury_by_country"]) == ("skipped", "no column ev_country")
