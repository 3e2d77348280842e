"""End-to-end tests of the study pipeline, from CSV exports to outputs, with failure recovery."""

import os
from pathlib import Path

import pytest

from skyreckon import aviation
from skyreckon.plans import forecast, study
from skyreckon.plans.master import read_master
from skyreckon.queries.assembly_sql import MASTER_TABLE
from tests.support import (
    Tables,
    assert_same_rows,
    inject_chart_write_failure,
    read_csv,
    collect_rows,
)


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("study")


@pytest.fixture(scope="module", autouse=True)
def restart_report(spark, exports, out_dir):
    def fail_after_partial_write(spark, df, stage_dir, original_run=forecast.run):
        if not stage_dir.startswith(str(out_dir)):
            return original_run(spark, df, stage_dir)
        df.limit(3).write.csv(f"{stage_dir}/forecast", header=True)
        raise OSError("out of space")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        study.StudyFailedError
    ) as exc_info:
        patch.setattr(forecast, "run", fail_after_partial_write)
        inject_chart_write_failure(patch, f"{out_dir}/chart_tables/chart=map")
        study.run(spark, str(exports), str(out_dir))
    assert list(exc_info.value.failures) == ["chart_tables", "monthly_forecast"]
    return collect_rows(study.run(spark, str(exports), str(out_dir)))


@pytest.fixture(scope="module")
def master(out_dir, restart_report):
    return read_csv(out_dir / "build_master")


def test_restart_reruns_only_failed_or_partially_failed_stages(restart_report):
    assert len(restart_report) == 9
    rerun_stages = [stage for stage, _, reused in restart_report if not reused]
    assert rerun_stages == ["chart_tables", "monthly_forecast"]


def test_reported_row_counts_match_outputs(restart_report, out_dir, master):
    row_counts = {stage: count for stage, count, _ in restart_report}
    assert row_counts.pop("injury_regression") == len(
        read_csv(out_dir / "injury_regression/predictions")
    )
    assert row_counts.pop("location_clusters") == len(
        read_csv(out_dir / "location_clusters/records")
    )
    assert row_counts.pop("event_type_classifier") == master.ev_type.count()
    assert 0 < row_counts.pop("narrative_term_report") < len(master)
    assert set(row_counts.values()) == {len(master)}


def test_master_table_is_independent_of_export_tool(spark, out_dir):
    expected = Tables(spark, Path(os.environ["TEST_DATA_DIR"], "sf0.001"), None).sql(
        MASTER_TABLE
    )
    assert_same_rows(read_master(spark, out_dir / "build_master"), expected)


def test_descriptive_outputs(out_dir, master):
    stage_dir = out_dir / "descriptive_report"
    assert set(read_csv(stage_dir / "profile").column_name) == set(
        aviation.NUMERIC_COLUMNS
    )
    for name in ("injury_by_country", "injury_by_aircraft"):
        assert read_csv(stage_dir / name).inj_sum.sum() == master.inj_total.sum()
    assert (
        read_csv(stage_dir / "injury_by_type").inj_count.sum() == master.ev_type.count()
    )
    assert read_csv(stage_dir / "injury_box_stats").n.sum() == master.ev_type.count()
    bins = read_csv(stage_dir / "injury_histogram")
    assert len(bins) == 30 and bins.n.sum() == len(master)


def test_chart_outputs(spark, out_dir, master):
    assert spark.read.parquet(str(out_dir / "chart_tables/chart=map")).count() == len(
        master
    )
    assert list(read_csv(out_dir / "chart_tables/status").status) == ["ok"] * 7
    box_plot = spark.read.parquet(str(out_dir / "chart_tables/chart=box")).toPandas()
    outliers = box_plot[box_plot.is_outlier]
    assert (
        outliers.records.sum()
        == box_plot.outliers_low.sum() + box_plot.outliers_high.sum()
        > 0
    )


def test_regression_outputs(out_dir):
    stage_dir = out_dir / "injury_regression"
    predictions = read_csv(stage_dir / "predictions")
    assert set(aviation.MASTER_SCHEMA) < set(predictions.columns)
    assert predictions.pred_inj_total.sum() == pytest.approx(
        predictions.inj_total.sum()
    )
    assert list(read_csv(stage_dir / "coefficients").n) == [len(predictions)] * 7
    assert read_csv(stage_dir / "prediction_pairs").shape == (len(predictions), 5)


def test_classifier_outputs(out_dir, master):
    stage_dir = out_dir / "event_type_classifier"
    labelled_count = master.ev_type.count()
    matrix = read_csv(stage_dir / "confusion_matrix")
    accuracy = read_csv(stage_dir / "accuracy")
    assert matrix.records.sum() == accuracy.records[0] == -(-labelled_count // 4)
    assert read_csv(stage_dir / "class_report").accuracy[0] == accuracy.accuracy[0]
    assert list(read_csv(stage_dir / "class_legend").code) == [0, 1]
    assert len(read_csv(stage_dir / "examples").dropna()) == 20
    assert len(read_csv(stage_dir / "jittered_categories")) == labelled_count


def test_cluster_outputs(out_dir, master):
    stage_dir = out_dir / "location_clusters"
    records = read_csv(stage_dir / "records")
    centroids = read_csv(stage_dir / "centroids")
    assert set(aviation.MASTER_SCHEMA) < set(records.columns)
    assert list(centroids.records) == [(records.cluster == i).sum() for i in range(4)]
    assert list(read_csv(stage_dir / "completeness").kept) == [len(master)]


def test_forecast_overwrites_partial_outputs(out_dir, master):
    stage_dir = out_dir / "monthly_forecast"
    assert read_csv(stage_dir / "forecast").shape == (20, 3)
    assert list(read_csv(stage_dir / "coefficients").term) == ["const", "t"]
    assert read_csv(stage_dir / "series").event_count.sum() == len(master)


def test_narrative_outputs(out_dir):
    stage_dir = out_dir / "narrative_term_report"
    words = read_csv(stage_dir / "top_words")
    assert list(words.term_rank) == list(range(1, 201)) and "the" not in set(words.term)
    assert read_csv(stage_dir / "top_bigrams").term.str.contains(" ").all()
    assert read_csv(stage_dir / "bigram_cloud").term.str.contains("_").all()
    assert read_csv(stage_dir / "word_cloud").weight.max() == 1
