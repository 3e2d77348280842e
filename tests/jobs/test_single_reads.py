"""Tests that analyses reuse computed aggregates instead of rescanning the input."""

import math

import pytest

from skyreckon import aviation
from skyreckon.operators import profile
from skyreckon.plans import charts, classifier, clusters, injury_model, study
from skyreckon.plans.outputs import JobResult
from tests.support import assert_same_rows, with_read_counter, collect_rows

ROWS = [
    (1, "ACC", 0.0),
    (2, "ACC", 30.0),
    (2, "ACC", 30.0),
    (3, "ACC", None),
    (4, "INC", math.nan),
    (5, None, 7.0),
]
SCHEMA = "record_no bigint, ev_type string, inj_total double"
BIN_COUNTS = {0: 1.0, 7: 1.0, 29: 2.0}
EXPECTED = {
    "histogram": [(float(i), i + 1.0, BIN_COUNTS.get(i, 0.0)) for i in range(30)],
    "box": [("ACC", 15.0, 30.0, 30.0, False, 3, 0.0, 30.0, 0, 0)],
    "types": [
        (1, "ACC", 4.0, 400 / 6),
        (2, "<NA>", 1.0, 100 / 6),
        (3, "INC", 1.0, 100 / 6),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_count_based_chart_scans_input_once(table, name):
    records, rows_read = with_read_counter(table(SCHEMA, *ROWS))
    assert_same_rows(charts.CHARTS[name].table(records), EXPECTED[name])
    assert rows_read.value == len(ROWS)
    assert not collect_rows(charts.CHARTS[name].table(table(SCHEMA)))


def test_top_types_are_ranked_by_record_count_not_distinct_values(table):
    frequent_rows = [
        (0, f"T{i}", 1.0) for i in range(charts.TOP_TYPES) for _ in range(4)
    ]
    records = table(SCHEMA, *frequent_rows, *[(0, "RARE", float(i)) for i in range(3)])
    boxes, shares = (
        collect_rows(charts.CHARTS[name].table(records)) for name in ("box", "types")
    )
    assert {row[0] for row in boxes} == {label for _, label, _ in frequent_rows}
    assert max(shares)[1:3] == ("Otros", 3.0)


def test_labels_and_total_are_computed_in_single_scan(table):
    records, rows_read = with_read_counter(table(SCHEMA, *ROWS))
    labels = profile.distinct_labels(records, "ev_type", "record_no")
    assert collect_rows(labels) == [("ACC", 1, 4, 6), ("INC", 4, 1, 6), (None, 5, 1, 6)]
    assert rows_read.value == len(ROWS)
    assert not collect_rows(profile.distinct_labels(table(SCHEMA), "ev_type"))


def test_predictions_are_sampled_once_regardless_of_dictionary_size(cramped, table):
    columns = ", ".join(f"{name} string" for name in aviation.CATEGORICAL_COLUMNS)
    rows = [(i, *[f"label {i}"] * len(aviation.CATEGORICAL_COLUMNS)) for i in range(3)]
    encoded = classifier.encode(
        table(f"record_no bigint, {columns}", *rows, session=cramped)
    )
    predictions, rows_read = with_read_counter(
        encoded.rows.selectExpr("*", "ev_type actual", "'' predicted")
    )
    assert_same_rows(
        classifier.sample_predictions(encoded, predictions),
        [(*row, "") for row in rows],
    )
    assert rows_read.value == len(rows)


@pytest.mark.parametrize(
    "values", [(), (None,), (1.0, 2.0, 2.0, None, math.nan, -math.inf)]
)
def test_clustering_reports_written_row_count(spark, table, tmp_path, values):
    schema = "record_no bigint, latitude double, longitude double"
    records = table(schema, *[(1, value, value) for value in values])
    result = clusters.run(spark, records, str(tmp_path), allow_empty=True)
    assert result.rows_used == result.used.count() == (3 if len(values) > 1 else 0)


@pytest.mark.parametrize("values", [(), (1.0, 2.0, 2.0, None, math.nan, 1e9)])
def test_regression_reports_fitted_row_count(spark, table, tmp_path, values):
    columns = [*aviation.REGRESSION_FEATURES, "inj_total"]
    schema = ", ".join(f"{name} double" for name in columns)
    records = table(schema, *[(value,) * len(columns) for value in values])
    result = injury_model.run(spark, records, str(tmp_path))
    assert result.rows_used == result.used.count()


def test_study_counts_rows_only_when_count_is_unknown(table):
    records, rows_read = with_read_counter(table(SCHEMA, *ROWS))
    filtered_df = records.dropna(subset=["ev_type"])
    assert study._count_rows_used(JobResult(records, records), records, 6) == 6
    assert (
        study._count_rows_used(
            JobResult(filtered_df, filtered_df, rows_used=5), records, 6
        )
        == 5
    )
    assert rows_read.value == 0
    assert study._count_rows_used(JobResult(filtered_df, filtered_df), records, 6) == 5
