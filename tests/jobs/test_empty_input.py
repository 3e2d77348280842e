"""Tables without usable rows give empty results, not errors."""

from functools import partial

import pytest

from skyreckon.queries import (
    assembly,
    charting,
    classification,
    clustering,
    forecasting,
    modelling,
    profiling,
    streams,
    wording,
)
from skyreckon.runtime import run_concurrently
from tests.awkward import write_tables
from tests.support import collect_rows

QUERIES = (
    classification.event_type_classifier,
    assembly.master_table,
    profiling.descriptive_report,
    charting.measure_histograms,
    modelling.injury_regression,
    modelling.regression_year_holdout,
    modelling.regression_by_make,
    modelling.regression_assumption_tests,
    classification.nearest_events,
    clustering.location_clusters,
    clustering.cluster_count_sweep,
    forecasting.monthly_forecast,
    forecasting.seasonal_forecast,
    wording.narrative_term_report,
    wording.fatal_cause_report,
    streams.running_location_clusters,
    streams.running_regression,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Events and records that have nothing but their keys, and no other rows at all."""
    folder = tmp_path_factory.mktemp("bare")
    write_tables(
        folder, {"raw_events": [{"ev_id": "a"}], "accident_records": [{"record_no": 1}]}
    )
    return str(folder)


def test_no_usable_rows_give_no_result_rows(spark, data_dir):
    def run(query):
        return query.__name__, collect_rows(query(spark, data_dir))

    results = dict(run_concurrently(spark, [partial(run, query) for query in QUERIES]))
    assert results == {query.__name__: [] for query in QUERIES}


def test_reports_with_a_fixed_set_of_rows_keep_them_on_an_empty_table(spark, tmp_path):
    write_tables(tmp_path, {})
    distinct = profiling.approx_distinct_by_year(spark, str(tmp_path)).drop(
        "column_name"
    )
    assert collect_rows(distinct) == [("all", 0, 0)] * 4
    correlations = profiling.measure_correlations(spark, str(tmp_path))
    assert (
        collect_rows(correlations["n", "pearson", "spearman"]) == [(0, None, None)] * 45
    )
    tests = profiling.category_associations(spark, str(tmp_path)).drop("variable")
    assert collect_rows(tests) == [(0, 0, 0, None, None, None, None)] * 4
