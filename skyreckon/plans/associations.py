"""Correlate numeric measures and test categories against event type (accident or incident)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyreckon import aviation
from skyreckon.operators import association
from skyreckon.operators.filters import drop_nulls
from skyreckon.plans.outputs import JobResult, write_outputs
from skyreckon.runtime import materialize
from skyreckon.sources.tables import Source, load_records


def correlate(spark: SparkSession, source: Source, out_dir: str) -> JobResult:
    """Write the linear and rank ``correlations`` for each pair of measures."""
    records = load_records(spark, source)
    outputs = {
        "correlations": association.correlations(records, aviation.NUMERIC_COLUMNS)
    }
    return JobResult(write_outputs(spark, out_dir, outputs)("correlations"), records)


def cross_tabulate(spark: SparkSession, source: Source, out_dir: str) -> JobResult:
    """Write contingency ``cells`` and independence ``tests`` of each category by event type."""
    records = load_records(spark, source, single_pass=True)
    variables = aviation.CATEGORICAL_FEATURES
    cells = materialize(association.contingency_cells(records, variables, "ev_type"))
    outputs = {
        "cells": cells,
        "tests": association.independence_tests(cells, variables),
    }
    tests = write_outputs(spark, out_dir, outputs)("tests")
    return JobResult(tests, drop_nulls(records, aviation.CATEGORICAL_COLUMNS))
