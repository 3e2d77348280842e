"""Tests for incremental model updates and out-of-sample evaluation."""

import numpy as np
import pandas as pd
import pytest

from skyreckon.aviation import REGRESSION_CAPS
from skyreckon.operators.regression import ols_evaluate, ols_fit, ols_update
from skyreckon.streaming.models import InjuryRegression
from tests.brute_force import (
    build_design_matrix,
    fit_least_squares,
    target,
    filter_within_caps,
)
from tests.support import assert_same_rows, load_generated_table

POINTS_SCHEMA = "x double, z double, y double"


def test_incremental_updates_match_full_fit_regardless_of_batching(table):
    rng = np.random.default_rng(0)
    x = rng.normal(1e6, 1, 60)
    z = np.r_[np.ones(20), rng.normal(0, 50, 40)]
    y = 3 * (x - 1e6) - z + rng.normal(0, 1, 60)
    rows = list(zip(x, z, y))
    model = ols_fit(table(POINTS_SCHEMA), ["x", "z"], "y")
    for batch in ([], rows[:1], rows[1:20], [], rows[20:]):
        model = ols_update(table(POINTS_SCHEMA, *batch), model)

    slopes, (sse,), *_ = np.linalg.lstsq(
        np.c_[x - x.mean(), z - z.mean()], y - y.mean()
    )
    intercept = y.mean() - slopes @ [x.mean(), z.mean()]
    assert (model.fit.n, model.fit.sse) == pytest.approx((60, sse))
    assert model.fit.coefficients == pytest.approx((intercept, *slopes))


def test_holdout_metrics_match_known_values(table):
    model = ols_fit(table("x double, y double", (0.0, 0.0), (1.0, 2.0)), ["x"], "y")
    rows = [("a", 1.0, 1.0), ("a", 2.0, 7.0), (None, None, 2.0), ("flat", 1.0, None)]
    holdout_df = table("error string, x double, y double", *rows, rows[-1])
    expected = [("a", 2, -1.0, 5**0.5, 2.0, 4 / 9), (None, 1, -2.0, 2.0, 2.0, None)]
    expected += [("flat", 2, 2.0, 2.0, 2.0, None)]
    assert_same_rows(ols_evaluate(holdout_df, model, ["error"]), expected)
    assert_same_rows(
        ols_evaluate(holdout_df.limit(0), model), [(0, None, None, None, None)]
    )
    unfitted_model = ols_fit(holdout_df.limit(0), ["x"], "y")
    assert_same_rows(
        ols_evaluate(holdout_df, unfitted_model), [(5, None, None, None, None)]
    )


def test_batch_is_scored_before_training_and_replay_is_idempotent(spark, tmp_path):
    records = filter_within_caps(
        load_generated_table("accident_records"), REGRESSION_CAPS
    )
    batches = [records.iloc[:300], records.iloc[:0], records.iloc[300:]]
    for batch_id in (0, 1, 2, 2):
        batches[batch_id].to_parquet(path := tmp_path / f"{batch_id}.parquet")
        job = InjuryRegression(spark, str(tmp_path / "out"))
        job.store(job.transform(spark.read.parquet(str(path))), batch_id)

    fit = job.model().fit
    assert fit.n == len(records)
    assert fit.coefficients == pytest.approx(
        tuple(fit_least_squares(pd.concat(batches)))
    )
    errors = build_design_matrix(batches[2]) @ fit_least_squares(batches[0]) - target(
        batches[2]
    )
    expected = [(2, len(errors), errors.mean(), np.abs(errors).mean())]
    assert_same_rows(
        job.errors.read()["batch_no", "n", "bias", "mae"], expected, rel=1e-7
    )
