"""Tests for OLS intervals, influence, robust errors and diagnostics against brute-force refits."""

import numpy as np
import pandas as pd
import pytest

from skyreckon.functions import tails
from skyreckon.operators import regression, residuals
from tests.brute_force import (
    run_regression_diagnostics,
    compute_clustered_standard_errors,
    compute_residuals,
)
from tests.support import assert_same_rows

FEATURES, ROWS = ["a", "b", "c"], 60


@pytest.fixture(scope="module")
def data() -> pd.DataFrame:
    """Generate correlated features and a nonlinear target whose noise variance grows with `a`."""
    rng = np.random.default_rng(0)
    a, b, c, noise = rng.normal(size=(4, ROWS))
    target = 3 + a - 2 * b + a * a / 2 + noise * np.exp(a / 2)
    team = [None if i % 10 == 0 else f"t{i % 7}" for i in range(ROWS)]
    return pd.DataFrame(
        dict(id=range(ROWS), a=a, b=a + b, c=c + 2000, y=target, team=team)
    )


@pytest.fixture(scope="module")
def fitted(spark, data):
    df = spark.createDataFrame(data)
    return df, regression.ols_fit(df, FEATURES, "y")


@pytest.fixture(scope="module")
def x(data) -> np.ndarray:
    return np.column_stack([np.ones(ROWS), data[FEATURES]])


@pytest.fixture(scope="module")
def refits(x, data) -> np.ndarray:
    """Return the leave-one-out coefficients for each row."""
    train_masks = ~np.eye(ROWS, dtype=bool)
    return np.array([np.linalg.lstsq(x[mask], data.y[mask])[0] for mask in train_masks])


def test_influence_matches_leave_one_out_refits(fitted, data, x, refits):
    actual = residuals.ols_influence(*fitted).toPandas().sort_values("id")
    resid = compute_residuals(x, data.y)
    sq_shifts = np.square(refits @ x.T - (data.y - resid).to_numpy()).sum(axis=1)
    assert list(actual.residual) == pytest.approx(list(resid))
    assert list(actual.leverage) == pytest.approx(list(np.diag(x @ np.linalg.pinv(x))))
    assert list(actual.cooks_distance) == pytest.approx(
        sq_shifts * (ROWS - 4) / (4 * resid @ resid)
    )
    for row, studentized in enumerate(actual.studentized):
        x_with_indicator = np.column_stack([x, np.arange(ROWS) == row])
        loo_sse = np.square(compute_residuals(x_with_indicator, data.y)).sum()
        assert studentized**2 == pytest.approx(
            (resid @ resid - loo_sse) / (loo_sse / (ROWS - 5))
        )


def test_robust_standard_errors_match_jackknife(fitted, data, x, refits):
    coef_deltas = refits - np.linalg.lstsq(x, data.y)[0]
    actual = residuals.ols_robust_inference(*fitted).toPandas()
    assert list(actual.std_error) == pytest.approx(
        list(np.sqrt(np.square(coef_deltas).sum(axis=0)))
    )


def test_null_cluster_keys_form_singleton_clusters(fitted, data, x):
    actual = residuals.ols_robust_inference(*fitted, cluster="team").toPandas()
    std_errors, num_clusters = compute_clustered_standard_errors(x, data.y, data.team)
    assert num_clusters == 7 + 6
    assert list(actual.std_error) == pytest.approx(list(std_errors))
    assert list(actual.ci_upper - actual.estimate) == pytest.approx(
        list(2.178813 * std_errors)
    )
    assert residuals.ols_robust_inference(
        fitted[0].where("team = 't1'"), fitted[1], "team"
    ).isEmpty()


def test_duplicate_rows_do_not_shrink_clustered_standard_errors(fitted):
    df, model = fitted
    duplicated_df = df.union(df).union(df).union(df)
    duplicated_model = regression.ols_fit(duplicated_df, FEATURES, "y")
    expected = residuals.ols_robust_inference(df, model, "id")["term", "std_error"]
    actual = residuals.ols_robust_inference(duplicated_df, duplicated_model, "id")[
        "term", "std_error"
    ]
    assert_same_rows(actual, expected, rel=0.03)
    assert duplicated_model.standard_errors == pytest.approx(
        np.divide(model.standard_errors, 2), rel=0.03
    )


def test_diagnostics_match_auxiliary_regressions(fitted, data, x):
    assert_same_rows(
        residuals.ols_tests(*fitted),
        run_regression_diagnostics(x, data.y),
        rel=1e-7,
        margin=0,
    )


def test_feature_report_matches_drop_column_refits(spark, fitted, data, x):
    def unexplained_ratio(design: np.ndarray, target: pd.Series) -> float:
        return compute_residuals(design, target).var() / target.to_numpy().var()

    expected = []
    slopes = np.linalg.lstsq(x, data.y)[0]
    for i, name in enumerate(FEATURES, start=1):
        x_reduced = np.delete(x, i, axis=1)
        scale = data[name].std() / data.y.std()
        r2_drop = unexplained_ratio(x_reduced, data.y) - unexplained_ratio(x, data.y)
        univariate_r2 = 1 - unexplained_ratio(x[:, [0, i]], data.y)
        expected.append(
            (
                name,
                slopes[i] * scale,
                1 / unexplained_ratio(x_reduced, data[name]),
                univariate_r2,
                r2_drop,
            )
        )
    assert_same_rows(
        regression.ols_feature_report(spark, fitted[1]), expected, rel=1e-7
    )


def test_intervals_match_hand_computed_values_for_training_and_new_rows(table):
    model = regression.ols_fit(
        table("x int, y int", (0, 1), (1, 1), (2, 4), (3, 4)), ["x"], "y"
    )
    margin_scale = tails.student_critical(0.05, 2) * 0.9**0.5
    expected = []
    for x, predicted, leverage in [
        (None, 0.7, 0.7),
        (1.5, 2.5, 0.25),
        (11.5, 14.5, 20.25),
    ]:
        margins = margin_scale * leverage**0.5, margin_scale * (1 + leverage) ** 0.5
        bounds = [predicted + sign * margin for margin in margins for sign in (-1, 1)]
        expected.append((x, predicted, leverage, *bounds))
    assert_same_rows(
        residuals.ols_intervals(table("x double", None, 1.5, 11.5), model), expected
    )


def test_unit_leverage_row_has_null_leave_one_out_statistics(table):
    df = table("x int, y int", (0, 1), (0, 2), (0, 6), (1, 9))
    model = regression.ols_fit(df, ["x"], "y")
    unit_leverage_df = residuals.ols_influence(df, model).where("x = 1")
    assert_same_rows(unit_leverage_df, [(1, 9, 0.0, 1.0, None, None)])
    assert residuals.ols_robust_inference(df, model).where("std_error > 0").count() == 2
    assert "linearity" not in {
        row.test for row in residuals.ols_tests(df, model).collect()
    }


@pytest.mark.parametrize("points", [[], [(1, 2), (2, 5)], [(1, 2), (1, 5), (1, 6)]])
def test_degenerate_model_returns_null_or_empty_inference(table, points):
    df = table("x int, y int", *points)
    model = regression.ols_fit(df, ["x"], "y")
    assert residuals.ols_intervals(df, model).where("obs_lower IS NULL").count() == len(
        points
    )
    assert residuals.ols_influence(df, model).where("leverage IS NULL").count() == len(
        points
    )
    assert residuals.ols_robust_inference(df, model).isEmpty()
    assert residuals.ols_tests(df, model).isEmpty()


def test_perfect_fit_has_null_influence_and_no_diagnostics(table):
    df = table("x int, y int", *[(x, 2 * x + 1) for x in range(5)])
    model = regression.ols_fit(df, ["x"], "y")
    influence = residuals.ols_influence(df, model)["studentized", "cooks_distance"]
    assert_same_rows(influence, [(None, None)] * 5)
    assert residuals.ols_tests(df, model).isEmpty()
