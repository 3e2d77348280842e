import numpy as np
import pandas as pd
import pytest

from skyreckon.aviation import (
    AIRCRAFT_FEATURES,
    OUTLIER_CAPS,
    REGRESSION_CAPS,
    REGRESSION_FEATURES,
)
from skyreckon.operators.regression import ols_holdout
from skyreckon.queries import modelling, streams
from tests import brute_force
from tests.brute_force import (
    build_design_matrix,
    compute_coefficient_stats,
    fit_least_squares,
    target,
    filter_within_caps,
)
from tests.support import assert_same_rows, checks, load_generated_table

TERMS = ("const", *REGRESSION_FEATURES)


def predicted(records: pd.DataFrame, caps: dict) -> pd.DataFrame:
    df = filter_within_caps(records, caps)
    return df.assign(pred_inj_total=build_design_matrix(df) @ fit_least_squares(df))


def compute_rmse_and_r2(
    actual: np.ndarray, fitted: np.ndarray
) -> tuple[float, float | None]:
    """Return the root mean squared error and R-squared (None if the target is constant)."""
    mse = float(np.mean((actual - fitted) ** 2))
    return mse**0.5, 1 - mse / actual.var() if actual.var() else None


def compute_fit_metrics(df: pd.DataFrame) -> tuple:
    rmse, r2 = compute_rmse_and_r2(target(df), df.pred_inj_total)
    return len(df), r2, 1 - (1 - r2) * (len(df) - 1) / (len(df) - 7), rmse


@checks(modelling.injury_regression, modelling.fitted_injuries)
def test_fit_with_regression_caps(tables):
    df = predicted(tables.records, REGRESSION_CAPS)
    expected = [
        (term, coef, *compute_fit_metrics(df)[:3])
        for term, coef in zip(TERMS, fit_least_squares(df))
    ]
    assert_same_rows(tables.arrow(modelling.injury_regression), expected)
    fitted = tables.result(modelling.fitted_injuries)
    assert_same_rows(fitted, df[fitted.columns])


@checks(
    modelling.injury_predictions,
    modelling.injury_coefficients,
    modelling.injury_fit_quality,
)
def test_fit_with_outlier_caps(tables):
    df = predicted(tables.records, OUTLIER_CAPS)
    predictions = tables.result(modelling.injury_predictions)
    assert_same_rows(predictions, df[predictions.columns])
    assert_same_rows(
        tables.arrow(modelling.injury_coefficients), zip(TERMS, fit_least_squares(df))
    )
    expected_metrics = [("inj_total", *compute_fit_metrics(df))]
    assert_same_rows(tables.arrow(modelling.injury_fit_quality), expected_metrics)


@checks(modelling.regression_inference)
def test_regression_inference(tables):
    df = filter_within_caps(tables.records, OUTLIER_CAPS)
    expected = [
        (term, *row)
        for term, row in zip(
            TERMS, compute_coefficient_stats(build_design_matrix(df), target(df))
        )
    ]
    assert_same_rows(
        tables.arrow(modelling.regression_inference), expected, rel=1e-7, margin=0
    )


@checks(modelling.regression_assumption_tests, modelling.regression_robust_inference)
def test_regression_assumptions_and_standard_errors_clustered_by_event(tables):
    df = filter_within_caps(tables.records, OUTLIER_CAPS)
    diagnostics = brute_force.run_regression_diagnostics(
        build_design_matrix(df), target(df)
    )
    assert_same_rows(
        tables.arrow(modelling.regression_assumption_tests), diagnostics, 1e-6, margin=0
    )
    std_errors, n_clusters = brute_force.compute_clustered_standard_errors(
        build_design_matrix(df), target(df), df.ev_id
    )
    actual = tables.result(modelling.regression_robust_inference)
    assert list(actual.term) == list(TERMS) and list(actual.std_error) == pytest.approx(
        list(std_errors)
    )
    dof = min(n_clusters - 1, len(df) - len(TERMS))
    p_values = [
        brute_force.t_p_value(t, dof) for t in fit_least_squares(df) / std_errors
    ]
    assert list(actual.p_value) == pytest.approx(p_values)


@checks(modelling.prediction_intervals)
def test_prediction_intervals(tables):
    df = predicted(tables.records, OUTLIER_CAPS)
    leverage = np.square(np.linalg.qr(build_design_matrix(df))[0]).sum(axis=1)
    dof = len(df) - len(TERMS)
    variance = np.square(target(df) - df.pred_inj_total).sum() / dof
    margins = brute_force.t_critical_value(dof) * np.sqrt(
        variance * (leverage + [[0], [1]])
    )
    bounds = [
        df.pred_inj_total + sign * margin for margin in margins for sign in (-1, 1)
    ]
    expected = zip(df.record_no, df.pred_inj_total, *bounds)
    assert_same_rows(
        tables.arrow(modelling.prediction_intervals), expected, margin=1e-7
    )


@checks(modelling.prediction_pairs, modelling.regression_diagnostics)
def test_regression_diagnostics(tables):
    df = predicted(tables.records, OUTLIER_CAPS).fillna({"inj_total": 0})
    pairs = df.assign(actual=df.inj_total, prediction=df.pred_inj_total).melt(
        ["record_no", "actual", "prediction"],
        ["inj_total", "vis_sm", "wind_vel_kts", "total_seats"],
    )
    actual = tables.result(modelling.prediction_pairs)
    assert_same_rows(actual, pairs[actual.columns])
    expected = [
        (
            *key,
            len(g),
            g.actual.mean(),
            g.prediction.mean(),
            compute_rmse_and_r2(g.actual, g.prediction)[0],
        )
        for key, g in pairs.groupby(["variable", "value"])
    ]
    assert_same_rows(tables.arrow(modelling.regression_diagnostics), expected)


@checks(modelling.regression_by_make)
def test_regression_by_make_minimises_error_with_collinear_features(tables):
    fits = tables.result(modelling.regression_by_make).set_index("acft_make")
    by_make = filter_within_caps(tables.records, OUTLIER_CAPS).groupby("acft_make")
    eligible_makes = {make: df for make, df in by_make if len(df) >= 30}
    assert sorted(fits.index) == sorted(eligible_makes)
    for make, df in eligible_makes.items():
        fit = fits.loc[make]
        expected_metrics = compute_rmse_and_r2(
            target(df), build_design_matrix(df) @ fit_least_squares(df)
        )
        assert (fit.n, fit.rmse, fit.r2) == pytest.approx(
            (len(df), *expected_metrics), abs=1e-8
        )
        actual_metrics = compute_rmse_and_r2(
            target(df), build_design_matrix(df) @ fit["intercept":].to_numpy()
        )
        assert actual_metrics == pytest.approx(expected_metrics, abs=1e-8)


@checks(modelling.regression_year_holdout)
def test_leave_one_year_out_cross_validation(tables):
    df = filter_within_caps(tables.records, OUTLIER_CAPS).dropna(subset=["ev_date"])
    expected = []
    for year, held_out in df.groupby(df.ev_date.dt.year):
        train = df.drop(held_out.index)
        fitted = build_design_matrix(held_out) @ fit_least_squares(train)
        rmse, r2 = compute_rmse_and_r2(target(held_out), fitted)
        mae = np.abs(target(held_out) - fitted).mean()
        expected.append((int(year), len(train), len(held_out), rmse, mae, r2))
    assert_same_rows(tables.arrow(modelling.regression_year_holdout), expected)


@checks(streams.message_scores)
def test_streamed_messages_are_scored_with_batch_model(tables):
    aircraft = tables.table("raw_aircraft").sort_values("row_no").groupby("ev_id")
    features = (
        aircraft[list(AIRCRAFT_FEATURES)].first().apply(pd.to_numeric, errors="coerce")
    )
    messages = (
        tables.table("event_updates")
        .drop_duplicates("update_id")
        .join(features, on="ev_id")
    )
    scores = build_design_matrix(messages) @ fit_least_squares(
        filter_within_caps(tables.records, OUTLIER_CAPS)
    )
    expected = messages[["update_id", "ev_id"]].assign(score=scores)
    assert_same_rows(tables.arrow(streams.message_scores), expected)


def evaluate_standardised_fit(
    train: pd.DataFrame, test: pd.DataFrame
) -> tuple[float, float | None]:
    """Fit OLS on the training set and return the RMSE and R-squared on the test set.

    Standardising first keeps NumPy accurate when one feature has extreme values.
    """
    x = build_design_matrix(train)[:, 1:]
    y = target(train)
    mean = x.mean(axis=0)
    std = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    slopes = np.linalg.lstsq((x - mean) / std, y - y.mean())[0]
    return compute_rmse_and_r2(
        target(test),
        (build_design_matrix(test)[:, 1:] - mean) / std @ slopes + y.mean(),
    )


@pytest.mark.parametrize("extremes_first", [True, False])
def test_fit_with_extreme_values_is_independent_of_row_order(
    spark, tmp_path, extremes_first
):
    inliers = filter_within_caps(
        load_generated_table("accident_records"), OUTLIER_CAPS
    ).dropna(subset=["ev_date"])
    # Deliberately inject extreme build years, using a separate make and event year.
    outliers = inliers.head(60).assign(acft_make="X", acft_year=9999999999.0)
    outliers["ev_date"] = pd.Timestamp("1999-01-01").as_unit("us")
    df = pd.concat(
        [outliers, inliers] if extremes_first else [inliers, outliers],
        ignore_index=True,
    )
    df.to_parquet(tmp_path / "accident_records.parquet")

    eligible_makes = [
        (make, group) for make, group in df.groupby("acft_make") if len(group) >= 30
    ]
    fits = modelling.regression_by_make(spark, str(tmp_path))["acft_make", "rmse", "r2"]
    assert_same_rows(
        fits,
        [
            (make, *evaluate_standardised_fit(group, group))
            for make, group in eligible_makes
        ],
    )
    by_year = df.groupby(df.ev_date.dt.year)
    expected = [
        (int(year), *evaluate_standardised_fit(df.drop(group.index), group))
        for year, group in by_year
    ]
    folds = modelling.regression_year_holdout(spark, str(tmp_path))[
        "ev_year", "rmse", "r2"
    ]
    assert_same_rows(folds, expected, rel=1e-7)


def test_ols_holdout_solves_large_fold_counts_in_batches(spark):
    df = spark.range(10_050).selectExpr(
        "id", "sin(id) AS x", "sin(id) + cos(id * id) AS y"
    )
    fold_metrics = ols_holdout(df, ["x"], "y", "id").toPandas().sort_values("id")
    pdf = df.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.x])
    leverage = (x @ np.linalg.inv(x.T @ x) * x).sum(axis=1)
    holdout_residuals = (pdf.y - x @ np.linalg.lstsq(x, pdf.y)[0]) / (1 - leverage)
    assert list(fold_metrics.mae) == pytest.approx(
        list(holdout_residuals.abs()), abs=1e-9
    )
    assert set(fold_metrics.n_train) == {10_049}
