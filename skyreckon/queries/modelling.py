"""Queries that regress the number of persons involved on weather and aircraft features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon.aviation import OUTLIER_CAPS, REGRESSION_CAPS, REGRESSION_FEATURES
from skyreckon.operators import regression, residuals
from skyreckon.operators.filters import filter_caps
from skyreckon.plans import injury_model
from skyreckon.plans.injury_model import PLOT_COLUMNS, TARGET
from skyreckon.runtime import new_scratch_path
from skyreckon.sources.tables import read_records

MIN_RECORDS_PER_MAKE = 30


def injury_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regression job with its default outlier caps and return coefficients and fit metrics."""
    out_dir = new_scratch_path(spark, "regression")
    return injury_model.run(spark, read_records(spark, data_dir), out_dir).table


def injury_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regression job and return a prediction for each record within ``OUTLIER_CAPS``."""
    out_dir = new_scratch_path(spark, "regression")
    predictions_df = injury_model.run(
        spark, read_records(spark, data_dir), out_dir, OUTLIER_CAPS
    ).used
    return predictions_df.select(
        "record_no", "ev_id", *REGRESSION_FEATURES, TARGET, f"pred_{TARGET}"
    )


def injury_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the model fitted on records within ``OUTLIER_CAPS``."""
    _, model = injury_model.fit(read_records(spark, data_dir), OUTLIER_CAPS)
    return regression.ols_coefficients(spark, model).select("term", "coefficient")


def injury_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goodness-of-fit metrics for the model fitted on records within ``OUTLIER_CAPS``."""
    _, model = injury_model.fit(read_records(spark, data_dir), OUTLIER_CAPS)
    return regression.ols_metrics(spark, model)


def regression_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard errors, p-values and 95% confidence intervals for the coefficients."""
    _, model = injury_model.fit(read_records(spark, data_dir), OUTLIER_CAPS)
    return regression.ols_inference(spark, model)


def fitted_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and fitted person counts for each record within ``REGRESSION_CAPS``."""
    training_df, model = injury_model.fit(
        read_records(spark, data_dir), REGRESSION_CAPS
    )
    return regression.ols_predict(training_df, model).select(
        "record_no", TARGET, f"pred_{TARGET}"
    )


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each record's prediction with its actual value, visibility, wind speed and seat count."""
    training_df, model = injury_model.fit(read_records(spark, data_dir), OUTLIER_CAPS)
    return regression.ols_diagnostics(
        training_df, model, PLOT_COLUMNS, keep=["record_no"]
    )


def regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean prediction and error at each actual value, visibility, wind speed and seat count."""
    return regression.errors_by_value(prediction_pairs(spark, data_dir))


def regression_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's contribution to the fit and its collinearity with the other features."""
    _, model = injury_model.fit(read_records(spark, data_dir), OUTLIER_CAPS)
    return regression.ols_feature_report(spark, model)


def regression_assumption_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the diagnostics job and return its significance, linearity, heteroskedasticity and normality tests."""
    out_dir = new_scratch_path(spark, "diagnosis")
    return injury_model.diagnose(
        spark, read_records(spark, data_dir), out_dir, OUTLIER_CAPS
    ).table


def regression_robust_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficient inference using heteroskedasticity-robust standard errors clustered by event."""
    training_df, model = injury_model.fit(read_records(spark, data_dir), OUTLIER_CAPS)
    return residuals.ols_robust_inference(training_df, model, cluster="ev_id")


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions with 95% confidence and prediction intervals for records within ``OUTLIER_CAPS``."""
    training_df, model = injury_model.fit(read_records(spark, data_dir), OUTLIER_CAPS)
    interval_columns = ("mean_lower", "mean_upper", "obs_lower", "obs_upper")
    return residuals.ols_intervals(training_df, model).select(
        "record_no", f"pred_{TARGET}", *interval_columns
    )


def record_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and studentized residuals, leverage and Cook's distance for records within ``OUTLIER_CAPS``."""
    training_df, model = injury_model.fit(read_records(spark, data_dir), OUTLIER_CAPS)
    metric_columns = ("residual", "leverage", "studentized", "cooks_distance")
    return residuals.ols_influence(training_df, model).select(
        "record_no", *metric_columns
    )


def regression_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate regression for each aircraft make with at least 30 records within ``OUTLIER_CAPS``."""
    filtered_df = filter_caps(read_records(spark, data_dir), OUTLIER_CAPS)
    return regression.ols_by_group(
        filtered_df, REGRESSION_FEATURES, TARGET, "acft_make", MIN_RECORDS_PER_MAKE
    )


def regression_year_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the regression with leave-one-year-out cross-validation."""
    filtered_df = filter_caps(read_records(spark, data_dir), OUTLIER_CAPS).withColumn(
        "ev_year", F.year("ev_date")
    )
    return regression.ols_holdout(filtered_df, REGRESSION_FEATURES, TARGET, "ev_year")
