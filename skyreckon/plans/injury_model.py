"""Regress the number of persons involved on weather and aircraft features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skyreckon import aviation
from skyreckon.functions.columns import require_columns
from skyreckon.operators import regression, residuals
from skyreckon.operators.filters import filter_caps
from skyreckon.operators.regression import LinearModel
from skyreckon.plans.outputs import JobResult, write_outputs
from skyreckon.sources import files
from skyreckon.sources.tables import Source, load_records

TARGET = "inj_total"
PLOT_COLUMNS = (TARGET, "vis_sm", "wind_vel_kts", "total_seats")
_DISPLAY_COLUMNS = ("record_no", "ev_id", *aviation.REGRESSION_FEATURES, TARGET)


def run(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    caps: Mapping[str, float] = aviation.REGRESSION_CAPS,
) -> JobResult:
    """Fit an OLS model to records within ``caps`` and write coefficients, predictions and plot data.

    The result's ``table`` holds the coefficients, and ``used`` holds the records with predictions.
    """
    train_df, model = fit(load_records(spark, source), caps)
    coefficients = regression.ols_coefficients(spark, model)
    predictions = regression.ols_predict(train_df, model)
    outputs = {
        "predictions": predictions,
        "prediction_pairs": predictions.select(*PLOT_COLUMNS, f"pred_{TARGET}"),
        "coefficients": coefficients.coalesce(1),
    }
    write_outputs(spark, out_dir, outputs)
    return JobResult(
        coefficients, predictions, rows_used=model.fit.n if model.fit else 0
    )


def diagnose(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    caps: Mapping[str, float] = aviation.REGRESSION_CAPS,
    cluster: str | None = None,
) -> JobResult:
    """Fit the same model as :func:`run` and write regression diagnostics.

    The outputs are fit ``metrics``, a ``features`` report, ``classical`` and ``robust`` inference,
    assumption ``tests`` (also the result's table), and per-record ``intervals`` and ``influence``.
    Pass a column name as ``cluster`` for cluster-robust standard errors.
    """
    train_df, model = fit(load_records(spark, source), caps)
    display_df = train_df.select(
        *[name for name in _DISPLAY_COLUMNS if name in train_df.columns]
    )
    outputs = {
        "metrics": regression.ols_metrics(spark, model),
        "features": regression.ols_feature_report(spark, model).coalesce(1),
        "classical": regression.ols_inference(spark, model).coalesce(1),
        "robust": lambda: residuals.ols_robust_inference(
            train_df, model, cluster
        ).coalesce(1),
        "tests": lambda: residuals.ols_tests(train_df, model).coalesce(1),
        "intervals": residuals.ols_intervals(display_df, model),
        "influence": residuals.ols_influence(display_df, model),
    }
    return JobResult(write_outputs(spark, out_dir, outputs)("tests"), train_df)


def fit(records: DataFrame, caps: Mapping[str, float]) -> tuple[DataFrame, LinearModel]:
    """Return the records within ``caps`` and the OLS model fitted to them."""
    require_columns(records, [TARGET], "The regression has no target: its input")
    train_df = filter_caps(records, caps)
    return train_df, regression.ols_fit(train_df, aviation.REGRESSION_FEATURES, TARGET)


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    files.write_json(spark, path, model.to_dict())


def load_model(spark: SparkSession, path: str) -> LinearModel:
    return LinearModel.from_dict(files.read_json(spark, path))
