"""Ordinary least squares with an intercept, fitted globally or per group.

A fit needs only the means and covariances of its variables, which Spark aggregates for groups of
any size (see :mod:`skyreckon.operators.moments`). Only the small system of equations is solved with
NumPy. Null, NaN and unparseable values are treated as 0 in both features and target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon.functions import tails
from skyreckon.functions.columns import quoted, require_columns
from skyreckon.functions.least_squares import EMPTY_MOMENTS, OLSFit, Moments, solve
from skyreckon.functions.numbers import as_double
from skyreckon.operators.joins import lookup
from skyreckon.operators.moments import centred_moments
from skyreckon.runtime import materialize_with_size, create_local_dataframe

INTERCEPT = "const"
_FOLDS_PER_BLOCK = 1000


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. With no training rows, ``fit`` is None and its reports are empty."""

    features: tuple[str, ...]
    target: str
    fit: OLSFit | None

    @property
    def terms(self) -> tuple[str, ...]:
        return (INTERCEPT, *self.features)

    @property
    def error_variance(self) -> float | None:
        """The residual variance, or None unless the fit has full rank and positive degrees of freedom."""
        fit = self.fit
        return (
            fit.sse / fit.freedom
            if fit and fit.unit_variances and fit.freedom > 0
            else None
        )

    @property
    def standard_errors(self) -> list[float]:
        if self.error_variance is None:
            return []
        return [
            math.sqrt(unit_var * self.error_variance)
            for unit_var in self.fit.unit_variances
        ]

    def prediction(self, df: DataFrame) -> Column:
        """Return a column expression that predicts the target for each row of ``df``."""
        if self.fit is None:
            return F.lit(None).cast("double")
        intercept, *slopes = self.fit.coefficients
        terms = [
            model_input(df, name) * slope for name, slope in zip(self.features, slopes)
        ]
        return sum(terms, F.lit(intercept))

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> LinearModel:
        fit_fields = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in (data["fit"] or {}).items()
        }
        return cls(
            tuple(data["features"]),
            data["target"],
            OLSFit(**fit_fields) if fit_fields else None,
        )


def model_input(df: DataFrame, name: str) -> Column:
    """Cast a feature or target to double, replacing null, NaN and unparseable values with 0."""
    return F.zeroifnull(as_double(df, name))


def _moments(
    df: DataFrame, variables: Sequence[str], by: Sequence[str] = (), min_rows: int = 1
) -> DataFrame:
    """Compute ``n``, ``means`` and ``covariances`` per group, as input for :meth:`Moments.of`."""
    require_columns(df, [*variables, *by])
    return centred_moments(
        df, [model_input(df, name) for name in variables], by, min_rows
    )


def _moments_per_group(moments_pdf: pd.DataFrame) -> list[Moments]:
    return list(
        map(
            Moments.of,
            moments_pdf["n"],
            moments_pdf["means"],
            moments_pdf["covariances"],
        )
    )


def ols_fit(df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """Regress ``target`` on ``features``. Collinear features yield one of the optimal solutions."""
    moments_row = _moments(df, [*features, target]).first()
    return LinearModel(
        tuple(features),
        target,
        solve(Moments.of(*moments_row)) if moments_row else None,
    )


def ols_update(df: DataFrame, model: LinearModel) -> LinearModel:
    """Return the model incrementally updated with ``df``. Only the new rows are read."""
    moments_row = _moments(df, [*model.features, model.target]).first()
    if not moments_row:
        return model
    previous_moments = model.fit.moments if model.fit else EMPTY_MOMENTS
    return replace(model, fit=solve(previous_moments.merge(Moments.of(*moments_row))))


def ols_coefficients(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return one row per term with its coefficient and the fit's ``n``, ``r2`` and ``r2_adj``."""
    fit = model.fit
    terms = zip(model.terms, fit.coefficients) if fit else ()
    rows = [
        (term, coefficient, fit.n, fit.r2, fit.r2_adj) for term, coefficient in terms
    ]
    schema = "term string, coefficient double, n bigint, r2 double, r2_adj double"
    return create_local_dataframe(spark, rows, schema)


def ols_metrics(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return one row of goodness-of-fit metrics, measured on the training data."""
    fit = model.fit
    rows = [(model.target, fit.n, fit.r2, fit.r2_adj, fit.rmse)] if fit else []
    schema = "target string, n bigint, r2 double, r2_adj double, rmse double"
    return create_local_dataframe(spark, rows, schema)


def ols_evaluate(
    df: DataFrame, model: LinearModel, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``bias``, ``rmse``, ``mae`` and ``r2`` per group of ``df`` in one scan.

    A positive bias means the model overpredicts. ``r2`` is negative if the group mean is a better
    predictor, and null if the target is constant. Null keys form their own group.
    """
    require_columns(df, [*model.features, model.target, *by])
    actual = model_input(df, model.target)
    group_cols = list(map(quoted, by))
    error = (model.prediction(df) - actual).alias("_error")
    return (
        df.select(*group_cols, actual.alias("_actual"), error)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(1) AS n"),
            F.expr("avg(_error) AS bias"),
            F.expr("sqrt(avg(_error * _error)) AS rmse"),
            F.expr("avg(abs(_error)) AS mae"),
            F.expr("1 - try_divide(avg(_error * _error), var_pop(_actual)) AS r2"),
        )
    )


def ols_inference(
    spark: SparkSession, model: LinearModel, alpha: float = 0.05
) -> DataFrame:
    """Return classical standard errors, t-tests and confidence intervals per term.

    The result is empty if the standard errors are undefined.
    """
    return coefficient_tests(spark, model, model.standard_errors, alpha)


def coefficient_tests(
    spark: SparkSession,
    model: LinearModel,
    std_errors: Sequence[float],
    alpha: float,
    degrees_of_freedom: int | None = None,
) -> DataFrame:
    """Compute a t-test and confidence interval for each term with an entry in ``std_errors``."""
    rows = []
    if std_errors:
        degrees_of_freedom = degrees_of_freedom or model.fit.freedom
        critical_value = tails.student_critical(alpha, degrees_of_freedom)
        for term, estimate, std_error in zip(
            model.terms, model.fit.coefficients, std_errors
        ):
            t = estimate / std_error if std_error else None
            p = tails.student_tail(t, degrees_of_freedom) if std_error else None
            margin = critical_value * std_error
            rows.append(
                (term, estimate, std_error, t, p, estimate - margin, estimate + margin)
            )
    stat_cols = ("estimate", "std_error", "t_value", "p_value", "ci_lower", "ci_upper")
    return create_local_dataframe(
        spark, rows, "term string, " + ", ".join(f"{name} double" for name in stat_cols)
    )


def ols_feature_report(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Report feature importance from the fit's moments. The result is empty for collinear features.

    ``standardized`` is the coefficient in standard deviations of feature and target, ``vif`` is the
    variance inflation factor, ``r2_alone`` is the R-squared of the feature by itself, and
    ``r2_lost`` is the decrease in R-squared if the feature is removed.
    """
    fit, rows = model.fit, []
    if fit and fit.unit_variances and fit.sst:
        norm = fit.moments.norm
        target_correlations = fit.moments.correlations[-1, :-1]
        slopes = np.array(fit.coefficients[1:])
        variances = np.array(fit.unit_variances[1:])
        rows = zip(
            model.features,
            slopes * norm[:-1] / norm[-1],
            variances * np.square(norm[:-1]),
            np.square(target_correlations),
            np.square(slopes) / variances / fit.sst,
        )
    schema = "feature string, standardized double, vif double, r2_alone double, r2_lost double"
    return create_local_dataframe(spark, rows, schema)


def ols_predict(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``pred_<target>`` column. Nulls in the input columns are preserved."""
    return df.withColumn(f"pred_{model.target}", model.prediction(df))


def ols_diagnostics(
    df: DataFrame,
    model: LinearModel,
    variables: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``variables`` alongside each row's ``actual`` and ``prediction``, for plotting."""
    stack_args = [
        arg for name in variables for arg in (F.lit(name), model_input(df, name))
    ]
    scored_df = df.withColumns(
        {"actual": model_input(df, model.target), "prediction": model.prediction(df)}
    )
    stack_expr = F.stack(F.lit(len(variables)), *stack_args).alias("variable", "value")
    return scored_df.select(*keep, stack_expr, "actual", "prediction")


def errors_by_value(diagnostics_df: DataFrame) -> DataFrame:
    """Aggregate :func:`ols_diagnostics` output to one row per variable and value."""
    return diagnostics_df.groupBy("variable", "value").agg(
        F.expr("count(1) AS records"),
        F.expr("avg(actual) AS mean_actual"),
        F.expr("avg(prediction) AS mean_prediction"),
        F.expr("sqrt(avg(pow(actual - prediction, 2))) AS rmse"),
    )


def ols_by_group(
    df: DataFrame, features: Sequence[str], target: str, group: str, min_rows: int
) -> DataFrame:
    """Fit one model per non-null group with at least ``min_rows`` rows, on the executors."""
    moments_df = _moments(
        df.where(F.isnotnull(group)), [*features, target], [group], min_rows
    )
    stat_cols = ["r2", "rmse", "intercept", *[f"b_{name}" for name in features]]

    def fit_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = map(solve, _moments_per_group(batch))
            rows = [
                (k, f.n, f.r2, f.rmse, *f.coefficients)
                for k, f in zip(batch[group], fits)
            ]
            yield pd.DataFrame(rows, columns=[group, "n", *stat_cols])

    key_ddl = f"{quoted(group)} {df.schema[group].dataType.simpleString()}"
    schema = ", ".join(
        [key_ddl, "n bigint", *[f"{quoted(name)} double" for name in stat_cols]]
    )
    return moments_df.mapInPandas(fit_groups, schema)


def ols_holdout(
    df: DataFrame, features: Sequence[str], target: str, fold_col: str
) -> DataFrame:
    """Cross-validate by predicting each fold from all the others, using three scans in total.

    The error metrics are null for a fold whose training data has no unique solution.
    """
    df = df.where(F.isnotnull(fold_col))
    models_df = _fit_fold_models(
        _moments(df, [*features, target], [fold_col]), fold_col
    )
    inputs_df = df.selectExpr(
        *map(quoted, dict.fromkeys([fold_col, *features, target]))
    )
    joined_df = lookup(inputs_df, models_df, [fold_col], "inner")
    terms = [
        model_input(df, name) * F.expr(f"_b[{i}]") for i, name in enumerate(features, 1)
    ]
    error = sum(terms, F.expr("_b[0]")) - model_input(df, target)
    return (
        joined_df.select(fold_col, "n_train", "_sst", error.alias("error"))
        .groupBy(fold_col, "n_train")
        .agg(
            F.expr("count(1) AS n_test"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("1 - try_divide(sum(error * error), max(_sst)) AS r2"),
        )
    )


def _fit_fold_models(fold_moments: DataFrame, fold_col: str) -> DataFrame:
    """For each fold, return the coefficients ``_b`` fitted on all other folds, and its own ``_sst``.

    Folds are solved in blocks on the executors. Only one aggregate per block is collected to the
    driver, and the number of blocks is capped at about the square root of the number of folds.
    """
    fold_moments = materialize_with_size(fold_moments)
    num_blocks = (
        min(math.isqrt(fold_moments.rows), fold_moments.rows // _FOLDS_PER_BLOCK) + 1
    )
    blocks = fold_moments.frame.withColumn(
        "_block", F.pmod(F.xxhash64(fold_col), num_blocks)
    ).groupBy("_block")

    def merge_block_moments(block: pd.DataFrame) -> pd.DataFrame:
        n, mean, scatter = reduce(Moments.merge, _moments_per_group(block))
        covariances = scatter[np.triu_indices(len(mean))] / n
        return pd.DataFrame([(block["_block"][0], n, mean, covariances)])

    other_block_moments = {0: EMPTY_MOMENTS}
    if num_blocks > 1:
        schema = "_block long, n long, means array<double>, covariances array<double>"
        totals_pdf = blocks.applyInPandas(merge_block_moments, schema).toPandas()
        other_block_moments = dict(
            zip(
                totals_pdf["_block"],
                _leave_one_out_moments(_moments_per_group(totals_pdf)),
            )
        )

    def fit_folds(block: pd.DataFrame) -> pd.DataFrame:
        held_out, rows = _moments_per_group(block), []
        for fold_id, test_moments, rest_of_block in zip(
            block[fold_col], held_out, _leave_one_out_moments(held_out)
        ):
            train_moments = rest_of_block.merge(other_block_moments[block["_block"][0]])
            fit = solve(train_moments) if train_moments.n else None
            coefficients = (
                list(fit.coefficients) if fit and fit.unit_variances else None
            )
            rows.append(
                (
                    fold_id,
                    train_moments.n,
                    coefficients,
                    test_moments.scatter[-1, -1] * test_moments.varies[-1],
                )
            )
        return pd.DataFrame(rows)

    key_ddl = f"{quoted(fold_col)} {fold_moments.frame.schema[fold_col].dataType.simpleString()}"
    return blocks.applyInPandas(
        fit_folds, f"{key_ddl}, n_train bigint, _b array<double>, _sst double"
    )


def _leave_one_out_moments(moments: list[Moments]) -> list[Moments]:
    """For each element, return the merged moments of all the others.

    Uses prefix and suffix merges, as subtracting from the total risks catastrophic cancellation.
    """
    prefixes = accumulate(moments[:-1], Moments.merge, initial=EMPTY_MOMENTS)
    suffixes = list(accumulate(moments[:0:-1], Moments.merge, initial=EMPTY_MOMENTS))
    return list(map(Moments.merge, prefixes, suffixes[::-1]))
