"""Diagnostics for least-squares fits: intervals, influence, robust standard errors and tests.

Leave-one-out statistics are derived from each row's residual and leverage, and the leverage from a
small matrix stored in the fit. No refitting is needed: each result is a projection or a simple sum
over the rows. If the fit is rank-deficient or has no residual degrees of freedom, statistics are
null and test tables are empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.functions import tails
from skyreckon.functions.columns import quoted, require_columns
from skyreckon.functions.least_squares import Moments, solve
from skyreckon.operators.moments import centred_moments
from skyreckon.operators.regression import (
    LinearModel,
    coefficient_tests,
    model_input,
    ols_predict,
)
from skyreckon.runtime import create_local_dataframe

# A row with leverage this close to 1 determines a coefficient alone, so leave-one-out is undefined.
_ROUNDING_TOLERANCE = 1e-10


def ols_intervals(df: DataFrame, model: LinearModel, alpha: float = 0.05) -> DataFrame:
    """Add ``pred_<target>`` with confidence and prediction intervals to training or new rows.

    ``leverage`` measures how unusual a row's features are. Its mean over the training rows is the
    number of terms divided by the number of rows; a much higher value indicates extrapolation.
    """
    require_columns(df, model.features)
    output_columns = ("leverage", "mean_lower", "mean_upper", "obs_lower", "obs_upper")
    if model.error_variance is None:
        return _with_null_columns(ols_predict(df, model), output_columns)
    scale = tails.student_critical(alpha, model.fit.freedom) * math.sqrt(
        model.error_variance
    )
    predicted = F.col(quoted(f"pred_{model.target}"))
    leverage = F.col("leverage")
    margins = scale * F.sqrt(leverage), scale * F.sqrt(1 + leverage)
    bounds = [
        bound
        for margin in margins
        for bound in (predicted - margin, predicted + margin)
    ]
    scored = ols_predict(df, model).withColumn("leverage", _leverage(df, model))
    return scored.withColumns(dict(zip(output_columns[1:], bounds)))


def ols_influence(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``residual``, ``leverage``, ``studentized`` and ``cooks_distance`` to the training rows.

    ``studentized`` is the externally studentized residual, scaled by a fit that excludes the row.
    Cook's distance measures how much excluding the row would change all predictions.
    """
    require_columns(df, [*model.features, model.target])
    if model.error_variance is None:
        null_columns = ("leverage", "studentized", "cooks_distance")
        return _with_null_columns(
            df.withColumn("residual", _residual(df, model)), null_columns
        )
    fit = model.fit
    residual = F.col("residual")
    leverage = F.col("leverage")
    complement = _leverage_complement(leverage)
    loo_sse = fit.sse - residual * residual / complement
    std_error = F.sqrt(F.try_divide(loo_sse * complement, F.lit(fit.freedom - 1)))
    shift = F.pow(residual / complement, 2) * leverage
    base_columns = {"residual": _residual(df, model), "leverage": _leverage(df, model)}
    return df.withColumns(base_columns).withColumns(
        {
            "studentized": F.when(
                loo_sse > _ROUNDING_TOLERANCE * fit.sse, residual / std_error
            ),
            "cooks_distance": F.try_divide(
                shift, F.lit(len(model.terms) * model.error_variance)
            ),
        }
    )


def ols_robust_inference(
    df: DataFrame, model: LinearModel, cluster: str | None = None, alpha: float = 0.05
) -> DataFrame:
    """Return heteroskedasticity-robust tests and intervals per term, given the training rows.

    A term's variance is the sum of the squared leave-one-out changes in its coefficient (HC3 of
    MacKinnon and White, 1985). With ``cluster``, errors may be correlated within a cluster, so row
    contributions are summed per cluster first (Liang and Zeger, 1986). A row with a null cluster
    key is its own cluster. The result is empty if there are fewer than two clusters.
    """
    require_columns(df, [*model.features, model.target, *filter(None, [cluster])])
    if model.error_variance is None:
        return coefficient_tests(df.sparkSession, model, [], alpha)
    fit, residual = model.fit, _residual(df, model)
    if not cluster:
        residual = F.zeroifnull(residual / _leverage_complement(_leverage(df, model)))
    inverse_scatter = fit.whitening @ fit.whitening.T
    slopes = [_centred_weighted_sum(df, model, row) for row in inverse_scatter]
    intercept = 1 / fit.n - _centred_weighted_sum(
        df, model, inverse_scatter @ fit.means[:-1]
    )
    names = [f"pull{i}" for i in range(len(model.terms))]
    cluster_key = F.col(quoted(cluster)) if cluster else F.lit(None).cast("int")
    influence = df.select(cluster_key, residual, intercept, *slopes).toDF(
        "key", "error", *names
    )

    variance_exprs = [
        f"if(key IS NULL, sum(pow(error * {name}, 2)), pow(sum(error * {name}), 2)) AS {name}"
        for name in names
    ]
    count_expr = "if(key IS NULL, count(1), 1) AS units"
    by_cluster = influence.groupBy("key").agg(
        *map(F.expr, [count_expr, *variance_exprs])
    )
    count, *variances = by_cluster.agg(*map(F.sum, ["units", *names])).first()
    if (count or 0) < 2:
        return coefficient_tests(df.sparkSession, model, [], alpha)
    correction = count / (count - 1) * (fit.n - 1) / fit.freedom if cluster else 1
    std_errors = [math.sqrt(correction * variance) for variance in variances]
    return coefficient_tests(
        df.sparkSession, model, std_errors, alpha, min(count - 1, fit.freedom)
    )


def ols_tests(df: DataFrame, model: LinearModel) -> DataFrame:
    """Test the model on its training rows. A small ``p_value`` rejects the null hypothesis:

    ``no_effect``
        the features have no explanatory power (F-test);
    ``linearity``
        the square and cube of the prediction do not improve the fit (Ramsey's RESET);
    ``equal_variance``
        the error variance does not depend on the features (Koenker's variant of Breusch-Pagan);
    ``normal_errors``
        the errors have the skewness and kurtosis of a normal distribution (Jarque-Bera).

    All four are computed from one table of moments. Tests the data cannot support are omitted.
    """
    require_columns(df, [*model.features, model.target])
    rows = (
        _run_model_tests(df, model) if model.error_variance and model.features else []
    )
    schema = "test string, statistic double, freedom bigint, p_value double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def _run_model_tests(df: DataFrame, model: LinearModel) -> list[tuple]:
    fit, num_features = model.fit, len(model.features)
    features = [
        model_input(df, name).alias(f"x{i}") for i, name in enumerate(model.features)
    ]
    fitted = (model.prediction(df) - fit.means[-1]).alias("fitted")
    scored = df.select(*features, _residual(df, model).alias("error"), fitted)
    powers = ("error", "pow(error, 2)", "pow(fitted, 2)", "pow(fitted, 3)")
    variables = list(map(F.expr, [*scored.columns[:num_features], *powers]))
    moments = Moments.of(*centred_moments(scored, variables).first())
    error_idx, sq_error_idx, *power_indices = range(num_features, len(variables))

    def fit_auxiliary(*extra_indices: int):
        subset = [*range(num_features), *extra_indices]
        return solve(
            Moments(
                fit.n, moments.mean[subset], moments.scatter[np.ix_(subset, subset)]
            )
        )

    def f_test(
        name: str, restricted_sse: float, sse: float, dof_num: int, dof_denom: int
    ) -> tuple:
        statistic = (restricted_sse - sse) / dof_num / (sse / dof_denom)
        return (
            name,
            statistic,
            dof_num,
            tails.f_distribution_sf(statistic, dof_num, dof_denom),
        )

    def chi_square_test(name: str, statistic: float, dof: int) -> tuple:
        return name, statistic, dof, tails.chi_square_tail(statistic, dof)

    rows = [f_test("no_effect", fit.sst, fit.sse, num_features, fit.freedom)]
    if (
        (aux := fit_auxiliary(*power_indices, error_idx)).unit_variances
        and aux.sse
        and aux.freedom > 0
    ):
        rows.append(
            f_test("linearity", fit.sse, aux.sse, len(power_indices), aux.freedom)
        )
    if (aux_r2 := fit_auxiliary(sq_error_idx).r2) is not None:
        rows.append(chi_square_test("equal_variance", fit.n * aux_r2, num_features))
    variance = moments.mean[sq_error_idx]
    skewness = moments.scatter[error_idx, sq_error_idx] / fit.n / variance**1.5
    excess_kurtosis = (
        moments.scatter[sq_error_idx, sq_error_idx] / fit.n / variance**2 - 2
    )
    return [
        *rows,
        chi_square_test(
            "normal_errors", fit.n * (skewness**2 / 6 + excess_kurtosis**2 / 24), 2
        ),
    ]


def _residual(df: DataFrame, model: LinearModel) -> Column:
    return model_input(df, model.target) - model.prediction(df)


def _centred_weighted_sum(
    df: DataFrame, model: LinearModel, weights: np.ndarray
) -> Column:
    """Return the weighted sum of the row's mean-centred features."""
    terms = zip(model.features, model.fit.means, weights.tolist())
    return sum(
        ((model_input(df, name) - mean) * w for name, mean, w in terms), F.lit(0.0)
    )


def _leverage(df: DataFrame, model: LinearModel) -> Column:
    squares = [
        F.pow(_centred_weighted_sum(df, model, axis), 2)
        for axis in model.fit.whitening.T
    ]
    return sum(squares, F.lit(1 / model.fit.n))


def _leverage_complement(leverage: Column) -> Column:
    """Return ``1 - leverage``, or null where leave-one-out statistics are undefined."""
    return F.nullif(
        F.greatest(1 - leverage, F.lit(_ROUNDING_TOLERANCE)), F.lit(_ROUNDING_TOLERANCE)
    )


def _with_null_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumns(dict.fromkeys(names, F.lit(None).cast("double")))
