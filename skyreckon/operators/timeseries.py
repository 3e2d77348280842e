"""Monthly series, linear trends and forecasts.

The first shuffle aggregates records to one row per series and month. Subsequent window partitions
are therefore bounded by the number of months, regardless of the record count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skyreckon.functions import tails
from skyreckon.functions.columns import quoted
from skyreckon.functions.dates import month_end, months_since_epoch
from skyreckon.operators.filters import drop_nulls
from skyreckon.operators.ordering import number_rows
from skyreckon.runtime import materialize

ALPHA = 0.05


def monthly_totals(
    df: DataFrame, date: str, measures: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by series and ``month`` number, omitting empty months. Supports streaming input."""
    totals = [F.zeroifnull(measure).alias(name) for name, measure in measures.items()]
    return (
        drop_nulls(df, [*by, date])
        .groupBy(*by, months_since_epoch(date).alias("month"))
        .agg(*totals)
    )


def fill_months(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Zero-fill gaps in :func:`monthly_totals`, indexed by ``month_end`` and a zero-based ``t``."""
    window = Window.partitionBy(*by).orderBy("month")
    measures = [quoted(name) for name in totals.columns if name not in (*by, "month")]
    return (
        totals.withColumns(
            {
                "_first": F.first("month").over(window),
                "_next": F.lead("month").over(window),
            }
        )
        .withColumn(
            "_month", F.expr("explode(sequence(month, coalesce(_next - 1, month)))")
        )
        .withColumn("month_end", month_end("_month"))
        .selectExpr(
            *map(quoted, by),
            "month_end",
            "bigint(_month - _first) AS t",
            *[f"if(_month = month, {name}, 0) AS {name}" for name in measures],
        )
    )


def resample_monthly(
    df: DataFrame, date: str, measures: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Resample each series by month from its first to its last date; empty months are 0."""
    return fill_months(monthly_totals(df, date, measures, by), by)


def ordinal_index(df: DataFrame, column: str, into: str = "t") -> DataFrame:
    """Add a regressor: ``column`` itself if numeric, otherwise its zero-based rank.

    A non-numeric column must have unique values.
    """
    if isinstance(df.schema[column].dataType, NumericType):
        return df.withColumn(into, F.col(column))
    return number_rows(df, [column], into)


def trend_fit(series: DataFrame, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit ``y = intercept + slope * t`` to each monthly series of at least three months.

    Each row includes ``r2``, ``r2_adj`` and the statistics needed for forecasts and intervals.
    """
    y = quoted(y)
    stats = series.groupBy(*by).agg(
        F.expr("count(1) AS months"),
        F.expr("max(month_end) AS last_month"),
        F.expr("avg(t) AS t_mean"),
        F.expr(f"avg({y}) AS y_mean"),
        F.expr(f"regr_sxx({y}, t) AS t_squares"),
        F.expr(f"if(min({y}) = max({y}), 0, regr_slope({y}, t)) AS slope"),
        F.expr(f"if(min({y}) = max({y}), 0, regr_syy({y}, t)) AS sst"),
    )
    # The SSE of a perfect fit is floating-point noise and must not be treated as variance.
    raw_sse = "sst - slope * slope * t_squares"
    return (
        stats.filter("months >= 3")
        .withColumn("sse", F.expr(f"if({raw_sse} > 1e-13 * sst, {raw_sse}, 0)"))
        .selectExpr(
            *map(quoted, by),
            "months",
            "y_mean - slope * t_mean AS intercept",
            "slope",
            "1 - try_divide(sse, sst) AS r2",
            "1 - try_divide(sse, sst) * (months - 1) / (months - 2) AS r2_adj",
            "sse / (months - 2) AS error_variance",
            "last_month",
            "t_mean",
            "t_squares",
        )
    )


def _with_critical_value(fits: DataFrame, alpha: float) -> DataFrame:
    t_critical = tails.p_value_column(
        tails.student_critical, F.lit(alpha), F.expr("months - 2")
    )
    return fits.withColumn("_critical", t_critical)


def trend_coefficients(
    fits: DataFrame, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Return the estimate, standard error, t-test and interval of ``const`` and ``t`` per fit."""
    terms = """stack(2,
        'const', intercept, sqrt(error_variance * (1 / months + t_mean * t_mean / t_squares)),
        't', slope, sqrt(error_variance / t_squares)) AS (term, estimate, std_error)"""
    p_value = tails.p_value_column(
        tails.student_tail, F.col("t_value"), F.expr("months - 2")
    )
    return (
        _with_critical_value(fits, alpha)
        .selectExpr("*", terms)
        .withColumn("t_value", F.try_divide("estimate", "std_error"))
        .withColumn("p_value", p_value)
        .selectExpr(
            *map(quoted, by),
            *("term", "estimate", "std_error", "t_value", "p_value"),
            "estimate - _critical * std_error AS ci_lower",
            "estimate + _critical * std_error AS ci_upper",
            *("months", "r2", "r2_adj"),
        )
    )


def trend_forecast(fits: DataFrame, horizon: int) -> DataFrame:
    """Extend each fit by ``horizon`` rows of ``month_end``, ``t`` and an unrounded ``forecast``."""
    future_steps = F.expr(f"explode(sequence(months, months + {horizon - 1}, 1))")
    return fits.withColumn("t", future_steps).withColumns(
        {
            "month_end": F.expr(
                "last_day(add_months(last_month, int(t - months) + 1))"
            ),
            "forecast": F.expr("intercept + slope * t"),
        }
    )


def forecast_intervals(
    fits: DataFrame, horizon: int, alpha: float = ALPHA
) -> DataFrame:
    """Return :func:`trend_forecast` with Student's t confidence and prediction intervals."""
    leverage = "1 / months + pow(t - t_mean, 2) / t_squares"
    bounds = {}
    for name, variance_factor in {"mean": leverage, "obs": f"1 + {leverage}"}.items():
        margin = f"_critical * sqrt(error_variance * ({variance_factor}))"
        bounds[f"{name}_lower"] = F.expr(f"forecast - {margin}")
        bounds[f"{name}_upper"] = F.expr(f"forecast + {margin}")
    forecasts = trend_forecast(_with_critical_value(fits, alpha), horizon)
    return forecasts.withColumns(bounds).drop("_critical")


def history_with_forecast(series: DataFrame, fit: DataFrame, horizon: int) -> DataFrame:
    """Append the forecast to a single series, with the ``fitted`` line and its confidence band.

    The band has zero width for historical rows, and the measures are null for forecast rows.
    """
    coefficients = fit.selectExpr("struct(intercept, slope)").scalar()
    fitted = F.expr("_line.intercept + _line.slope * t")
    history = (
        series.withColumn("_line", coefficients)
        .filter("_line IS NOT NULL")
        .withColumn("is_forecast", F.lit(False))
        .withColumns({"fitted": fitted, "band_lower": fitted, "band_upper": fitted})
        .drop("_line")
    )
    forecast = forecast_intervals(fit, horizon).selectExpr(
        "month_end",
        "t",
        "true AS is_forecast",
        "forecast AS fitted",
        "mean_lower AS band_lower",
        "mean_upper AS band_upper",
    )
    return history.unionByName(forecast, allowMissingColumns=True)


def seasonal_forecast(series: DataFrame, y: str, horizon: int) -> DataFrame:
    """Forecast with a shared slope and one intercept per calendar month.

    Requires two years of history. ``season`` is the calendar month's offset from the average month.
    """
    y = quoted(y)
    month_stats = series.groupBy(F.month("month_end")).agg(
        F.expr("count(1) AS years"),
        F.expr("max(t) AS last_t"),
        F.expr("max(month_end) AS last_month"),
        F.expr("avg(t) AS t_mean"),
        F.expr(f"avg({y}) AS y_mean"),
        F.expr(f"regr_sxx({y}, t) AS sxx"),
        F.expr(f"regr_sxy({y}, t) AS sxy"),
    )
    return (
        month_stats.withColumn(
            "slope", F.expr("try_divide(sum(sxy) OVER (), sum(sxx) OVER ())")
        )
        .withColumn("intercept", F.expr("y_mean - slope * t_mean"))
        .selectExpr(
            "*",
            "intercept - avg(intercept) OVER () AS season",
            "sum(years) OVER () AS n",
        )
        .withColumn("step", F.expr(f"explode(sequence(12, {horizon + 12}, 12))"))
        .filter(f"n >= 24 AND last_t + step < n + {horizon}")
        .selectExpr(
            "last_day(add_months(last_month, step)) AS month_end",
            "last_t + step AS t",
            "season",
            "intercept + slope * (last_t + step) AS forecast",
        )
    )


def count_trends(df: DataFrame, date: str, count_column: str, group: str) -> DataFrame:
    """Fit a trend to each non-null group's monthly count over the table's full date range.

    Empty months contribute zero to the regression sums, so two sums per group suffice and no
    monthly series is built. The result can be passed to :func:`trend_forecast`.
    """
    month = months_since_epoch(date)
    stats = materialize(
        drop_nulls(df, [date])
        .groupBy(group)
        .agg(
            F.count(count_column).alias("events"),
            F.zeroifnull(F.sum(F.when(F.isnotnull(count_column), month))).alias(
                "month_sum"
            ),
            F.min(month).alias("earliest"),
            F.max(month).alias("latest"),
        )
    )
    span = "named_struct('start', min(earliest), 'months', max(latest) - min(earliest) + 1L)"
    twice_sxy = "2 * (month_sum - start * events) - (months - 1) * events"
    return (
        stats.withColumn("span", stats.selectExpr(span).scalar())
        .selectExpr(quoted(group), "events", "month_sum", "span.*")
        .filter(f"{quoted(group)} IS NOT NULL AND months >= 2")
        .withColumn(
            "slope", F.expr(f"6 * ({twice_sxy}) / (months * (months * months - 1D))")
        )
        .withColumn("intercept", F.expr("events / months - slope * (months - 1) / 2"))
        .withColumn("last_month", month_end(F.expr("int(start + months - 1)")))
        .select(group, "months", "intercept", "slope", "last_month")
    )


def backtest(series: DataFrame, y: str, min_history: int, horizon: int) -> DataFrame:
    """Return forecast errors by ``horizon``, refitting the trend monthly on an expanding window."""
    window = Window.orderBy("t")
    value = F.col(y).cast("double")
    refits = series.select(
        "t",
        F.regr_intercept(value, "t").over(window).alias("intercept"),
        F.regr_slope(value, "t").over(window).alias("slope"),
        F.collect_list(value).over(window.rowsBetween(1, horizon)).alias("outcomes"),
    )
    return (
        refits.filter(f"t + 1 >= {min_history}")
        .selectExpr("*", "posexplode(outcomes) AS (step, actual)")
        .selectExpr(
            "step + 1 AS horizon",
            "intercept + slope * (t + step + 1) - actual AS error",
        )
        .groupBy("horizon")
        .agg(
            F.expr("count(1) AS forecasts"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )
