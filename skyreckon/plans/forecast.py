"""Forecast monthly event counts by extrapolating a linear trend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon.functions.columns import require_columns
from skyreckon.operators import timeseries
from skyreckon.plans.outputs import JobResult, write_outputs
from skyreckon.runtime import materialize
from skyreckon.sources.tables import Source, load_records

HORIZON = 20
FORECAST_COLUMNS = ("month_end", "t", "forecast")
INTERVAL_COLUMNS = ("mean_lower", "mean_upper", "obs_lower", "obs_upper")


def run(
    spark: SparkSession, source: Source, out_dir: str, horizon: int = HORIZON
) -> JobResult:
    """Write the trend coefficients, the forecast, and the combined history and forecast series.

    An unparseable date in CSV input raises an error, since dropping it would silently bias the trend.
    """
    records = load_records(spark, source, strict_dates=True, single_pass=True)
    series = materialize(monthly_series(records))
    trend = timeseries.trend_fit(series, "event_count")
    forecast = timeseries.forecast_intervals(trend, horizon).select(
        *FORECAST_COLUMNS, *INTERVAL_COLUMNS
    )
    outputs = {
        "forecast": forecast.select(*FORECAST_COLUMNS),
        "forecast_intervals": forecast,
        "coefficients": lambda: timeseries.trend_coefficients(trend),
        "series": lambda: timeseries.history_with_forecast(series, trend, horizon),
    }
    return JobResult(
        write_outputs(spark, out_dir, outputs)("forecast_intervals"), records
    )


def monthly_measures() -> dict[str, Column]:
    return {"event_count": F.count("ev_id"), "inj_sum": F.sum("inj_total")}


def monthly_series(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate events and persons involved by month, including months with no events."""
    require_columns(records, ["ev_date", "ev_id", "inj_total"])
    return timeseries.resample_monthly(records, "ev_date", monthly_measures(), by)
