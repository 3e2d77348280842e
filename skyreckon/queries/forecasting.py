"""Time series and forecasting queries on monthly event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyreckon.operators import timeseries
from skyreckon.plans import forecast
from skyreckon.plans.forecast import FORECAST_COLUMNS, HORIZON, INTERVAL_COLUMNS
from skyreckon.runtime import new_scratch_path, materialize
from skyreckon.sources.tables import read_records

MIN_BACKTEST_MONTHS = 24


def _fit_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.trend_fit(monthly_series(spark, data_dir), "event_count")


def monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and return a 20-month forecast with 95% intervals."""
    out_dir = new_scratch_path(spark, "forecast")
    return forecast.run(spark, read_records(spark, data_dir), out_dir).table


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of events and persons involved, including months with no events."""
    return forecast.monthly_series(read_records(spark, data_dir))


def monthly_series_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series for each country, from its first month to its last."""
    return forecast.monthly_series(read_records(spark, data_dir), by=["ev_country"])


def numbered_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per observed day and add an ordinal day index for use as a regressor."""
    dates_df = read_records(spark, data_dir).selectExpr("date(ev_date) AS day").dropna()
    daily_counts_df = (
        dates_df.groupBy("day").count().withColumnRenamed("count", "records")
    )
    return timeseries.ordinal_index(daily_counts_df, "day")


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of the monthly counts and its goodness of fit."""
    return _fit_monthly_trend(spark, data_dir).select(
        "months", "intercept", "slope", "r2", "r2_adj"
    )


def trend_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard errors, p-values and confidence intervals to assess the trend's significance."""
    return timeseries.trend_coefficients(_fit_monthly_trend(spark, data_dir))


def expected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend's point forecast for each of the next 20 months."""
    return timeseries.trend_forecast(
        _fit_monthly_trend(spark, data_dir), HORIZON
    ).select(*FORECAST_COLUMNS)


def forecast_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast accidents and incidents separately, with 95% intervals."""
    series_df = forecast.monthly_series(read_records(spark, data_dir), by=["ev_type"])
    trends_df = timeseries.trend_fit(series_df, "event_count", by=["ev_type"])
    return timeseries.forecast_intervals(trends_df, HORIZON).select(
        "ev_type", *FORECAST_COLUMNS, *INTERVAL_COLUMNS
    )


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 20 months, adding the seasonality that a linear trend alone cannot capture."""
    return timeseries.seasonal_forecast(
        monthly_series(spark, data_dir), "event_count", HORIZON
    )


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history, fitted trend, forecast and confidence band as a single series."""
    series_df = materialize(monthly_series(spark, data_dir))
    trend_df = timeseries.trend_fit(series_df, "event_count")
    return timeseries.history_with_forecast(series_df, trend_df, HORIZON).select(
        *("month_end", "t", "is_forecast", "event_count", "inj_sum"),
        *("fitted", "band_lower", "band_upper"),
    )


def forecast_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a linear trend and 20-month forecast for each aircraft model."""
    trends_df = timeseries.count_trends(
        read_records(spark, data_dir), "ev_date", "ev_id", "acft_model"
    )
    forecasts_df = timeseries.trend_forecast(trends_df, HORIZON)
    return forecasts_df.select(
        "acft_model", "month_end", "t", "intercept", "slope", "forecast"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend's rolling-origin backtest errors for horizons of 1 to 20 months."""
    series_df = monthly_series(spark, data_dir)
    return timeseries.backtest(series_df, "event_count", MIN_BACKTEST_MONTHS, HORIZON)
