import numpy as np
import pandas as pd

from skyreckon.queries import forecasting
from tests.brute_force import compute_coefficient_stats, t_critical_value
from tests.support import assert_same_rows, checks


def compute_expected_forecast(records: pd.DataFrame) -> pd.DataFrame:
    """Return the history and a 20-month forecast, with the closed-form OLS trend and intervals."""
    monthly = records.dropna(subset=["ev_date"]).resample("ME", on="ev_date")
    counts, n = monthly.ev_id.count(), monthly.ngroups
    x = np.column_stack([np.ones(n + 20), np.arange(n + 20)])
    trend = x @ np.linalg.lstsq(x[:n], counts)[0]
    variance = ((counts - trend[:n]) ** 2).sum() / (n - 2)
    leverage = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x[:n].T @ x[:n]), x)
    mean_margin, obs_margin = t_critical_value(n - 2) * np.sqrt(
        variance * np.array([leverage, 1 + leverage])
    )
    return pd.DataFrame(
        {
            "month_end": pd.date_range(
                counts.index[0], periods=n + 20, freq="ME", unit="s"
            ).date,
            "t": range(n + 20),
            "is_forecast": np.arange(n + 20) >= n,
            "forecast": trend,
            "mean_lower": trend - mean_margin,
            "mean_upper": trend + mean_margin,
            "obs_lower": trend - obs_margin,
            "obs_upper": trend + obs_margin,
        }
    ).assign(
        event_count=counts.reset_index(drop=True).astype("Int64"),
        inj_sum=monthly.inj_total.sum().reset_index(drop=True).astype("Int64"),
    )


@checks(forecasting.monthly_forecast)
def test_forecast_with_intervals(tables):
    actual = tables.arrow(forecasting.monthly_forecast)
    assert_same_rows(
        actual, compute_expected_forecast(tables.records).tail(20)[actual.column_names]
    )


@checks(forecasting.forecast_by_type)
def test_each_event_type_is_forecast_independently(tables):
    by_type = tables.records.groupby("ev_type")
    expected = pd.concat(
        compute_expected_forecast(df).tail(20).assign(ev_type=ev_type)
        for ev_type, df in by_type
    )
    actual = tables.arrow(forecasting.forecast_by_type)
    assert_same_rows(actual, expected[actual.column_names])


@checks(forecasting.history_with_forecast)
def test_confidence_band_has_zero_width_for_historical_months(tables):
    series = compute_expected_forecast(tables.records)
    expected = series.assign(
        fitted=series.forecast,
        band_lower=series.mean_lower.where(series.is_forecast, series.forecast),
        band_upper=series.mean_upper.where(series.is_forecast, series.forecast),
    )
    actual = tables.arrow(forecasting.history_with_forecast)
    assert_same_rows(actual, expected[actual.column_names])


@checks(forecasting.trend_coefficients)
def test_trend_coefficients(tables):
    history = compute_expected_forecast(tables.records).query("not is_forecast")
    n = len(history)
    counts = history.event_count.to_numpy(float)
    r2 = np.corrcoef(history.t, counts)[0, 1] ** 2
    term_stats = zip(
        ("const", "t"),
        compute_coefficient_stats(np.column_stack([np.ones(n), history.t]), counts),
    )
    expected = [
        (term, *row, n, r2, 1 - (1 - r2) * (n - 1) / (n - 2))
        for term, row in term_stats
    ]
    assert_same_rows(
        tables.arrow(forecasting.trend_coefficients), expected, rel=1e-7, margin=0
    )


@checks(forecasting.seasonal_forecast)
def test_seasonal_forecast_matches_regression_with_month_dummies(tables):
    series = compute_expected_forecast(tables.records)
    month = np.array([day.month - 1 for day in series.month_end])
    x = np.column_stack([np.eye(12)[month], series.t])
    coefs = np.linalg.lstsq(x[:-20], series.event_count[:-20].to_numpy(float))[0]
    expected = series.assign(
        season=coefs[month] - coefs[:12].mean(), forecast=x @ coefs
    ).tail(20)
    actual = tables.arrow(forecasting.seasonal_forecast)
    assert_same_rows(actual, expected[actual.column_names])
