"""DuckDB SQL equivalents of the time series queries that do not require tail probabilities."""

_DATED_RECORDS = """(SELECT *, date_trunc('month', ev_date)::TIMESTAMP AS period FROM accident_records
    WHERE ev_date IS NOT NULL)"""


def _monthly_series_sql(group_key: str) -> str:
    return f"""
    WITH used AS (SELECT *, {group_key} AS series FROM {_DATED_RECORDS} WHERE {group_key} IS NOT NULL),
    calendar AS (
        SELECT series, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period
        FROM used GROUP BY series
    )
    SELECT series, last_day(period) AS month_end,
        row_number() OVER (PARTITION BY series ORDER BY period) - 1 AS t,
        count(ev_id) AS event_count, coalesce(sum(inj_total), 0)::BIGINT AS inj_sum
    FROM calendar LEFT JOIN used USING (series, period) GROUP BY series, period"""


_FORECAST_PERIOD_EXPRS = (
    "last_day(last_month + INTERVAL (step) MONTH) AS month_end, months - 1 + step AS t"
)

MONTHLY_SERIES = f"SELECT * EXCLUDE (series) FROM ({_monthly_series_sql('0')})"

MONTHLY_SERIES_BY_COUNTRY = (
    f"SELECT * RENAME (series AS ev_country) FROM ({_monthly_series_sql('ev_country')})"
)

NUMBERED_EVENT_DAYS = f"""
SELECT ev_date::DATE AS day, count(*) AS records,
    row_number() OVER (ORDER BY ev_date::DATE) - 1 AS t
FROM {_DATED_RECORDS} GROUP BY ev_date::DATE"""

_TREND_FIT = f"""
SELECT count(*) AS months, regr_intercept(event_count, t) AS intercept,
    regr_slope(event_count, t) AS slope,
    if(min(event_count) < max(event_count), regr_r2(event_count, t), NULL) AS r2,
    max(month_end) AS last_month
FROM ({MONTHLY_SERIES}) HAVING count(*) >= 3"""

MONTHLY_TREND = f"""
SELECT * EXCLUDE (last_month), 1 - (1 - r2) * (months - 1) / (months - 2) AS r2_adj FROM ({_TREND_FIT})"""

EXPECTED_EVENTS = f"""
SELECT {_FORECAST_PERIOD_EXPRS}, intercept + slope * t AS forecast
FROM (SELECT *, unnest(range(1, 21)) AS step FROM ({_TREND_FIT}))"""

FORECAST_BY_MODEL = f"""
WITH calendar AS ({MONTHLY_SERIES}),
grid AS (
    SELECT acft_model, unnest((SELECT list(month_end) FROM calendar)) AS month_end
    FROM (SELECT DISTINCT acft_model FROM {_DATED_RECORDS} WHERE acft_model IS NOT NULL)
),
counts AS (
    SELECT acft_model, last_day(period) AS month_end, count(ev_id) AS n FROM {_DATED_RECORDS} GROUP BY 1, 2
),
fits AS (
    SELECT acft_model, count(*) AS months, max(month_end) AS last_month,
        regr_intercept(coalesce(n, 0), t) AS intercept, regr_slope(coalesce(n, 0), t) AS slope,
        unnest(range(1, 21)) AS step
    FROM grid JOIN calendar USING (month_end) LEFT JOIN counts USING (acft_model, month_end)
    GROUP BY acft_model HAVING count(*) >= 2
)
SELECT acft_model, {_FORECAST_PERIOD_EXPRS}, intercept, slope, intercept + slope * t AS forecast FROM fits"""

FORECAST_BACKTEST = f"""
WITH series AS ({MONTHLY_SERIES}),
fits AS (
    SELECT origin.t AS last_t, regr_intercept(past.event_count, past.t) AS intercept,
        regr_slope(past.event_count, past.t) AS slope
    FROM series origin JOIN series past ON past.t <= origin.t WHERE origin.t >= 23 GROUP BY 1
),
errors AS (
    SELECT (t - last_t)::INT AS horizon, intercept + slope * t - event_count AS miss
    FROM fits JOIN series ON t - last_t BETWEEN 1 AND 20
)
SELECT horizon, count(*) AS forecasts, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY horizon"""
