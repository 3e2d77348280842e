"""DuckDB reference SQL for the regression queries, assuming linearly independent features.

Least squares is solved by the sweep operator (Goodnight, 1979). After sweeping the scatter matrix
on every feature, its last column holds the slopes and the residual sum of squares, and the feature
block holds the negative inverse of the feature scatter matrix.
"""

from skyreckon.aviation import OUTLIER_CAPS, REGRESSION_CAPS, REGRESSION_FEATURES
from skyreckon.plans.injury_model import PLOT_COLUMNS, TARGET
from skyreckon.queries.fragments_sql import nan_to_null, union_all

_NUM_TERMS = len(REGRESSION_FEATURES) + 1
_FEATURE_NAMES = list(REGRESSION_FEATURES)


def _sweep_sql(matrix_sql: str, k: int) -> str:
    return f"""
    SELECT fold, i, j, n, mean, scatter, CASE
        WHEN i = {k} AND j = {k} THEN -1 / corner
        WHEN i = {k} OR j = {k} THEN cell / corner
        ELSE cell - in_row * in_column / corner END AS cell
    FROM (
        SELECT *, max(cell) FILTER (i = {k} AND j = {k}) OVER (PARTITION BY fold) AS corner,
            max(cell) FILTER (j = {k}) OVER (PARTITION BY fold, i) AS in_row,
            max(cell) FILTER (i = {k}) OVER (PARTITION BY fold, j) AS in_column
        FROM ({matrix_sql}))"""


def _regression_ctes(
    caps: dict, training_sql: str = "SELECT 0 AS fold, v FROM kept"
) -> str:
    """Build CTEs: ``kept`` (filtered rows with vector ``v``), per-fold ``swept`` and ``model``."""
    value_exprs = ", ".join(
        f"coalesce({nan_to_null(name)}, 0)" for name in (*REGRESSION_FEATURES, TARGET)
    )
    cap_filter = " AND ".join(f"{name} <= {cap}" for name, cap in caps.items())
    indices = list(range(1, _NUM_TERMS + 1))
    matrix_sql = f"""
        SELECT fold, i, j, count(*) AS n, avg(v[i]) AS mean,
            covar_pop(v[i], v[j]) * n AS scatter, scatter AS cell
        FROM (SELECT *, unnest({indices}) AS j FROM (SELECT *, unnest({indices}) AS i FROM training))
        GROUP BY fold, i, j"""
    for k in indices[:-1]:
        matrix_sql = _sweep_sql(matrix_sql, k)
    return f"""
    WITH kept AS (SELECT *, [{value_exprs}] AS v FROM accident_records WHERE {cap_filter}),
    training AS ({training_sql}),
    swept AS MATERIALIZED ({matrix_sql}),
    model AS MATERIALIZED (
        SELECT fold, max(n) AS n, list(mean ORDER BY i) AS means,
            list(cell ORDER BY i) FILTER (i < j) AS slopes,
            sum(if(i < j, -cell, 1) * mean) AS intercept,
            max(cell) FILTER (i = j) AS sse, max(scatter) FILTER (i = j) AS sst,
            1 - sse / sst AS r2, 1 - sse / sst * (max(n) - 1) / (max(n) - {_NUM_TERMS}) AS r2_adj
        FROM swept WHERE j = {_NUM_TERMS} GROUP BY fold
    )"""


_PREDICTION = f"intercept + list_dot_product(slopes, v[:{_NUM_TERMS - 1}])"
_SCORED_RECORDS = f"""(
    SELECT *, v[{_NUM_TERMS}] AS actual, {_PREDICTION} AS prediction
    FROM (SELECT *, 0 AS fold FROM kept) JOIN model USING (fold))"""
_COEFFICIENTS = f"""unnest({["const", *_FEATURE_NAMES]}) AS term,
    unnest(list_prepend(intercept, slopes)) AS coefficient"""

INJURY_REGRESSION = f"""{_regression_ctes(REGRESSION_CAPS)}
SELECT {_COEFFICIENTS}, n, r2, r2_adj FROM model"""

INJURY_PREDICTIONS = f"""{_regression_ctes(OUTLIER_CAPS)}
SELECT record_no, ev_id, {", ".join(_FEATURE_NAMES)}, inj_total, prediction AS pred_inj_total
FROM {_SCORED_RECORDS}"""

INJURY_COEFFICIENTS = (
    f"{_regression_ctes(OUTLIER_CAPS)} SELECT {_COEFFICIENTS} FROM model"
)

INJURY_FIT_QUALITY = f"""{_regression_ctes(OUTLIER_CAPS)}
SELECT 'inj_total' AS target, n, r2, r2_adj, sqrt(sse / n) AS rmse FROM model"""

FITTED_INJURIES = f"""{_regression_ctes(REGRESSION_CAPS)}
SELECT record_no, inj_total, prediction AS pred_inj_total FROM {_SCORED_RECORDS}"""

PREDICTION_PAIRS = _regression_ctes(OUTLIER_CAPS) + union_all(
    f"""SELECT record_no, '{name}' AS variable, coalesce({nan_to_null(name)}, 0) AS value, actual,
        prediction FROM {_SCORED_RECORDS}"""
    for name in PLOT_COLUMNS
)

REGRESSION_DIAGNOSTICS = f"""
SELECT variable, value, count(*) AS records, avg(actual) AS mean_actual,
    avg(prediction) AS mean_prediction, sqrt(avg(pow(actual - prediction, 2))) AS rmse
FROM ({PREDICTION_PAIRS}) GROUP BY variable, value"""

REGRESSION_FEATURE_REPORT = f"""{_regression_ctes(OUTLIER_CAPS)}
SELECT {_FEATURE_NAMES}[i] AS feature, slopes[i] * sqrt(own.scatter / sst) AS standardized,
    -own.cell * own.scatter AS vif, pow(last.scatter, 2) / own.scatter / sst AS r2_alone,
    pow(slopes[i], 2) / -own.cell / sst AS r2_lost
FROM swept own JOIN swept last USING (fold, i) JOIN model USING (fold)
WHERE own.j = i AND last.j = {_NUM_TERMS} AND i < {_NUM_TERMS}"""

RECORD_INFLUENCE = f"""{_regression_ctes(OUTLIER_CAPS)}
SELECT record_no, residual, leverage,
    residual / sqrt((sse * (1 - leverage) - pow(residual, 2)) / (freedom - 1)) AS studentized,
    pow(residual / (1 - leverage), 2) * leverage * freedom / ({_NUM_TERMS} * sse) AS cooks_distance
FROM (
    SELECT record_no, actual - prediction AS residual, sse, r.n - {_NUM_TERMS} AS freedom,
        1 / max(r.n) - sum((v[i] - means[i]) * cell * (v[j] - means[j])) AS leverage
    FROM {_SCORED_RECORDS} r JOIN swept USING (fold) WHERE greatest(i, j) < {_NUM_TERMS} GROUP BY ALL
)"""

_HOLDOUT_TRAINING_ROWS = """
    SELECT fold, v FROM kept
    JOIN (SELECT DISTINCT year(ev_date) AS fold FROM kept) ON fold != year(ev_date)"""

REGRESSION_YEAR_HOLDOUT = f"""{_regression_ctes(OUTLIER_CAPS, _HOLDOUT_TRAINING_ROWS)}
SELECT fold::INT AS ev_year, n AS n_train, count(*) AS n_test, sqrt(avg(miss * miss)) AS rmse,
    avg(abs(miss)) AS mae, 1 - avg(miss * miss) / nullif(var_pop(actual), 0) AS r2
FROM (
    SELECT fold, n, v[{_NUM_TERMS}] AS actual, {_PREDICTION} - actual AS miss
    FROM kept JOIN model ON fold = year(ev_date)
) GROUP BY fold, n"""
