"""DuckDB reference SQL for the ranking queries that do not require p-values."""

from skyreckon.queries.fragments_sql import unpivot_values, nan_to_null


def _eligibility_sql(group: str) -> str:
    return f"""
    SELECT variable, {group}, count(value) AS n, count(value) >= 2 AS enough,
        CASE WHEN min(count(value)) OVER test < 2 THEN 'too_few'
            WHEN count(*) OVER test = 1 THEN 'error'
            WHEN min(min(value)) OVER test = max(max(value)) OVER test THEN 'error'
            ELSE 'ok' END AS status
    FROM {unpivot_values(keep=group)} WHERE {group} IS NOT NULL GROUP BY variable, {group}
    WINDOW test AS (PARTITION BY variable)"""


def _mid_rank_sql(column: str) -> str:
    value_expr = nan_to_null(column)
    return f"""CASE WHEN {value_expr} IS NOT NULL THEN rank() OVER (ORDER BY {value_expr} NULLS LAST)
        + (count(*) OVER (PARTITION BY {value_expr}) - 1) / 2 END AS {column}_rank"""


ELIGIBILITY_BY_COUNTRY = _eligibility_sql("ev_country")

ELIGIBILITY_BY_TYPE = _eligibility_sql("ev_type")

MEASURE_MID_RANKS = f"""
SELECT record_no, {_mid_rank_sql("latitude")}, {_mid_rank_sql("vis_sm")}, {_mid_rank_sql("inj_total")}
FROM accident_records"""
