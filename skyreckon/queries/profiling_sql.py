"""DuckDB reference SQL for the profiling queries."""

from skyreckon import aviation
from skyreckon.queries.cleaning_sql import AGE
from skyreckon.queries.fragments_sql import (
    is_number,
    unpivot_values,
    parse_number,
    nan_to_null,
    shape,
    union_all,
)


def _summary_stats_sql(values_sql: str) -> str:
    return f"""
    SELECT variable AS column_name, count(*) AS n, min(value) AS minimum,
        quantile_cont(value, 0.25) AS q1, median(value) AS median, avg(value) AS mean,
        quantile_cont(value, 0.75) AS q3, max(value) AS maximum, stddev_pop(value) AS std,
        var_pop(value) AS variance, {shape("skewness", 3)}, {shape("kurtosis", 4)}
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY variable) AS centred FROM {values_sql})
    WHERE value IS NOT NULL GROUP BY variable"""


def _numeric_columns_sql(table: str) -> str:
    def build_column_check(column: str, is_string: bool) -> str:
        parsed_count = (
            f"count(*) FILTER ({is_number(column)})"
            if is_string
            else f"count({nan_to_null(column)})"
        )
        return f"""SELECT '{column}' AS column_name, count(*) AS row_count, {parsed_count} AS parsed,
            {f"{parsed_count} * 10 > count(*) * 9" if is_string else "true"} AS is_numeric FROM {table}"""

    column_types = aviation.TABLE_SCHEMAS[table].items()
    return union_all(
        build_column_check(name, dtype == "string")
        for name, dtype in column_types
        if "time" not in dtype
    )


_NUMERIC_TEXT = union_all(
    f"""SELECT ev_type, '{name}' AS variable, {parse_number(name)} AS value FROM accident_records
        QUALIFY count({parse_number(name)}) OVER () * 10 > count(*) OVER () * 9"""
    for name, dtype in aviation.MASTER_SCHEMA.items()
    if dtype == "string"
)

DESCRIPTIVE_REPORT = _summary_stats_sql(
    f"({unpivot_values()} UNION ALL {_NUMERIC_TEXT})"
)

_TYPED_AIRCRAFT = f"""(SELECT row_no, num_eng, {parse_number("total_seats")} AS total_seats,
    {parse_number("acft_year")} AS acft_year FROM raw_aircraft)"""

AIRCRAFT_PROFILE = _summary_stats_sql(
    unpivot_values(aviation.AIRCRAFT_FEATURES, "row_no", _TYPED_AIRCRAFT)
)

NUMERIC_SOURCE_COLUMNS = union_all(
    f"SELECT '{table}' AS table_name, * FROM ({_numeric_columns_sql(table)})"
    for table in aviation.SOURCE_TABLES
)

NUMERIC_ARCHIVE_COLUMNS = _numeric_columns_sql("accident_records")

# A sum or concatenation is null if and only if one of its operands is null.
_COMPLETENESS_EXPRS = {
    "location": nan_to_null("(latitude + longitude)"),
    "location_age": nan_to_null(f"(latitude + longitude + {AGE})"),
    "categories": " || ".join(aviation.CATEGORICAL_COLUMNS),
    "regression": nan_to_null(
        f"({' + '.join(aviation.REGRESSION_FEATURES)} + inj_total)"
    ),
}

COMPLETENESS_BY_YEAR = union_all(
    f"""SELECT '{name}' AS feature_set, coalesce(year(ev_date), -1)::INT AS ev_year,
        count(*) AS loaded, count({expr}) AS kept, count(*) - count({expr}) AS lost
    FROM accident_records GROUP BY ev_year"""
    for name, expr in _COMPLETENESS_EXPRS.items()
)


def _injury_stats_sql(
    group_keys: str, count_expr: str = "count(inj_total) AS inj_count"
) -> str:
    return f"""
    SELECT {group_keys}, {count_expr}, coalesce(sum(inj_total), 0)::BIGINT AS inj_sum,
        avg(inj_total) AS inj_mean
    FROM accident_records WHERE {group_keys.replace(",", " ||")} IS NOT NULL GROUP BY {group_keys}"""


INJURY_BY_COUNTRY_AND_TYPE = union_all(
    f"SELECT '{key}' AS dimension, * RENAME ({key} AS label) FROM ({_injury_stats_sql(key)})"
    for key in ("ev_country", "ev_type")
)

INJURY_BY_DAMAGE = _injury_stats_sql("damage")

INJURY_BY_TYPE_WITHIN_COUNTRY = _injury_stats_sql("ev_country, ev_type")

INJURY_BY_AIRCRAFT = _injury_stats_sql(
    "acft_make, acft_model", "count(ev_id) AS event_count"
)

RECORDS_PER_YEAR = """
SELECT year(ev_date)::INT AS year, count(*) AS records FROM accident_records
WHERE ev_date IS NOT NULL GROUP BY 1"""

EVENT_TYPE_LABELS = """
SELECT ev_type, min(record_no) AS first_seen, count(*) AS records,
    (sum(count(*)) OVER ())::BIGINT AS total_records
FROM accident_records GROUP BY ev_type"""

REPEATED_EVENTS = """
SELECT ev_id, count(*) AS records, count(*) - count(DISTINCT content) AS exact_repeats
FROM (SELECT * EXCLUDE (record_no) FROM accident_records) content
WHERE ev_id IS NOT NULL GROUP BY ev_id HAVING count(*) > 1"""
