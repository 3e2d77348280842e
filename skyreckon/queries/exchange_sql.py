"""DuckDB SQL equivalents of the CSV export and import queries."""

from skyreckon.aviation import SOURCE_TABLES, TABLE_SCHEMAS
from skyreckon.queries.fragments_sql import is_number, union_all, null_if_missing_token


def _export_status_sql(name: str) -> str:
    return f"""SELECT '{name}' AS table_name, 'ok' AS status, count(*) AS rows_written,
        {len(TABLE_SCHEMAS[name])} AS columns_written, NULL::VARCHAR AS message FROM {name}"""


def _field_profile_sql(table: str, column: str, dtype: str) -> str:
    char_count_expr = "coalesce(sum(length(field)), 0)" if dtype == "string" else "NULL"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        CASE WHEN count(field) = 0 THEN 'empty' WHEN bool_and({is_number("field")}) THEN 'number'
            ELSE 'text' END AS kind,
        count(*) AS row_count, count(*) - count(field) AS null_count, {char_count_expr}::BIGINT AS text_chars
        FROM (SELECT {null_if_missing_token(f"{column}::VARCHAR")} AS field FROM {table})"""


EXPORT_ALL_TABLES = union_all(map(_export_status_sql, TABLE_SCHEMAS))

CSV_FIELD_REPORT = union_all(
    _field_profile_sql(table, column, dtype)
    for table in SOURCE_TABLES
    for column, dtype in TABLE_SCHEMAS[table].items()
)

EVENTS_FROM_TYPED_CSV = "SELECT * FROM raw_events"

NARRATIVES_THROUGH_CSV = "SELECT * FROM raw_narratives"

RECORDS_LOADED_FROM_CSV = """
SELECT record_no, nullif(ev_id, '') AS ev_id, date_trunc('second', ev_date) AS ev_date,
    nullif(ev_time, '') AS ev_time, nullif(ev_city, '') AS ev_city, latitude, longitude,
    nullif(acft_make, '') AS acft_make, inj_total, nullif(narr_cause, '') AS narr_cause
FROM accident_records"""
