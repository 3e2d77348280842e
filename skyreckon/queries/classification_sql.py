"""DuckDB reference SQL for the category dictionary and the encoded records."""

from skyreckon.aviation import CATEGORICAL_COLUMNS
from skyreckon.queries.fragments_sql import union_all

_COMPLETE_RECORDS = f"(SELECT * FROM accident_records WHERE {' || '.join(CATEGORICAL_COLUMNS)} IS NOT NULL)"

CATEGORY_DICTIONARY = union_all(f"""SELECT '{column}' AS column_name, {column} AS label,
        (row_number() OVER (ORDER BY min(record_no)) - 1)::INT AS code,
        min(record_no) AS first_record_no, count(*) AS records
    FROM {_COMPLETE_RECORDS} GROUP BY {column}""" for column in CATEGORICAL_COLUMNS)

_FIRST_SEEN_EXPRS = ", ".join(
    f"min(record_no) OVER (PARTITION BY {c}) AS {c}" for c in CATEGORICAL_COLUMNS
)
_CODE_EXPRS = ", ".join(
    f"(dense_rank() OVER (ORDER BY {c}) - 1)::INT AS {c}_code"
    for c in CATEGORICAL_COLUMNS
)

CATEGORY_CODES = f"SELECT record_no, {_CODE_EXPRS} FROM (SELECT record_no, {_FIRST_SEEN_EXPRS} FROM {_COMPLETE_RECORDS})"
