"""DuckDB reference SQL for the streaming jobs' final state after a full table replay."""

from skyreckon.aviation import RAW_EVENTS_SCHEMA
from skyreckon.queries.cleaning_sql import FIRST_VALIDATION_ERROR
from skyreckon.queries.forecasting_sql import MONTHLY_SERIES
from skyreckon.queries.fragments_sql import (
    LATITUDE,
    LONGITUDE,
    unpivot_values,
    shape,
    parse_timestamp,
)
from skyreckon.queries.modelling_sql import INJURY_REGRESSION
from skyreckon.queries.wording_sql import term_ctes

LATEST_EVENTS = f"""
SELECT {", ".join(RAW_EVENTS_SCHEMA)}, update_id, count(*) OVER (PARTITION BY ev_id) AS versions
FROM (SELECT DISTINCT * FROM event_updates)
QUALIFY row_number() OVER (
    PARTITION BY ev_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1"""

MESSAGE_INTAKE = f"""
SELECT DISTINCT update_id, ev_id, coalesce(({FIRST_VALIDATION_ERROR})[1], 'accepted') AS status,
    {parse_timestamp("ev_date")} AS event_ts, {LATITUDE} AS latitude, {LONGITUDE} AS longitude
FROM event_updates"""

RUNNING_MONTHLY_COUNTS = f"SELECT * EXCLUDE (t) FROM ({MONTHLY_SERIES})"

RUNNING_PROFILE = f"""
SELECT variable, ev_type, count(*) AS n, min(value) AS minimum, avg(value) AS mean,
    max(value) AS maximum, stddev_pop(value) AS std, {shape("skewness", 3)}, {shape("kurtosis", 4)}
FROM (
    SELECT *, value - avg(value) OVER (PARTITION BY variable, ev_type) AS centred
    FROM {unpivot_values()} WHERE value IS NOT NULL AND ev_type IS NOT NULL
) GROUP BY variable, ev_type"""

RUNNING_REGRESSION = INJURY_REGRESSION

RUNNING_WORD_COUNTS = f"""
{term_ctes("(SELECT *, row_number() OVER () AS record_no FROM raw_narratives)")}
SELECT term AS word, count(*) AS occurrences, count(DISTINCT record_no) AS document_count
FROM words GROUP BY term"""
