"""DuckDB SQL equivalents of the cleaning queries."""

from skyreckon import aviation
from skyreckon.queries import fragments_sql as sql
from skyreckon.queries.fragments_sql import (
    LATITUDE,
    LONGITUDE,
    blank,
    parse_number,
    nan_to_null,
    parse_timestamp,
)


def clean_events_sql(events_table: str) -> str:
    return f"""
    WITH dated AS (
        SELECT * REPLACE ({parse_timestamp("ev_date")} AS ev_date,
                {LATITUDE} AS latitude, {LONGITUDE} AS longitude,
                {nan_to_null("vis_sm")} AS vis_sm, {nan_to_null("wind_vel_kts")} AS wind_vel_kts,
                {nan_to_null("wx_temp")} AS wx_temp, {nan_to_null("inj_tot_t")} AS inj_tot_t),
            {sql.hhmm_to_minutes("ev_time")} AS given
        FROM {events_table}
    ), timed AS (
        SELECT *, {sql.impute_mean_minute("given")} AS minutes FROM dated WHERE ev_date >= '1980-01-01'
    )
    SELECT ev_id, ev_date, {sql.format_time("minutes")} AS ev_time, ev_city, ev_state, ev_country,
        latitude, longitude, ev_type, {sql.impute_light_condition("minutes")} AS light_cond,
        coalesce(vis_sm, median(vis_sm) OVER ()) AS vis_sm,
        coalesce(wind_vel_kts, median(wind_vel_kts) OVER ()) AS wind_vel_kts,
        coalesce(wx_temp, avg(wx_temp) OVER ()) AS wx_temp,
        coalesce(ev_highest_injury, 'NONE') AS ev_highest_injury,
        coalesce(inj_tot_t, 0) AS inj_tot_t
    FROM timed
    WHERE NOT {blank("ev_city")} AND NOT {blank("ev_country")}
        AND abs(latitude) <= 90 AND abs(longitude) <= 180"""


CLEAN_EVENTS = clean_events_sql("raw_events")

FIRST_VALIDATION_ERROR = f"""CASE
    WHEN {parse_timestamp("ev_date")} IS NULL THEN ['bad_date', ev_date]
    WHEN year({parse_timestamp("ev_date")}) < 1980 THEN ['before_1980', ev_date]
    WHEN {blank("ev_city")} THEN ['no_city', ev_city]
    WHEN {blank("ev_country")} THEN ['no_country', ev_country]
    WHEN coalesce(abs({LATITUDE}) > 90, true) THEN ['bad_latitude', latitude]
    WHEN coalesce(abs({LONGITUDE}) > 180, true) THEN ['bad_longitude', longitude] END"""

EVENT_REJECTS = f"""
SELECT ev_id, fault[1] AS reason, fault[2] AS bad_value
FROM (SELECT ev_id, {FIRST_VALIDATION_ERROR} AS fault FROM raw_events) WHERE fault IS NOT NULL"""

EVENT_DATES = f"""
SELECT *, year(event_ts)::INT AS ev_year, coalesce(year(event_ts) >= 1980, false) AS in_scope
FROM (SELECT ev_id, {parse_timestamp("ev_date")} AS event_ts FROM raw_events)"""

UPDATE_DATES = f"""
SELECT *, year(ev_date)::INT AS ev_year
FROM (SELECT update_id, ev_id, {parse_timestamp("ev_date")} AS ev_date FROM event_updates)"""

EVENTS_IN_SCOPE = (
    f"SELECT ev_id, event_ts AS ev_date FROM ({EVENT_DATES}) WHERE in_scope"
)

EVENT_MINUTES = (
    f"(SELECT *, {sql.hhmm_to_minutes('ev_time')} AS minutes FROM raw_events)"
)

EVENT_CLOCK_TIMES = (
    f"SELECT ev_id, {sql.format_time('minutes')} AS ev_time FROM {EVENT_MINUTES}"
)

REPAIRED_EVENT_TIMES = f"""
SELECT ev_id, {sql.format_time("minute_of_day")} AS ev_time, minute_of_day,
    minute_of_day IS DISTINCT FROM minutes AS imputed
FROM (SELECT *, {sql.impute_mean_minute("minutes")} AS minute_of_day FROM {EVENT_MINUTES})"""

RECORD_MINUTES = f"""
SELECT record_no, ev_time, {sql.time_to_minutes("ev_time")} AS minute_of_day FROM accident_records"""

EVENT_LATITUDES = f"SELECT ev_id, latitude, {LATITUDE} AS degrees FROM raw_events"

EVENT_LONGITUDES = f"SELECT ev_id, longitude, {LONGITUDE} AS degrees FROM raw_events"

DECODED_COORDINATES = f"""
SELECT *, coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS in_range
FROM (SELECT ev_id, {LATITUDE} AS latitude, {LONGITUDE} AS longitude FROM raw_events)"""

LOCATED_EVENTS = (
    f"SELECT * EXCLUDE (in_range) FROM ({DECODED_COORDINATES}) WHERE in_range"
)

PLACED_EVENTS = f"""
SELECT ev_id, ev_city, ev_country FROM raw_events
WHERE NOT {blank("ev_city")} AND NOT {blank("ev_country")}"""

MASTER_COLUMNS_OF_EVENTS = """
SELECT ev_id, ev_date, ev_time, ev_type, ev_city, ev_country, latitude, longitude, light_cond,
    vis_sm, wind_vel_kts, wx_temp, ev_highest_injury, inj_tot_t
FROM raw_events"""

NORMALIZED_AIRCRAFT = f"""
SELECT row_no, ev_id, upper(acft_make) AS acft_make, upper(acft_model) AS acft_model, damage,
    num_eng, built AS acft_year, seats AS total_seats,
    (a.acft_year IS NOT NULL AND built IS NULL)::INT
        + (a.total_seats IS NOT NULL AND seats IS NULL)::INT AS unparsed
FROM (
    SELECT * REPLACE (replace(acft_make, 'ß', 'ss') AS acft_make,
            replace(acft_model, 'ß', 'ss') AS acft_model),
        {parse_number("acft_year")} AS built, {parse_number("total_seats")} AS seats
    FROM raw_aircraft WHERE acft_make IS NOT NULL AND acft_model IS NOT NULL
) a"""

UPPERCASE_AIRCRAFT_NAMES = """
SELECT row_no, upper(replace(acft_make, 'ß', 'ss')) AS acft_make,
    upper(replace(acft_model, 'ß', 'ss')) AS acft_model
FROM raw_aircraft"""

TYPED_INJURY_COUNTS = f"""
SELECT ev_id, injury_level, {sql.whole("inj_person_count")} AS inj_person_count FROM raw_injury"""

AGE = "CASE WHEN acft_year <= year(ev_date) THEN year(ev_date) - acft_year END"

AIRCRAFT_AGES = f"SELECT record_no, {AGE} AS aircraft_age FROM accident_records"

COMPLETE_RECORDS = f"""
SELECT * FROM (
    SELECT record_no, {nan_to_null("latitude")} AS latitude, {nan_to_null("longitude")} AS longitude,
        light_cond, damage, acft_make, ev_country, ev_type
    FROM accident_records
) WHERE COLUMNS(*) IS NOT NULL"""

_CAP_PREDICATES = [
    f"{column} <= {cap}" for column, cap in aviation.OUTLIER_CAPS.items()
]

PLAUSIBLE_RECORDS = f"""
SELECT record_no, {", ".join(aviation.OUTLIER_CAPS)} FROM accident_records WHERE {" AND ".join(_CAP_PREDICATES)}"""

CAP_VIOLATIONS = sql.union_all(
    f"""SELECT {n} AS cap_no, '{column}' AS column_name, {cap}::DOUBLE AS cap,
        count(*) FILTER ({nan_to_null(column)} > {cap}) AS over_cap,
        max({column}) FILTER ({nan_to_null(column)} > {cap}) AS largest,
        count(*) - count({nan_to_null(column)}) AS missing,
        count(*) FILTER ({" AND ".join(_CAP_PREDICATES[:n])}) AS remaining
    FROM accident_records"""
    for n, (column, cap) in enumerate(aviation.OUTLIER_CAPS.items(), start=1)
)
