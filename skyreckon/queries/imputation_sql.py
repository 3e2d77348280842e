"""DuckDB SQL equivalents of the imputation queries."""

from skyreckon.queries import fragments_sql as sql
from skyreckon.queries.cleaning_sql import (
    EVENT_DATES,
    EVENT_MINUTES,
    NORMALIZED_AIRCRAFT,
)
from skyreckon.queries.fragments_sql import nan_to_null


def _impute_by_model_sql(
    source: str, column: str, observed: str, by_model: str, fallback: str, label: str
) -> str:
    return f"""
    WITH known AS (SELECT * REPLACE ({nan_to_null(column)} AS {column}) FROM {source})
    SELECT * EXCLUDE (given, by_model)
            REPLACE (coalesce(given, by_model, {fallback}) AS {column}),
        CASE WHEN given IS NOT NULL THEN 'given' WHEN by_model IS NOT NULL THEN 'model'
            ELSE '{label}' END AS origin
    FROM (SELECT *, {observed} AS given, ({by_model}) AS by_model FROM known own)"""


def impute_engines_sql(source: str) -> str:
    model_mode = """SELECT num_eng FROM known WHERE acft_model = own.acft_model AND num_eng IS NOT NULL
        GROUP BY num_eng ORDER BY count(*) DESC, num_eng LIMIT 1"""
    return _impute_by_model_sql(
        source, "num_eng", "num_eng", model_mode, "1", "default"
    )


def impute_seats_sql(source: str) -> str:
    global_median = "SELECT median(total_seats) FROM known"
    model_median = f"{global_median} WHERE acft_model = own.acft_model"
    return _impute_by_model_sql(
        source,
        "total_seats",
        "total_seats",
        model_median,
        f"({global_median})",
        "overall",
    )


def impute_build_years_sql(source: str) -> str:
    global_median = "SELECT median(acft_year) FROM known"
    model_median = f"{global_median} WHERE acft_model = own.acft_model AND acft_year <= own.ev_year"
    valid_year = "CASE WHEN acft_year <= ev_year THEN acft_year END"
    fallback = f"if(({global_median}) > ev_year, ev_year, ({global_median}))"
    return _impute_by_model_sql(
        source, "acft_year", valid_year, model_median, fallback, "overall"
    )


FILLED_WEATHER = f"""
SELECT * EXCLUDE (given), (list_count([vis_sm, wind_vel_kts, wx_temp]) - given)::INT AS filled
FROM (
    SELECT ev_id, coalesce(vis, median(vis) OVER ()) AS vis_sm,
        coalesce(wind, median(wind) OVER ()) AS wind_vel_kts,
        coalesce(heat, avg(heat) OVER ()) AS wx_temp, list_count([vis, wind, heat]) AS given
    FROM (SELECT ev_id, {nan_to_null("vis_sm")} AS vis, {nan_to_null("wind_vel_kts")} AS wind,
        {nan_to_null("wx_temp")} AS heat FROM raw_events)
)"""

_RECORD_MINUTES = (
    f"(SELECT *, {sql.time_to_minutes('ev_time')} AS minutes FROM accident_records)"
)

FILLED_LIGHT_CONDITIONS = f"""
SELECT record_no, minutes AS minute_of_day, {sql.impute_light_condition("minutes")} AS light_cond,
    r.light_cond IS NULL AND minutes IS NOT NULL AS imputed
FROM {_RECORD_MINUTES} r"""

FILLED_EVENT_LIGHT = f"""
SELECT ev_id, {sql.format_time("minutes")} AS ev_time, {sql.impute_light_condition("minutes")} AS light_cond,
    minutes AS minute_of_day
FROM {EVENT_MINUTES}"""

IMPUTED_DAMAGE_EXPR = "coalesce(damage, if(inj_total = 0, 'MINR', 'SUBS'))"

FILLED_DAMAGE = f"""
SELECT row_no, ev_id, inj_total, {IMPUTED_DAMAGE_EXPR} AS damage, r.damage IS NULL AS imputed
FROM (
    SELECT *, (SELECT coalesce(sum({sql.whole("inj_person_count")}), 0)::BIGINT FROM raw_injury
        WHERE ev_id = a.ev_id) AS inj_total
    FROM raw_aircraft a
) r"""

FILLED_ENGINE_COUNTS = f"""
SELECT row_no, acft_model, num_eng, origin FROM ({impute_engines_sql(f"({NORMALIZED_AIRCRAFT})")})"""

FILLED_SEATS = f"""
SELECT row_no, acft_model, total_seats, origin FROM ({impute_seats_sql(f"({NORMALIZED_AIRCRAFT})")})"""

_DATED_AIRCRAFT = f"""(
    SELECT row_no, acft_model, ev_year, acft_year
    FROM ({NORMALIZED_AIRCRAFT}) JOIN ({EVENT_DATES}) USING (ev_id) WHERE ev_year IS NOT NULL)"""

REPAIRED_BUILD_YEARS = impute_build_years_sql(_DATED_AIRCRAFT)


def _imputation_errors_sql(
    source: str, column: str, imputed_expr: str, kept: str = "value IS NOT NULL"
) -> str:
    return f"""
    WITH known AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id, {nan_to_null(column)} AS value FROM {source}
    )
    SELECT '{column}' AS column_name, count(*) FILTER (kept IS NOT TRUE) AS gaps,
        count(miss) AS trials, avg(miss) AS bias, avg(abs(miss)) AS mae,
        sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT {kept} AS kept, CASE WHEN {kept} THEN {imputed_expr} - value END AS miss FROM known own)"""


_LEAVE_ONE_OUT_CLAUSE = "FROM known WHERE id != own.id AND value IS NOT NULL"
_MEDIAN = f"SELECT median(value) {_LEAVE_ONE_OUT_CLAUSE}"
_MODEL_MEDIAN = f"{_MEDIAN} AND acft_model = own.acft_model"
_MODEL_MODE = f"""SELECT value {_LEAVE_ONE_OUT_CLAUSE} AND acft_model = own.acft_model
    GROUP BY value ORDER BY count(*) DESC, value LIMIT 1"""
_IMPUTED_YEAR_EXPR = f"""coalesce(({_MODEL_MEDIAN} AND value <= own.ev_year),
    if(({_MEDIAN}) > ev_year, ev_year, ({_MEDIAN})))"""
_AIRCRAFT = f"({NORMALIZED_AIRCRAFT})"

IMPUTATION_ERROR_REPORT = sql.union_all(
    [
        _imputation_errors_sql("raw_events", "vis_sm", f"({_MEDIAN})"),
        _imputation_errors_sql("raw_events", "wind_vel_kts", f"({_MEDIAN})"),
        _imputation_errors_sql(
            "raw_events", "wx_temp", f"(SELECT avg(value) {_LEAVE_ONE_OUT_CLAUSE})"
        ),
        _imputation_errors_sql(_AIRCRAFT, "num_eng", f"coalesce(({_MODEL_MODE}), 1)"),
        _imputation_errors_sql(
            _AIRCRAFT, "total_seats", f"coalesce(({_MODEL_MEDIAN}), ({_MEDIAN}))"
        ),
        _imputation_errors_sql(
            _DATED_AIRCRAFT, "acft_year", _IMPUTED_YEAR_EXPR, kept="value <= ev_year"
        ),
    ]
)

ARCHIVE_WITH_DEFAULTS = f"""
SELECT record_no, coalesce(ev_highest_injury, 'NONE') AS ev_highest_injury,
    coalesce({nan_to_null("inj_tot_t")}, 0) AS inj_tot_t, coalesce(inj_total, 0) AS inj_total,
    coalesce(narr_cause, 'missing') AS narr_cause
FROM accident_records"""


def _impute_global_stat_sql(statistic: str, column: str) -> str:
    return f"coalesce({nan_to_null(column)}, {statistic}({nan_to_null(column)}) OVER ()) AS {column}"


ARCHIVE_TEMPERATURES = f"SELECT record_no, {_impute_global_stat_sql('avg', 'wx_temp')} FROM accident_records"

ARCHIVE_VISIBILITY_AND_WIND = f"""
SELECT record_no, {_impute_global_stat_sql("median", "vis_sm")}, {_impute_global_stat_sql("median", "wind_vel_kts")}
FROM accident_records"""

ARCHIVE_TIMES = f"""
SELECT record_no, {sql.format_time(sql.impute_mean_minute("minutes"))} AS ev_time FROM {_RECORD_MINUTES}"""

ARCHIVE_DAMAGE = f"""
SELECT record_no, inj_total, {IMPUTED_DAMAGE_EXPR} AS damage
FROM (SELECT record_no, coalesce(inj_total, 0) AS inj_total, damage FROM accident_records)"""

ARCHIVE_ENGINE_COUNTS = f"""
SELECT record_no, acft_model, num_eng FROM ({impute_engines_sql("accident_records")})"""

ARCHIVE_SEATS = f"""
SELECT record_no, acft_model, total_seats FROM ({impute_seats_sql("accident_records")})"""

_DATED_RECORDS = "(SELECT *, year(ev_date)::INT AS ev_year FROM accident_records WHERE ev_date IS NOT NULL)"

ARCHIVE_BUILD_YEARS = f"""
SELECT record_no, acft_model, ev_year, acft_year FROM ({impute_build_years_sql(_DATED_RECORDS)})"""
