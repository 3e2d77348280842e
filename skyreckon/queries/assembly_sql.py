"""DuckDB reference SQL for the master table and its upstream joins."""

from skyreckon import aviation
from skyreckon.queries import imputation_sql as fills
from skyreckon.queries.cleaning_sql import clean_events_sql
from skyreckon.queries.fragments_sql import (
    blank,
    parse_number,
    nan_to_null,
    parse_timestamp,
    union_all,
    whole,
    null_if_missing_token,
)


def _first_values_sql(
    aircraft_table: str, columns=aviation.AIRCRAFT_DETAILS_SCHEMA
) -> str:
    first_value_exprs = ", ".join(
        f"arg_min({nan_to_null(c) if c == 'num_eng' else c}, row_no) AS {c}"
        for c in columns
    )
    return f"""SELECT ev_id, {first_value_exprs}, count(*) AS aircraft_rows FROM {aircraft_table}
        WHERE ev_id IS NOT NULL GROUP BY ev_id"""


def _injury_totals_sql(group_key: str, total_alias: str, row_count_alias: str) -> str:
    return f"""
    SELECT {group_key}, coalesce(sum(n), 0)::BIGINT AS {total_alias}, count(*) AS "{row_count_alias}",
        count(*) - count(n) AS bad_values
    FROM (SELECT *, {whole("inj_person_count")} AS n FROM raw_injury)
    WHERE {group_key} IS NOT NULL GROUP BY {group_key}"""


AIRCRAFT_FIRST_VALUES = _first_values_sql("raw_aircraft")

FIRST_REGISTRATIONS = f"""
SELECT * EXCLUDE (aircraft_rows)
FROM ({_first_values_sql("raw_aircraft", ["regis_no", "oper_name"])})"""

INJURY_TOTALS = _injury_totals_sql("ev_id", "inj_total", "injury_rows")

PERSONS_BY_INJURY_LEVEL = _injury_totals_sql("injury_level", "persons", "rows")

REPORTED_AND_COUNTED_PERSONS = f"""
SELECT ev_id, inj_tot_t, inj_total FROM raw_events LEFT JOIN ({INJURY_TOTALS}) USING (ev_id)"""

EVENTS_WITH_NARRATIVES = """
SELECT ev_id, ev_type, coalesce(narr_cause, 'missing') AS narr_cause
FROM raw_events LEFT JOIN raw_narratives USING (ev_id)"""

EVENTS_WITH_CHILDREN = f"""
SELECT ev_id, ev_type, acft_make, acft_model, coalesce(inj_total, 0) AS inj_total, narr_cause
FROM ({EVENTS_WITH_NARRATIVES})
LEFT JOIN ({AIRCRAFT_FIRST_VALUES}) USING (ev_id) LEFT JOIN ({INJURY_TOTALS}) USING (ev_id)"""

SOURCE_LINK_AUDIT = union_all(
    f"""SELECT '{child}' AS child_table, (SELECT count(*) FROM {child}) AS row_count,
        (SELECT count(*) FROM {child} WHERE ev_id IS NULL) AS null_key_rows,
        (SELECT count(ev_id) FROM {child} ANTI JOIN raw_events USING (ev_id)) AS orphan_rows,
        count(*) FILTER (n = 0) AS events_without, count(*) FILTER (n = 1) AS events_with_one,
        count(*) FILTER (n > 1) AS events_with_many, coalesce(max(n), 0) AS most_rows,
        (SELECT count(*) FROM {child}) - (SELECT count(*) FROM (
            SELECT DISTINCT {", ".join(c for c in aviation.TABLE_SCHEMAS[child] if c != "row_no")}
            FROM {child})) AS repeated_rows
    FROM (SELECT (SELECT count(*) FROM {child} WHERE ev_id = e.ev_id) AS n FROM raw_events e)"""
    for child in aviation.SOURCE_TABLES[1:]
)

MERGED_EVENTS = """
SELECT * FROM (
    SELECT *, NULL::BIGINT AS update_id FROM raw_events
    UNION ALL BY NAME SELECT * EXCLUDE (sent_at) FROM event_updates
) QUALIFY row_number() OVER (
    PARTITION BY ev_id ORDER BY changed_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1"""


def _null_missing_tokens_sql(relation: str, table_name: str) -> str:
    string_columns = [
        c
        for c, dtype in aviation.TABLE_SCHEMAS[table_name].items()
        if dtype == "string" and c != "ev_id"
    ]
    replace_exprs = ", ".join(
        f"{null_if_missing_token(c)} AS {c}" for c in string_columns
    )
    return f"SELECT * REPLACE ({replace_exprs}) FROM {relation}"


def _master_stage_ctes(events_relation: str) -> str:
    return f"""
    WITH loaded AS ({_null_missing_tokens_sql(events_relation, "raw_events")}),
    aircraft AS ({_null_missing_tokens_sql("raw_aircraft", "raw_aircraft")}),
    narratives AS ({_null_missing_tokens_sql("raw_narratives", "raw_narratives")}),
    located AS ({clean_events_sql("loaded")}),
    joined AS (
        SELECT * REPLACE (coalesce(inj_total, 0) AS inj_total,
            coalesce(narr_cause, 'missing') AS narr_cause)
        FROM located LEFT JOIN ({_first_values_sql("aircraft")}) USING (ev_id)
        LEFT JOIN ({INJURY_TOTALS}) USING (ev_id) LEFT JOIN narratives USING (ev_id)
    ),
    identified AS (
        SELECT * REPLACE (upper(replace(acft_make, 'ß', 'ss')) AS acft_make,
                upper(replace(acft_model, 'ß', 'ss')) AS acft_model, {fills.IMPUTED_DAMAGE_EXPR} AS damage,
                {parse_number("acft_year")} AS acft_year, {parse_number("total_seats")} AS total_seats),
            year(ev_date) AS ev_year
        FROM joined WHERE acft_make IS NOT NULL AND acft_model IS NOT NULL
    ),
    with_engines AS (SELECT * EXCLUDE (origin) FROM ({fills.impute_engines_sql("identified")})),
    with_seats AS (SELECT * EXCLUDE (origin) FROM ({fills.impute_seats_sql("with_engines")})),
    capped AS (
        SELECT {", ".join(aviation.MASTER_SCHEMA)} FROM ({fills.impute_build_years_sql("with_seats")})
        WHERE vis_sm <= 100 AND total_seats <= 600 AND wind_vel_kts <= 120 AND wx_temp <= 100
    )"""


MASTER_TABLE = f"{_master_stage_ctes('raw_events')} SELECT * FROM capped"

REFRESHED_MASTER = f"{_master_stage_ctes(f'({MERGED_EVENTS})')} SELECT * FROM capped"

MASTER_CHANGES = f"""
WITH old AS ({MASTER_TABLE}), new AS ({REFRESHED_MASTER})
SELECT DISTINCT ev_id, CASE WHEN ev_id NOT IN (SELECT ev_id FROM old) THEN 'inserted'
    WHEN ev_id NOT IN (SELECT ev_id FROM new) THEN 'removed' ELSE 'replaced' END AS change
FROM ((FROM old EXCEPT ALL FROM new) UNION ALL (FROM new EXCEPT ALL FROM old))"""

_STAGES = ("loaded", "dated", "placed", "located", "joined", "identified", "capped")
_STAGE_COUNTS = union_all(
    f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS row_count,
        count(DISTINCT ev_id) AS event_count FROM {stage}"""
    for stage_no, stage in enumerate(_STAGES, start=1)
)

MASTER_ATTRITION = f"""{_master_stage_ctes("raw_events")},
    dated AS (SELECT * FROM loaded WHERE year({parse_timestamp("ev_date")}) >= 1980),
    placed AS (SELECT * FROM dated WHERE NOT {blank("ev_city")} AND NOT {blank("ev_country")})
{_STAGE_COUNTS}"""
