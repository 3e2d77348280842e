"""Table schemas and study configuration for the aviation accident domain.

The operators are domain-agnostic; the jobs pass them the values below.
"""

# Table schemas, mapping column names to Spark SQL types in storage order.

EVENTS_SCHEMA = {
    "ev_id": "string",
    "ev_date": "string",
    "ev_time": "string",
    "ev_city": "string",
    "ev_state": "string",
    "ev_country": "string",
    "latitude": "string",
    "longitude": "string",
    "ev_type": "string",
    "light_cond": "string",
    "vis_sm": "double",
    "wind_vel_kts": "double",
    "wx_temp": "double",
    "ev_highest_injury": "string",
    "inj_tot_t": "double",
}
RAW_EVENTS_SCHEMA = EVENTS_SCHEMA | {
    "apt_name": "string",
    "changed_at": "timestamp_ntz",
}
EVENT_UPDATES_SCHEMA = {
    "update_id": "bigint",
    "sent_at": "timestamp_ntz",
} | RAW_EVENTS_SCHEMA

AIRCRAFT_DETAILS_SCHEMA = {
    "acft_make": "string",
    "acft_model": "string",
    "damage": "string",
    "num_eng": "double",
    "acft_year": "string",
    "total_seats": "string",
}
AIRCRAFT_SCHEMA = {"row_no": "bigint", "ev_id": "string"} | AIRCRAFT_DETAILS_SCHEMA
RAW_AIRCRAFT_SCHEMA = AIRCRAFT_SCHEMA | {"regis_no": "string", "oper_name": "string"}
RAW_INJURY_SCHEMA = {
    "ev_id": "string",
    "injury_level": "string",
    "inj_person_count": "string",
}
RAW_NARRATIVES_SCHEMA = {"ev_id": "string", "narr_cause": "string"}

MASTER_SCHEMA = {
    "ev_id": "string",
    "ev_date": "timestamp_ntz",
    "ev_time": "string",
    "ev_type": "string",
    "ev_city": "string",
    "ev_country": "string",
    "latitude": "double",
    "longitude": "double",
    "light_cond": "string",
    "vis_sm": "double",
    "wind_vel_kts": "double",
    "wx_temp": "double",
    "ev_highest_injury": "string",
    "inj_tot_t": "double",
    "acft_make": "string",
    "acft_model": "string",
    "damage": "string",
    "num_eng": "double",
    "acft_year": "double",
    "total_seats": "double",
    "inj_total": "bigint",
    "narr_cause": "string",
}
RECORDS_SCHEMA = {"record_no": "bigint"} | MASTER_SCHEMA

TABLE_SCHEMAS = {
    "raw_events": RAW_EVENTS_SCHEMA,
    "raw_aircraft": RAW_AIRCRAFT_SCHEMA,
    "raw_injury": RAW_INJURY_SCHEMA,
    "raw_narratives": RAW_NARRATIVES_SCHEMA,
    "event_updates": EVENT_UPDATES_SCHEMA,
    "accident_records": RECORDS_SCHEMA,
    "stop_words": {"word": "string", "list_name": "string"},
}
SOURCE_TABLES = ("raw_events", "raw_aircraft", "raw_injury", "raw_narratives")

# Cleaning.

EVENT_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")
MIN_EVENT_DATE = "1980-01-01"
MISSING_NARRATIVE = "missing"

# Light condition by minute of day, as (start, exclusive end, label); other minutes are night.
LIGHT_BANDS = ((240, 360, "DUSK"), (360, 1080, "DAYL"), (1080, 1200, "DUSK"))
NIGHT = "NITE"

# Maximum plausible visibility (miles), seat count, wind speed (knots) and temperature (°F).
OUTLIER_CAPS = {"vis_sm": 100, "total_seats": 600, "wind_vel_kts": 120, "wx_temp": 100}
# The study's regression uses a stricter wind speed cap and no temperature cap.
REGRESSION_CAPS = {"vis_sm": 100, "total_seats": 600, "wind_vel_kts": 100}

# Analyses.

NUMERIC_COLUMNS = (
    "vis_sm",
    "wind_vel_kts",
    "wx_temp",
    "latitude",
    "longitude",
    "num_eng",
    "acft_year",
    "total_seats",
    "inj_total",
    "inj_tot_t",
)
WEATHER_FEATURES = ("vis_sm", "wind_vel_kts", "wx_temp")
AIRCRAFT_FEATURES = ("num_eng", "total_seats", "acft_year")
REGRESSION_FEATURES = WEATHER_FEATURES + AIRCRAFT_FEATURES
CATEGORICAL_FEATURES = ("light_cond", "damage", "acft_make", "ev_country")
CATEGORICAL_COLUMNS = (*CATEGORICAL_FEATURES, "ev_type")
LOCATION_COLUMNS = ("latitude", "longitude")
LOCATION_AND_AGE_COLUMNS = (*LOCATION_COLUMNS, "aircraft_age")

# Editorial notes and boilerplate to strip from cause narratives. Order matters, since an earlier
# pattern may consume the start of a later one.
BOILERPLATE_PATTERNS = (
    r"\*this report was modified on[^\n]*\*",
    r"""member [a-z0-9 .'"-]+ did not approve[^\n]*""",
    r"contribut(ing|ed)? (to the|to|were|was|factors? (in)? the accident( were)?)",
    r"contributing factor was",
    r"contributing factors were",
    r"a factor (in|was)",
    r"also causal (was|were)",
    r"the probable cause of this accident is [^.\n]+",
    r"the reason for this occurrence was [^.\n]+",
    r"causing the accident[^.\n]*",
)
# Text normalization rules, as (pattern, replacement, substring present in every match).
NORMALIZATION_RULES = (
    (r"\bfor undetermined reasons\b", " undetermined ", "undetermined"),
    (r"(\w)'s\b", "$1", "'s"),
    (r"\bno\.\s*([0-9]+)\b", "no $1", "no."),
)
