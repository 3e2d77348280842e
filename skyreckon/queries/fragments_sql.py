"""Shared DuckDB SQL expressions and subqueries."""

from skyreckon import aviation
from skyreckon.sources.csv_files import MISSING_TOKENS

_WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]"


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_number(expr: str) -> str:
    return rf"regexp_full_match({trim_whitespace(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def parse_number(expr: str) -> str:
    return f"(CASE WHEN {is_number(expr)} THEN TRY_CAST({trim_whitespace(expr)} AS DOUBLE) END)"


def whole(expr: str) -> str:
    return f"TRY_CAST(trunc({parse_number(expr)}) AS BIGINT)"


def nan_to_null(expr: str) -> str:
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr}::DOUBLE END)"


def parse_timestamp(expr: str) -> str:
    return rf"""(CASE
        WHEN regexp_matches({expr}, '^0000|0000$') THEN NULL
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({expr}, '%Y-%m-%d')
        WHEN regexp_full_match({expr}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({expr}, '%m/%d/%Y')
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END)"""


def hhmm_to_minutes(expr: str) -> str:
    hhmm = whole(expr)
    return f"""(CASE WHEN {hhmm} = 2400 THEN 0
        WHEN {hhmm} BETWEEN 0 AND 2359 AND {hhmm} % 100 < 60 THEN {hhmm} // 100 * 60 + {hhmm} % 100 END)::INT"""


def time_to_minutes(expr: str) -> str:
    hour, minute = (
        f"TRY_CAST(split_part({trim_whitespace(expr)}, ':', {i}) AS INT)"
        for i in (1, 2)
    )
    return rf"""(CASE WHEN NOT regexp_full_match({trim_whitespace(expr)}, '\d+:\d+') THEN NULL
        WHEN {hour} = 24 AND {minute} = 0 THEN 0
        WHEN {hour} < 24 AND {minute} < 60 THEN {hour} * 60 + {minute} END)"""


def format_time(minutes: str) -> str:
    return f"printf('%02d:%02d', {minutes} // 60, {minutes} % 60)"


def impute_mean_minute(minutes: str) -> str:
    return f"coalesce({minutes}, round_even(avg({minutes}) OVER (), 0)::INT)"


def impute_light_condition(minutes: str) -> str:
    return f"""coalesce(light_cond, CASE WHEN {minutes} BETWEEN 360 AND 1079 THEN 'DAYL'
        WHEN {minutes} BETWEEN 240 AND 1199 THEN 'DUSK' WHEN {minutes} >= 0 THEN 'NITE' END)"""


def blank(expr: str) -> str:
    return f"coalesce({trim_whitespace(expr)} = '' OR lower({expr}) IN ('nan', 'none', 'na'), true)"


def _parse_degrees(expr: str, degree_digits: int, hemispheres: str) -> str:
    normalized = f"upper({trim_whitespace(expr)})"
    numeric_part = f"regexp_replace({normalized}, '[{hemispheres}]$', '')"
    return rf"""(if(suffix({normalized}, '{hemispheres[1]}'), -1, 1) * CASE
        WHEN regexp_full_match({numeric_part}, '\d{{{degree_digits + 4}}}') THEN left({numeric_part}, {degree_digits})::DOUBLE
            + substr({numeric_part}, {degree_digits + 1}, 2)::DOUBLE / 60 + right({numeric_part}, 2)::DOUBLE / 3600
        ELSE {parse_number(numeric_part)} END)"""


LATITUDE = _parse_degrees("latitude", 2, "NS")
LONGITUDE = _parse_degrees("longitude", 3, "EW")


def null_if_missing_token(expr: str) -> str:
    return f"(CASE WHEN {expr} NOT IN {MISSING_TOKENS} THEN {expr} END)"


def unpivot_values(
    columns=aviation.NUMERIC_COLUMNS, keep="ev_type", table="accident_records"
) -> str:
    """Build a subquery that unpivots ``columns`` into ``variable`` and ``value`` pairs."""
    selects = (
        f"SELECT {keep}, '{column}' AS variable, {nan_to_null(column)} AS value FROM {table}"
        for column in columns
    )
    return f"({union_all(selects)})"


def shape(statistic: str, min_count: int) -> str:
    """Build an expression for the bias-corrected sample skewness or kurtosis of the ``centred`` column."""
    return f"""CASE WHEN count(*) < {min_count} THEN NULL WHEN min(value) = max(value) THEN 0
        ELSE {statistic}(centred) END AS {statistic}"""
