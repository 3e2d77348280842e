"""DuckDB reference SQL for the chart queries."""

from skyreckon.aviation import NUMERIC_COLUMNS
from skyreckon.queries.fragments_sql import unpivot_values, nan_to_null, union_all


def _histograms_sql(variables) -> str:
    return f"""
    WITH cells AS (SELECT * FROM {unpivot_values(variables)} WHERE value IS NOT NULL),
    spans AS (
        SELECT variable, min(value) - 0.5 * (min(value) = max(value))::INT AS lo,
            max(value) + 0.5 * (min(value) = max(value))::INT AS hi, unnest(range(30))::INT AS bin
        FROM cells GROUP BY variable
    ),
    bins AS (
        SELECT variable, bin, lo + (hi - lo) * bin / 30 AS lower_edge,
            lo + (hi - lo) * (bin + 1) / 30 AS upper_edge
        FROM spans
    )
    SELECT *, (SELECT count(*) FROM cells WHERE variable = bins.variable AND value >= lower_edge
        AND (value < upper_edge OR bin = 29)) AS n
    FROM bins"""


def _box_stats_sql(variables, group: str) -> str:
    return f"""
    SELECT variable, {group}, count(*) AS n, q1, median(value) AS median, q3,
        least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
        count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS outliers_low,
        count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS outliers_high
    FROM (
        SELECT *, quantile_cont(value, 0.25) OVER box AS q1,
            quantile_cont(value, 0.75) OVER box AS q3
        FROM {unpivot_values(variables, group)} WHERE value IS NOT NULL AND {group} IS NOT NULL
        WINDOW box AS (PARTITION BY variable, {group})
    ) GROUP BY variable, {group}, q1, q3"""


def _ranked_labels_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name,
        (row_number() OVER (ORDER BY count(*) DESC, label))::INT AS slot, label, count(*) AS records
    FROM (SELECT coalesce({column}, '<NA>') AS label FROM accident_records) GROUP BY label"""


def _category_shares_sql(column: str) -> str:
    return f"""
    SELECT column_name, least(slot, 9) AS slot, if(slot > 8, 'Otros', label) AS label,
        sum(records)::BIGINT AS records,
        100 * sum(records) / (SELECT count(*) FROM accident_records) AS "percent"
    FROM ({_ranked_labels_sql(column)}) GROUP BY 1, 2, 3"""


def _marker_weight_sql(value_expr: str) -> str:
    min_expr = f"min({value_expr}) OVER ()"
    max_expr = f"max({value_expr}) OVER ()"
    return f"10 + coalesce(100 * ({value_expr} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0) AS weight"


MEASURE_HISTOGRAMS = _histograms_sql(NUMERIC_COLUMNS)

INJURY_HISTOGRAM = _histograms_sql(["inj_total"])

BOX_STATS_BY_TYPE = _box_stats_sql(NUMERIC_COLUMNS, "ev_type")

INJURY_BOXES_BY_DAMAGE = _box_stats_sql(["inj_total"], "damage")

RECORDS_OF_TOP_MAKES = """
WITH used AS (
    SELECT record_no, ev_id, acft_make, inj_total FROM accident_records
    WHERE acft_make IS NOT NULL AND inj_total IS NOT NULL
)
SELECT * FROM used
WHERE acft_make IN (SELECT acft_make FROM used GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 8)"""

INJURY_OUTLIERS_BY_MAKE = f"""
SELECT * EXCLUDE (q1, q3), q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT *, quantile_cont(inj_total, 0.25) OVER (PARTITION BY acft_make) AS q1,
        quantile_cont(inj_total, 0.75) OVER (PARTITION BY acft_make) AS q3
    FROM ({RECORDS_OF_TOP_MAKES})
) WHERE inj_total < lower_fence OR inj_total > upper_fence"""

TOP_MAKES = f"SELECT * FROM ({_ranked_labels_sql('acft_make')}) WHERE slot <= 10"

CATEGORY_SHARES = union_all(
    map(
        _category_shares_sql,
        "ev_type ev_country ev_city light_cond damage acft_make acft_model".split(),
    )
)

INJURY_LEVEL_SHARES = _category_shares_sql("ev_highest_injury")

EVENT_MAP = f"""
SELECT record_no, latitude, longitude, inj_total, {_marker_weight_sql("coalesce(inj_total, 0)")}
FROM accident_records WHERE {nan_to_null("(latitude + longitude)")} IS NOT NULL"""

EVENT_DENSITY_GRID = f"""
SELECT *, {_marker_weight_sql("inj_sum")} FROM (
    SELECT floor(latitude)::INT AS cell_latitude, floor(longitude)::INT AS cell_longitude,
        count(*) AS records, coalesce(sum(inj_total), 0)::BIGINT AS inj_sum
    FROM accident_records WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY 1, 2
)"""

VISIBILITY_AGAINST_WIND = f"""
SELECT record_no, vis_sm, wind_vel_kts FROM accident_records
WHERE {nan_to_null("(vis_sm + wind_vel_kts)")} IS NOT NULL"""

CHART_TABLES = union_all(
    [
        f"""SELECT 'histogram' AS chart, NULL::VARCHAR AS label, lower_edge AS x, upper_edge AS y,
            n::DOUBLE AS value FROM ({INJURY_HISTOGRAM})""",
        f"""SELECT 'box', ev_type, q1, q3, median FROM ({_box_stats_sql(["inj_total"], "ev_type")})
            ORDER BY n DESC, ev_type LIMIT 8""",
        f"SELECT 'makes', label, NULL, NULL, records FROM ({TOP_MAKES})",
        f"SELECT 'types', label, NULL, NULL, records FROM ({_category_shares_sql('ev_type')})",
        f"SELECT 'map', NULL, longitude, latitude, weight FROM ({EVENT_MAP})",
        f"SELECT 'weather', NULL, vis_sm, wind_vel_kts, NULL FROM ({VISIBILITY_AGAINST_WIND})",
        """SELECT 'years', NULL, year(ev_date), NULL, count(*) FROM accident_records
            WHERE ev_date IS NOT NULL GROUP BY year(ev_date)""",
    ]
)
