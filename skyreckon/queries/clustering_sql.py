"""DuckDB SQL equivalents of the non-iterative clustering queries."""

_RECORDS_WITH_COORDINATES = """(
    SELECT *, CASE WHEN longitude < -110 THEN 0 WHEN longitude < -90 THEN 1
        WHEN longitude < 0 THEN 2 ELSE 3 END AS band
    FROM accident_records WHERE isfinite(latitude) AND isfinite(longitude))"""


def _centroids_sql(group: str) -> str:
    return f"""
    SELECT {group}, avg(latitude) AS centroid_latitude, avg(longitude) AS centroid_longitude,
        count(*) AS records
    FROM {_RECORDS_WITH_COORDINATES} WHERE {group} IS NOT NULL GROUP BY {group}"""


def _nearest_centroid_sql(group: str, output_column: str) -> str:
    return f"""
    SELECT record_no, r.{group}, c.{group} AS {output_column}, centroid_latitude, centroid_longitude
    FROM {_RECORDS_WITH_COORDINATES} r LEFT JOIN LATERAL (
        SELECT * FROM ({_centroids_sql(group)})
        ORDER BY pow(r.latitude - centroid_latitude, 2) + pow(r.longitude - centroid_longitude, 2),
            {group}
        LIMIT 1
    ) c ON true"""


COUNTRY_CENTROIDS = _centroids_sql("ev_country")

NEAREST_COUNTRY_CENTROID = _nearest_centroid_sql("ev_country", "nearest_country")

NEAREST_BAND_CENTROID = _nearest_centroid_sql("band", "nearest_band")
