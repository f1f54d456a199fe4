"""DuckDB SQL for the results of ``history``."""

from stationcast.plans.ingest_sql import ENTRIES_CTE, is_decimal, is_integer

_LINES_CTE = rf"""
lines AS (
    SELECT file_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, string_split(content, chr(10)) AS parts FROM weather_files)
),
fields AS (
    SELECT file_id, line_no, [nullif(x, '') FOR x IN string_split(line, ',')] AS f
    FROM lines WHERE line_no > 1 AND line <> ''
),
checked AS (
    SELECT *, try_cast(f[3] AS TIMESTAMP) AS date,
           CASE WHEN len(f) <> 9 THEN 'field_count'
                WHEN date IS NULL OR year(date) < 1
                  OR NOT regexp_full_match(f[3], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
                THEN 'bad_date'
                WHEN NOT ({is_integer("f[4]")} AND {" AND ".join(is_decimal(f"f[{i}]", "FLOAT") for i in (5, 6, 7))})
                THEN 'bad_number'
           END AS reason
    FROM fields
)"""

DEDUP_STATION_MINUTE_SQL = """
SELECT station_id, date_trunc('minute', date) AS slot, id, date, rack_tot_cnt, parking_bike_tot_cnt, shared,
       count(*) OVER (PARTITION BY station_id, slot) AS readings
FROM bike_snapshots WHERE station_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, slot ORDER BY id) = 1
"""

MERGE_POLLS_SQL = f"""
WITH {ENTRIES_CTE},
readings AS (
    SELECT station_id, date, rack_tot_cnt, parking_bike_tot_cnt, shared, 'stored' AS origin, [0, id] AS arrival
    FROM bike_snapshots WHERE station_id IS NOT NULL AND date IS NOT NULL
    UNION ALL
    SELECT station_id, date, rack_tot_cnt, parking_bike_tot_cnt, shared, 'feed', [1, response_id, position]
    FROM entries WHERE reason IS NULL
)
SELECT station_id, date_trunc('minute', date) AS slot, rack_tot_cnt, parking_bike_tot_cnt, shared, origin
FROM readings QUALIFY row_number() OVER (PARTITION BY station_id, slot ORDER BY arrival) = 1
"""

IMPORT_WEATHER_HISTORY_SQL = f"""
WITH {_LINES_CTE}
SELECT file_id, line_no, date, try_cast(f[4] AS INT) AS main, try_cast(f[5] AS FLOAT) AS temp,
       try_cast(f[6] AS FLOAT) AS feels_like, try_cast(f[7] AS FLOAT) AS wind_speed,
       date::DATE AS date_only, strftime(date, '%H:%M:%S.%f') AS time_only
FROM checked WHERE reason IS NULL
"""

VALIDATE_WEATHER_FILES_SQL = f"WITH {_LINES_CTE} SELECT file_id, line_no, reason FROM checked WHERE reason IS NOT NULL"

EXPORT_WEATHER_HISTORY_SQL = """
SELECT id, date, list_position(['Clear', 'Clouds', 'Rain', 'Drizzle', 'Thunderstorm', 'Snow', 'Mist'], main) AS main,
       temp, feels_like, wind_speed, date::DATE AS date_only, strftime(date, '%H:%M:%S.%f') AS time_only
FROM weather
"""
