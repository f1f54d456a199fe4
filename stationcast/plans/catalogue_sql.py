"""DuckDB SQL for the results of ``catalogue``."""

from stationcast.plans.ingest_sql import is_decimal, is_integer
from stationcast.schemas import STATIC_FEATURES, STATIONS

_STATION_COLUMNS = ", ".join(STATIONS.names)
_NUMBER_CHECKS = [
    is_decimal("station_lat", "DOUBLE"),
    is_decimal("station_lon", "DOUBLE"),
    *map(is_integer, STATIC_FEATURES),
]
_COLUMNS_FROM_HEADER = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in STATIONS.names
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast({c.name} AS {c.dataType.simpleString()}) AS {c.name}" for c in STATIONS
)

_RECORDS_CTE = rf"""
lines AS (
    SELECT file_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS parts FROM station_files)
),
split AS (
    SELECT *, [if(regexp_full_match(x, '"([^"]|"")*"'), replace(x[2:-2], '""', '"'), x)
               FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
),
bound AS (
    SELECT file_id, line_no, fields, header, {_COLUMNS_FROM_HEADER}
    FROM split JOIN (SELECT file_id, fields AS header FROM split WHERE line_no = 1) USING (file_id)
    WHERE line_no > 1 AND line <> ''
),
checked AS (
    SELECT *,
           CASE WHEN NOT list_has_all(header, {STATIONS.names}) THEN 'header'
                WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN station_id IS NULL THEN 'missing_id'
                WHEN length(station_id) > 50 OR length(station_name) > 50 THEN 'too_long'
                WHEN NOT ({" AND ".join(_NUMBER_CHECKS)}) THEN 'bad_number'
           END AS reason
    FROM bound
),
valid AS (
    SELECT file_id, line_no, {_TYPED_COLUMNS}, station_id IN (SELECT station_id FROM stations) AS known,
           row_number() OVER (PARTITION BY station_id ORDER BY file_id, line_no) = 1 AS is_first,
           row_number() OVER (PARTITION BY station_id ORDER BY file_id DESC, line_no DESC) = 1 AS is_last
    FROM checked WHERE reason IS NULL
)"""

_REKEY_LINKS_CTE = """
links AS (
    SELECT change_id, station_id, new_station_id FROM station_changes
    WHERE kind = 'rekey' AND new_station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY change_id DESC) = 1
)"""

_REKEY_REQUESTS_CTE = f"""{_REKEY_LINKS_CTE},
requests AS (
    SELECT change_id, station_id, new_station_id,
           CASE WHEN new_station_id IS NULL THEN 'no_new_id'
                WHEN change_id NOT IN (SELECT change_id FROM links) THEN 'superseded'
                WHEN station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station'
                WHEN length(new_station_id) > 50 THEN 'too_long'
                WHEN (SELECT count(*) FROM links l WHERE l.new_station_id = c.new_station_id) > 1 THEN 'contested'
                WHEN new_station_id IN (SELECT station_id FROM stations) THEN 'taken'
           END AS reason
    FROM station_changes c WHERE kind = 'rekey'
)"""

LOAD_STATIONS_SQL = f"WITH {_RECORDS_CTE} SELECT {_STATION_COLUMNS} FROM valid WHERE is_first AND NOT known"

VALIDATE_STATION_FILES_SQL = f"""
WITH {_RECORDS_CTE}
SELECT file_id, line_no, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, line_no, if(known, 'known_id', 'repeated_id') FROM valid WHERE known OR NOT is_first
"""

UPSERT_STATIONS_SQL = f"""
WITH {_RECORDS_CTE},
latest AS (SELECT {_STATION_COLUMNS} FROM valid WHERE is_last),
changed AS (FROM latest EXCEPT FROM stations)
SELECT *, if(station_id IN (SELECT station_id FROM stations), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stations ANTI JOIN changed USING (station_id)
"""

VALIDATE_REKEYS_SQL = (
    f"WITH {_REKEY_REQUESTS_CTE} SELECT * FROM requests WHERE reason IS NOT NULL"
)

REKEY_STATIONS_SQL = f"""
WITH {_REKEY_REQUESTS_CTE},
applied AS (SELECT station_id, new_station_id FROM requests WHERE reason IS NULL),
catalogue AS (
    SELECT station_id AS old_id, coalesce(new_station_id, station_id) AS new_id
    FROM stations LEFT JOIN applied USING (station_id)
),
rewritten AS (
    SELECT id, coalesce(new_station_id, station_id) AS new_id FROM bike_snapshots LEFT JOIN applied USING (station_id)
)
SELECT old_id AS old_station_id, new_id AS station_id, count(id) AS snapshots, min(id) AS first_id
FROM catalogue LEFT JOIN rewritten USING (new_id) GROUP BY ALL
"""

# Recurse backwards from the terminal id of each chain, so the traversal never enters a cycle.
RESOLVE_STATION_ID_CHAINS_SQL = f"""
WITH RECURSIVE {_REKEY_LINKS_CTE},
ends AS (
    SELECT station_id, new_station_id AS final_station_id, 1 AS hops
    FROM links WHERE new_station_id NOT IN (SELECT station_id FROM links)
    UNION ALL
    SELECT links.station_id, final_station_id, hops + 1 FROM links JOIN ends ON links.new_station_id = ends.station_id
)
SELECT station_id, final_station_id, hops, count(id) AS snapshots
FROM links LEFT JOIN ends USING (station_id) LEFT JOIN bike_snapshots USING (station_id) GROUP BY ALL
"""

DELETE_STATIONS_SQL = """
SELECT station_id,
       CASE WHEN station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown'
            WHEN count(id) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       count(id) AS snapshots
FROM (SELECT DISTINCT station_id FROM station_changes WHERE kind = 'delete')
LEFT JOIN bike_snapshots USING (station_id) GROUP BY station_id
"""
