"""DuckDB SQL for the validation checks of ``ingest``."""


def is_integer(text: str) -> str:
    """Return a SQL predicate that checks the expression ``text`` is null or parses as a 32-bit integer."""
    return f"({text} IS NULL OR regexp_full_match({text}, '[+-]?[0-9]+') AND try_cast({text} AS INT) IS NOT NULL)"


def is_decimal(text: str, sql_type: str) -> str:
    """Return a SQL predicate that checks the expression ``text`` is null or parses as a finite ``sql_type``."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"({text} IS NULL OR regexp_full_match({text}, '{pattern}') AND isfinite(try_cast({text} AS {sql_type})))"


ENTRIES_CTE = f"""
parsed_pages AS (
    SELECT response_id, page, date_trunc('second', fetched_at + INTERVAL 9 HOUR) AS date,
           if(json_valid(payload), payload, NULL) -> '$.rentBikeStatus.row' AS items,
           json_type(items) IS DISTINCT FROM 'ARRAY' AS bad_page
    FROM (SELECT DISTINCT * FROM status_pages)
),
entry_texts AS (
    SELECT response_id, page, date, position, item ->> 'stationId' AS station_id, item ->> 'rackTotCnt' AS racks,
           item ->> 'parkingBikeTotCnt' AS bikes, item ->> 'shared' AS share
    FROM (
        SELECT *, generate_subscripts(list, 1)::INT AS position, unnest(list) AS item
        FROM (SELECT response_id, page, date, items -> '$[*]' AS list FROM parsed_pages WHERE NOT bad_page)
    )
),
entries AS (
    SELECT response_id, position, page, date, station_id, try_cast(racks AS INT) AS rack_tot_cnt,
           try_cast(bikes AS INT) AS parking_bike_tot_cnt, try_cast(share AS INT) AS shared,
           CASE WHEN station_id IS NULL OR station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station'
                WHEN NOT ({is_integer("racks")} AND {is_integer("bikes")} AND {is_integer("share")}) THEN 'bad_count'
           END AS reason
    FROM entry_texts
)"""

OBSERVATIONS_CTE = f"""
response_texts AS (
    SELECT response_id, date_trunc('second', fetched_at + INTERVAL 9 HOUR) AS date,
           if(json_valid(payload), payload, NULL)::JSON AS document,
           document ->> '$.weather[0].main' AS main, document ->> '$.name' AS place,
           document ->> '$.main.temp' AS t, document ->> '$.main.feels_like' AS f, document ->> '$.wind.speed' AS w
    FROM (SELECT DISTINCT * FROM weather_responses)
),
observations AS (
    SELECT response_id, date, main, try_cast(t AS FLOAT) AS temp, try_cast(f AS FLOAT) AS feels_like,
           try_cast(w AS FLOAT) AS wind_speed, place,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_response'
                WHEN main IS NULL THEN 'no_condition'
                WHEN length(main) > 30 THEN 'too_long'
                WHEN NOT ({" AND ".join(is_decimal(text, "FLOAT") for text in "tfw")}) THEN 'bad_number'
           END AS reason
    FROM response_texts
)"""

VALIDATE_STATUS_PAGES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT response_id, position, page, station_id, reason FROM entries WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, 0, page, NULL, 'bad_page' FROM parsed_pages WHERE bad_page
"""

VALIDATE_WEATHER_RESPONSES_SQL = f"""
WITH {OBSERVATIONS_CTE} SELECT response_id, date, reason FROM observations WHERE reason IS NOT NULL
"""
