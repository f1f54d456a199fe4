"""DuckDB reference queries for the ``boards`` jobs at the default as-of time."""

from stationcast.plans.features_sql import CELLS_CTE

_CLOCK_LITERAL = "TIMESTAMP '2024-05-13 18:01:00'"

DUE_FORECASTS_CTE = """
bands(horizon, earliest, latest) AS (VALUES ('thirty', 29, 35), ('one', 58, 65), ('two', 118, 128)),
due AS (
    SELECT forecast_log.*, time + to_minutes(earliest) AS due_from, time + to_minutes(latest) AS due_until
    FROM forecast_log JOIN bands USING (horizon)
)"""

_AT_CLOCK_CTE = f"""{DUE_FORECASTS_CTE},
matured AS (SELECT station_id, horizon, result, time FROM due WHERE {_CLOCK_LITERAL} BETWEEN due_from AND due_until),
current AS (
    SELECT *, {_CLOCK_LITERAL} AS clock FROM bike_snapshots WHERE date BETWEEN {_CLOCK_LITERAL} - INTERVAL 6 MINUTE AND {_CLOCK_LITERAL}
)"""


def build_board_query(leading_columns: str = "") -> str:
    """Build the forecast-versus-actual board query for the snapshots in the ``current`` CTE, each as of its ``clock``."""
    return f"""
SELECT {leading_columns} s.station_id, station_lat, station_lon, parking_bike_tot_cnt AS now,
       a.result AS thirty, b.result AS one, c.result AS two, date_trunc('minute', clock + INTERVAL 1 MINUTE) AS time
FROM current s
JOIN stations ON stations.station_id = s.station_id
JOIN due a ON a.station_id = s.station_id AND a.horizon = 'thirty' AND clock BETWEEN a.due_from AND a.due_until
JOIN due b ON b.station_id = s.station_id AND b.horizon = 'one' AND clock BETWEEN b.due_from AND b.due_until
JOIN due c ON c.station_id = s.station_id AND c.horizon = 'two' AND clock BETWEEN c.due_from AND c.due_until
"""


RECENT_SNAPSHOTS_SQL = f"WITH {_AT_CLOCK_CTE} SELECT * EXCLUDE (clock) FROM current"

MATURED_FORECASTS_SQL = f"WITH {_AT_CLOCK_CTE} SELECT * FROM matured"

NOW_ALL_SQL = f"WITH {_AT_CLOCK_CTE} {build_board_query()}"

NOW_ALL_LATEST_SQL = f"""
WITH {_AT_CLOCK_CTE},
counts AS (SELECT station_id, first(parking_bike_tot_cnt ORDER BY date DESC, id DESC) AS now FROM current GROUP BY ALL),
latest AS (
    SELECT station_id, horizon, first(result ORDER BY time DESC, result DESC NULLS LAST) AS result
    FROM matured GROUP BY ALL
)
SELECT station_id, station_lat, station_lon, now, thirty, one, two, {_CLOCK_LITERAL} + INTERVAL 1 MINUTE AS time
FROM stations JOIN counts USING (station_id)
JOIN (SELECT station_id, result AS thirty FROM latest WHERE horizon = 'thirty') USING (station_id)
JOIN (SELECT station_id, result AS one FROM latest WHERE horizon = 'one') USING (station_id)
JOIN (SELECT station_id, result AS two FROM latest WHERE horizon = 'two') USING (station_id)
"""

NOW_ALL_BACKFILL_SQL = f"""
WITH {DUE_FORECASTS_CTE},
current AS (
    SELECT bike_snapshots.*, launch_id, launched_at AS clock
    FROM job_launches JOIN bike_snapshots ON date BETWEEN launched_at - INTERVAL 6 MINUTE AND launched_at
    WHERE job = 'board'
)
{build_board_query("launch_id,")}
"""

BOARD_DROPOUTS_SQL = f"""
WITH {_AT_CLOCK_CTE},
counts AS (
    SELECT station_id,
           (SELECT count(*) FROM current c WHERE c.station_id = s.station_id) AS snapshots,
           (SELECT count(*) FROM matured m WHERE m.station_id = s.station_id AND horizon = 'thirty') AS thirty_rows,
           (SELECT count(*) FROM matured m WHERE m.station_id = s.station_id AND horizon = 'one') AS one_rows,
           (SELECT count(*) FROM matured m WHERE m.station_id = s.station_id AND horizon = 'two') AS two_rows
    FROM stations s
)
SELECT *, snapshots * thirty_rows * one_rows * two_rows AS board_rows FROM counts WHERE board_rows <> 1
"""

PREDICT_ALL_LAST_VALUE_SQL = f"""
WITH {CELLS_CTE},
newest AS (SELECT horizon, station_id, coalesce(bikes, 0) AS bikes FROM cells WHERE is_newest)
SELECT station_id, station_lat, station_lon, two AS now, thirty, one, two, {_CLOCK_LITERAL} AS time
FROM stations
JOIN (SELECT station_id, bikes AS thirty FROM newest WHERE horizon = 'thirty') USING (station_id)
JOIN (SELECT station_id, bikes AS one FROM newest WHERE horizon = 'one') USING (station_id)
JOIN (SELECT station_id, bikes AS two FROM newest WHERE horizon = 'two') USING (station_id)
"""

PREDICT_ALL_FROM_LOG_SQL = """
WITH runs AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, time) AS slot
    FROM (SELECT station_id, time, result AS thirty FROM forecast_log WHERE horizon = 'thirty')
    JOIN (SELECT station_id, time, result AS one FROM forecast_log WHERE horizon = 'one') USING (station_id, time)
    JOIN (SELECT station_id, time, result AS two FROM forecast_log WHERE horizon = 'two') USING (station_id, time)
),
polls AS (
    SELECT station_id, date_trunc('minute', date) AS slot, first(parking_bike_tot_cnt ORDER BY id) AS bikes
    FROM bike_snapshots GROUP BY ALL
)
SELECT station_id, station_lat, station_lon, coalesce(bikes, 0) AS now, thirty, one, two, time
FROM runs JOIN stations USING (station_id) LEFT JOIN polls USING (station_id, slot)
"""
