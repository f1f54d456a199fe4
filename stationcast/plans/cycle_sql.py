"""DuckDB SQL for the forecast-versus-actual board of ``cycle`` at its default ``as_of`` time."""

from stationcast.plans.boards_sql import DUE_FORECASTS_CTE, build_board_query
from stationcast.plans.ingest_sql import ENTRIES_CTE

NOW_BOARD_AFTER_INGEST_SQL = f"""
WITH {DUE_FORECASTS_CTE}, {ENTRIES_CTE},
enlarged AS (
    SELECT station_id, date, parking_bike_tot_cnt FROM bike_snapshots
    UNION ALL
    SELECT station_id, date, parking_bike_tot_cnt FROM entries WHERE reason IS NULL
),
current AS (
    SELECT *, TIMESTAMP '2024-05-13 18:21:00' AS clock
    FROM enlarged WHERE date BETWEEN clock - INTERVAL 6 MINUTE AND clock
)
{build_board_query()}
"""
