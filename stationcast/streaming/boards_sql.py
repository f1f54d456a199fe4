"""DuckDB SQL for the final tables of ``stream_now_board`` and ``stream_live_board``."""

from stationcast.plans.boards_sql import DUE_FORECASTS_CTE, build_board_query

STREAM_NOW_BOARD_SQL = f"""
WITH {DUE_FORECASTS_CTE},
current AS (SELECT *, id AS snapshot_id, date AS clock FROM bike_snapshots)
{build_board_query("snapshot_id,")}
"""

# Once all data has arrived, the result is independent of arrival order.
STREAM_LIVE_BOARD_SQL = STREAM_NOW_BOARD_SQL
