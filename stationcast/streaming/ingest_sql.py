"""DuckDB SQL for the final tables of ``ingest``."""

from stationcast.plans.ingest_sql import ENTRIES_CTE, OBSERVATIONS_CTE

STREAM_BIKE_INGEST_SQL = f"""
WITH {ENTRIES_CTE}
SELECT response_id, position, rack_tot_cnt, parking_bike_tot_cnt, shared, station_id, date
FROM entries WHERE reason IS NULL
"""

STREAM_WEATHER_INGEST_SQL = f"WITH {OBSERVATIONS_CTE} SELECT * EXCLUDE (reason) FROM observations WHERE reason IS NULL"
