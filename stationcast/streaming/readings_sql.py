"""DuckDB SQL for the final tables of ``readings``."""

# Matches the streaming result only if snapshots arrive in id order, or all in one micro-batch.
STREAM_DEDUP_SQL = """
SELECT station_id, date_trunc('minute', date) AS slot, id, parking_bike_tot_cnt
FROM bike_snapshots WHERE station_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, slot ORDER BY id) = 1
"""

STREAM_LATEST_STATUS_SQL = """
SELECT station_id, station_lat, station_lon, id, date, rack_tot_cnt, parking_bike_tot_cnt, shared
FROM bike_snapshots JOIN stations USING (station_id) WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date DESC, id DESC) = 1
"""
