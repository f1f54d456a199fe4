"""DuckDB SQL for the ``models`` output columns that do not depend on the trained trees, at the default as-of time."""

from stationcast.plans.availability_sql import MINUTE_COUNTS_SQL
from stationcast.plans.features_sql import MINMAX_TRANSFORM_SQL

HOLDOUT_LABELS_SQL = f"SELECT station_id, is_test, label FROM ({MINMAX_TRANSFORM_SQL})"

BACKTEST_BASELINES_SQL = f"""
WITH counts AS ({MINUTE_COUNTS_SQL}),
actuals AS (SELECT *, slot - INTERVAL 29 MINUTE AS time FROM counts WHERE slot::TIME = '18:30')
SELECT time, count(*) AS stations, stddev_pop(a.bikes) AS actual_stddev,
       sqrt(avg((coalesce(b.bikes, 0) - a.bikes) ** 2)) AS last_value_rmse
FROM actuals a LEFT JOIN counts b ON b.station_id = a.station_id AND b.slot = a.slot - INTERVAL 30 MINUTE
WHERE time >= (SELECT min(date) + INTERVAL 4 DAY FROM bike_snapshots)
  AND EXISTS (
      FROM bike_snapshots s
      WHERE s.station_id = a.station_id AND minute(date) IN (0, 30) AND date BETWEEN time - INTERVAL 4 DAY AND time
  )
GROUP BY ALL
"""

HOURLY_TARGETS_SQL = f"""
WITH counts AS (FROM ({MINUTE_COUNTS_SQL}) WHERE minute(slot) = 0)
SELECT a.station_id, a.slot AS target_time, a.bikes AS label, b.bikes AS last_value
FROM counts a JOIN counts b ON a.station_id = b.station_id AND b.slot = a.slot - INTERVAL 1 HOUR
WHERE a.slot >= TIMESTAMP '2024-05-13 00:00:00'
"""
