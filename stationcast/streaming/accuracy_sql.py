"""DuckDB SQL for the final table of ``accuracy``."""

from stationcast.plans.boards_sql import DUE_FORECASTS_CTE

STREAM_FORECAST_ACCURACY_SQL = f"""
WITH {DUE_FORECASTS_CTE},
errors AS (
    SELECT horizon, date, result::DOUBLE - parking_bike_tot_cnt AS error
    FROM due JOIN bike_snapshots USING (station_id) WHERE date BETWEEN due_from AND due_until
)
SELECT horizon, date_trunc('hour', date) AS hour_start, count(*) AS pairs, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM errors WHERE error IS NOT NULL GROUP BY ALL
"""
