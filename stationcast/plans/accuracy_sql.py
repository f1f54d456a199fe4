"""DuckDB reference queries for the ``accuracy`` jobs."""

from stationcast.plans.boards_sql import DUE_FORECASTS_CTE

_PAIRS_CTE = f"""{DUE_FORECASTS_CTE},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS forecast FROM due WHERE result IS NOT NULL),
paired AS (
    SELECT forecast, station_id, horizon, time, date AS actual_date, parking_bike_tot_cnt AS actual,
           result::DOUBLE - parking_bike_tot_cnt AS error
    FROM numbered JOIN bike_snapshots USING (station_id)
    WHERE date BETWEEN due_from AND due_until AND parking_bike_tot_cnt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY forecast ORDER BY date, id) = 1
)"""

FORECAST_ACCURACY_SQL = f"""
WITH {_PAIRS_CTE}
SELECT horizon, time, count(*) AS pairs, avg(error) AS bias, avg(abs(error)) AS mae, avg(error * error) AS mse,
       sqrt(mse) AS rmse, if(min(actual) = max(actual), (mse = 0)::DOUBLE, 1 - mse / var_pop(actual)) AS r2
FROM paired GROUP BY horizon, time
"""

FORECAST_SKILL_SQL = f"""
WITH {_PAIRS_CTE},
compared AS (
    SELECT horizon, time, error, parking_bike_tot_cnt::DOUBLE - actual AS last_error
    FROM paired JOIN bike_snapshots USING (station_id)
    WHERE date BETWEEN time - INTERVAL 6 MINUTE AND time AND parking_bike_tot_cnt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY forecast ORDER BY date DESC, id DESC) = 1
)
SELECT horizon, hour(time)::INT AS issue_hour, count(*) AS pairs, sqrt(avg(error * error)) AS model_rmse,
       sqrt(avg(last_error * last_error)) AS last_value_rmse, count(*) FILTER (abs(error) < abs(last_error)) AS wins
FROM compared GROUP BY ALL
"""

WORST_FORECAST_STATIONS_SQL = f"""
WITH {_PAIRS_CTE},
errors AS (
    SELECT horizon, station_id, count(*) AS pairs, sum(abs(error)) / count(*) AS mae, avg(error) AS bias
    FROM paired GROUP BY ALL
)
SELECT horizon, (row_number() OVER (PARTITION BY horizon ORDER BY mae DESC, station_id))::INT AS rank,
       station_id, station_name, pairs, mae, bias
FROM errors JOIN stations USING (station_id) QUALIFY rank <= 20
"""

FORECAST_ERROR_BY_WEATHER_SQL = f"""
WITH {_PAIRS_CTE},
skies AS (
    SELECT actual_date, first(main ORDER BY date DESC, id DESC) AS main
    FROM (SELECT DISTINCT actual_date FROM paired)
    JOIN weather ON date BETWEEN actual_date - INTERVAL 30 MINUTE AND actual_date GROUP BY ALL
)
SELECT horizon, coalesce(main, 'unknown') AS condition, count(*) AS pairs, avg(error) AS bias,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM paired LEFT JOIN skies USING (actual_date) GROUP BY ALL
"""

APPROX_ERROR_QUANTILES_SQL = f"""
WITH {_PAIRS_CTE}
SELECT horizon, count(*) AS pairs, quantile_disc(abs(error), 0.5)::BIGINT AS p50,
       quantile_disc(abs(error), 0.9)::BIGINT AS p90, quantile_disc(abs(error), 0.99)::BIGINT AS p99
FROM paired GROUP BY ALL
"""

FORECAST_RANGE_AUDIT_SQL = """
WITH reports AS (
    SELECT station_id, date, arg_max(rack_tot_cnt, id) AS racks
    FROM bike_snapshots WHERE rack_tot_cnt IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT f.station_id, horizon, count(*) AS forecasts, count(*) FILTER (result < 0) AS below_zero,
       count(*) FILTER (result > racks) AS above_racks, count(*) FILTER (racks IS NULL) AS racks_unknown
FROM forecast_log f ASOF LEFT JOIN reports r ON f.station_id = r.station_id AND f.time >= r.date
WHERE result IS NOT NULL GROUP BY ALL
"""
