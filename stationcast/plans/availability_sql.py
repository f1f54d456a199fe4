"""DuckDB reference queries that compute exact results for the ``availability`` jobs."""

MINUTE_COUNTS_SQL = """
SELECT station_id, date_trunc('minute', date) AS slot, first(parking_bike_tot_cnt ORDER BY id) AS bikes
FROM bike_snapshots SEMI JOIN stations USING (station_id)
WHERE date IS NOT NULL GROUP BY ALL HAVING bikes IS NOT NULL
"""

STATION_HOURLY_PROFILE_SQL = f"""
WITH counts AS ({MINUTE_COUNTS_SQL})
SELECT station_id, isodow(slot) >= 6 AS is_weekend, hour(slot)::INT AS hour_of_day, count(*) AS readings,
       avg(bikes) AS mean_bikes, min(bikes) AS min_bikes, max(bikes) AS max_bikes, avg((bikes <= 0)::INT) AS empty_share
FROM counts GROUP BY ALL
"""

EMPTY_STATION_SPELLS_SQL = f"""
WITH counts AS ({MINUTE_COUNTS_SQL}),
numbered AS (
    SELECT *, lead(slot) OVER station AS next_slot,
           row_number() OVER station - row_number() OVER (PARTITION BY station_id, bikes <= 0 ORDER BY slot) AS run
    FROM counts WINDOW station AS (PARTITION BY station_id ORDER BY slot)
)
SELECT station_id, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS readings,
       last(next_slot ORDER BY slot) AS refilled_slot
FROM numbered WHERE bikes <= 0 GROUP BY station_id, run
"""

AVAILABILITY_WITH_WEATHER_SQL = f"""
WITH counts AS ({MINUTE_COUNTS_SQL}),
polls AS (
    SELECT slot, count(*) AS stations, sum(bikes)::BIGINT AS bikes, count(*) FILTER (bikes <= 0) AS empty_stations
    FROM counts GROUP BY ALL
)
SELECT polls.*, main, temp, feels_like, wind_speed
FROM polls LEFT JOIN weather ON date BETWEEN slot - INTERVAL 30 MINUTE AND slot
QUALIFY row_number() OVER (PARTITION BY slot ORDER BY date DESC, id DESC) = 1
"""

APPROX_COUNT_QUANTILES_SQL = """
SELECT station_id, count(*) AS readings, quantile_disc(parking_bike_tot_cnt, 0.1) AS p10,
       quantile_disc(parking_bike_tot_cnt, 0.5) AS p50, quantile_disc(parking_bike_tot_cnt, 0.9) AS p90
FROM bike_snapshots SEMI JOIN stations USING (station_id) WHERE parking_bike_tot_cnt IS NOT NULL GROUP BY ALL
"""

EXACT_REPORTING_STATIONS_SQL = """
SELECT period, date_trunc(period, date) AS period_start, count(*) AS row_count, count(DISTINCT station_id) AS stations
FROM (SELECT *, unnest(['hour', 'day']) AS period FROM bike_snapshots)
WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""
