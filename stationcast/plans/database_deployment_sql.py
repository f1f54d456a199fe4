"""DuckDB SQL for the rows that ``database_deploy`` loads into an empty database."""

DATABASE_DEPLOY_SQL = """
WITH catalogue AS (
    FROM stations
    WHERE (length(station_id) <= 50 AND length(station_name) <= 50
           AND isfinite(station_lat) AND isfinite(station_lon)) IS NOT FALSE
)
SELECT table_name, id::INT AS id, station_id, station_lat, station_lon, station_name, mt1, cs2, sc4, ac5, sw8, ct1,
       date, rack_tot_cnt, parking_bike_tot_cnt, shared, main, temp, feels_like, wind_speed
FROM (
    SELECT 'distance' AS table_name, * FROM catalogue
    UNION ALL BY NAME
    SELECT 'bike' AS table_name, * REPLACE (row_number() OVER (ORDER BY id) AS id) FROM bike_snapshots
    WHERE station_id IS NULL OR station_id IN (SELECT station_id FROM catalogue)
    UNION ALL BY NAME
    SELECT 'weather' AS table_name, * REPLACE (row_number() OVER (ORDER BY id) AS id) FROM weather
    WHERE (length(main) <= 30 AND isfinite(temp) AND isfinite(feels_like) AND isfinite(wind_speed)) IS NOT FALSE
)
"""
