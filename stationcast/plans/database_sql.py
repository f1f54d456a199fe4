"""DuckDB SQL for the result of ``database_append_forecasts`` on an empty database."""

DATABASE_APPEND_FORECASTS_SQL = """
SELECT 'predict_' || horizon AS table_name, time, count(*) AS row_count, count(DISTINCT station_id) AS stations,
       sum(result)::BIGINT AS result_sum
FROM forecast_log WHERE horizon IN ('thirty', 'one', 'two') GROUP BY ALL
"""
