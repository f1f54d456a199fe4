"""DuckDB SQL for the results of ``integrity``."""

_TABLE_KEYS = (
    ("stations", "station_id"),
    ("bike_snapshots", "id"),
    ("bike_snapshots", "station_id,date"),
    ("weather", "id"),
    ("weather", "date"),
    ("forecast_log", "station_id,horizon,time"),
)


def _build_not_null_condition(key: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in key.split(","))


KEY_VIOLATIONS_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{key}' AS key_columns, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM {table} WHERE NOT ({_build_not_null_condition(key)})) AS null_key_rows,
       count(*) FILTER (copies > 1) AS repeated_keys, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
FROM (SELECT count(*) AS copies FROM {table} WHERE {_build_not_null_condition(key)} GROUP BY {key})
""" for table, key in _TABLE_KEYS)

REPEATED_KEYS_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{key}' AS key_columns, concat_ws(',', {key}) AS key_value, count(*) AS copies
FROM {table} WHERE {_build_not_null_condition(key)} GROUP BY {key} HAVING copies > 1
""" for table, key in _TABLE_KEYS)

ORPHAN_SNAPSHOTS_SQL = """
SELECT id, station_id, date FROM bike_snapshots ANTI JOIN stations USING (station_id) WHERE station_id IS NOT NULL
"""

FORECAST_STATION_CHECK_SQL = """
SELECT station_id, horizon, station_id IN (SELECT station_id FROM stations) AS known, count(*) AS forecasts,
       min(time) AS first_time, max(time) AS last_time
FROM forecast_log GROUP BY station_id, horizon
"""
