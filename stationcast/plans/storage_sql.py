"""DuckDB SQL for the results of ``storage``."""

_POSITION_DDL = "station_id string, station_lat double, station_lon double"
_BOARD_DDL = (
    f"{_POSITION_DDL}, now int, thirty int, one int, two int, time timestamp_ntz"
)

# Maps each table name to its source table (if any) and column DDL.
_TABLE_DEFINITIONS = {
    "distance": (
        "stations",
        f"{_POSITION_DDL}, station_name string, mt1 int, cs2 int, sc4 int, ac5 int, sw8 int, ct1 int",
    ),
    "bike": (
        "bike_snapshots",
        "id bigint, rack_tot_cnt int, parking_bike_tot_cnt int, shared int, station_id string, date timestamp_ntz",
    ),
    "weather": (
        "weather",
        "id bigint, date timestamp_ntz, main string, temp float, feels_like float, wind_speed float",
    ),
    "predict_all": (None, _BOARD_DDL),
    "now_all": (None, _BOARD_DDL),
}

CREATE_TABLES_SQL = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position, '{data_type}' AS data_type,
       count(*) AS row_count, count(*) - count("{column}") AS null_count
FROM {source or f'(SELECT NULL AS "{column}" LIMIT 0)'}
"""
    for table, (source, columns) in _TABLE_DEFINITIONS.items()
    for position, (column, data_type) in enumerate(
        map(str.split, columns.split(", ")), start=1
    )
)

COMPACT_FORECAST_LOG_SQL = """
SELECT station_id, horizon, time, max(result) AS result, count(*) AS copies, count(DISTINCT result) AS distinct_results
FROM forecast_log GROUP BY station_id, horizon, time
"""
