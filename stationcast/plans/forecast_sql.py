"""DuckDB SQL for the model-independent columns of the forward board, at the default ``as_of`` time."""

from stationcast.plans.boards_sql import PREDICT_ALL_LAST_VALUE_SQL

CURRENT_COUNTS_SQL = (
    f"SELECT * EXCLUDE (thirty, one, two) FROM ({PREDICT_ALL_LAST_VALUE_SQL})"
)
