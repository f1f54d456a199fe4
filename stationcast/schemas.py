"""Schemas of the input and warehouse tables.

Timestamps have no time zone and hold UTC+9 local time, except ``fetched_at``, which holds UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()

# The forecast target: the number of parked bikes.
BIKE_COUNT_COLUMN = "parking_bike_tot_cnt"
# Value columns of a station reading.
READING_COLUMNS = ("rack_tot_cnt", BIKE_COUNT_COLUMN, "shared")
# Static features of a station's surroundings, in model input order.
STATIC_FEATURES = ("mt1", "cs2", "sc4", "ac5", "sw8", "ct1")
# Numeric columns of a weather observation.
WEATHER_MEASURES = ("temp", "feels_like", "wind_speed")

# Maximum string lengths, in characters, that the tables accept.
MAX_STATION_TEXT_LENGTH = 50
MAX_CONDITION_TEXT_LENGTH = 30


def columns(*schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by one field per keyword argument."""
    extra_fields = [
        StructField(name, data_type) for name, data_type in column_types.items()
    ]
    return StructType([field for schema in schemas for field in schema] + extra_fields)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` by name and cast them to the schema's types."""
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


POSITION = columns(station_id=TEXT, station_lat=DOUBLE, station_lon=DOUBLE)
STATIONS = columns(POSITION, station_name=TEXT, **dict.fromkeys(STATIC_FEATURES, INT))
READING_VALUES = columns(**dict.fromkeys(READING_COLUMNS, INT))
SNAPSHOTS = columns(columns(id=LONG), READING_VALUES, station_id=TEXT, date=TIME)
WEATHER = columns(
    id=LONG, date=TIME, main=TEXT, **dict.fromkeys(WEATHER_MEASURES, FLOAT)
)
WEATHER_HISTORY = columns(
    date=TIME,
    main=INT,
    **dict.fromkeys(WEATHER_MEASURES, FLOAT),
    date_only=DATE,
    time_only=TEXT,
)

# ``time`` is the minute the forecast was issued, not its target minute.
FORECASTS = columns(station_id=TEXT, horizon=TEXT, result=INT, time=TIME)
MODEL_METRICS = columns(
    horizon=TEXT,
    time=TIME,
    stations=LONG,
    train_score=DOUBLE,
    test_score=DOUBLE,
    mse=DOUBLE,
    rmse=DOUBLE,
    mae=DOUBLE,
)
BOARD = columns(POSITION, now=INT, thirty=INT, one=INT, two=INT, time=TIME)
BOARD_BY_LAUNCH = columns(columns(launch_id=LONG), BOARD)
BOARD_BY_SNAPSHOT = columns(columns(snapshot_id=LONG), BOARD)

# Tables derived from the snapshots. A ``slot`` is a timestamp truncated to the minute.
STATION_MINUTE = columns(station_id=TEXT, slot=TIME)
STATION_MINUTES = columns(STATION_MINUTE, READING_VALUES, origin=TEXT)
FIRST_READINGS = columns(STATION_MINUTE, id=LONG, parking_bike_tot_cnt=INT)
LATEST_STATUS = columns(POSITION, columns(id=LONG, date=TIME), READING_VALUES)
COUNTS = columns(station_id=TEXT, date=TIME, parking_bike_tot_cnt=INT)
ERROR_SUMS = columns(
    pairs=LONG, error_sum=DOUBLE, absolute_sum=DOUBLE, squared_sum=DOUBLE
)
HOURLY_ERRORS = columns(
    columns(horizon=TEXT, hour_start=TIME),
    ERROR_SUMS,
    bias=DOUBLE,
    mae=DOUBLE,
    rmse=DOUBLE,
)

# Lineage keys that identify a row's source: a response, a status page entry, or a line of a file.
RESPONSE_KEY = columns(response_id=LONG)
ENTRY_KEY = columns(RESPONSE_KEY, position=INT)
LINE_KEY = columns(file_id=LONG, file_name=TEXT, line_no=INT)

# Responses parsed by ingest. ``occasion`` is the trigger: the response landed, or a station was added to the catalogue.
PROCESSED_RESPONSES = columns(RESPONSE_KEY, date=TIME, occasion=TEXT)

# State of a two-stream job: the files or batches it has consumed, by day, and the start of the hours still open.
PAIRED_SOURCES = columns(input=TEXT, source=TEXT, first=TIME, last=TIME)
OPEN_HOURS = columns(since=TIME, hot=ArrayType(TEXT))

# Merge progress: the highest snapshot id, the snapshot count, and the last batch that rewrote stored snapshots.
MERGE_WATERMARK = columns(snapshot_id=LONG, snapshots=LONG, rewrite=LONG)

# Validated input, with the rejection reason.
REJECTED_ENTRIES = columns(
    ENTRY_KEY, page=INT, station_id=TEXT, reason=TEXT, date=TIME, bad_values=TEXT
)
REJECTED_RESPONSES = columns(RESPONSE_KEY, date=TIME, reason=TEXT, payload=TEXT)
REJECTED_LINES = columns(LINE_KEY, line=TEXT, reason=TEXT)
REJECTED_ROWS = columns(table_name=TEXT, key=TEXT, reason=TEXT, content=TEXT)
REKEY_LOG = columns(change_id=LONG, station_id=TEXT, new_station_id=TEXT, reason=TEXT)

TEXT_FILES = columns(file_id=LONG, file_name=TEXT, content=TEXT)

# Schemas of the landing tables in the data directory, by table name.
LANDING_SCHEMAS = {
    "status_pages": columns(response_id=LONG, fetched_at=TIME, page=INT, payload=TEXT),
    "weather_responses": columns(response_id=LONG, fetched_at=TIME, payload=TEXT),
    "station_files": TEXT_FILES,
    "weather_files": TEXT_FILES,
    "station_changes": columns(
        change_id=LONG,
        kind=TEXT,
        station_id=TEXT,
        new_station_id=TEXT,
        requested_at=TIME,
    ),
    "job_launches": columns(launch_id=LONG, job=TEXT, launched_at=TIME),
    "bike_snapshots": SNAPSHOTS,
    "forecast_log": FORECASTS,
}
