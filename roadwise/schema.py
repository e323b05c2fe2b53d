"""Record layout of the road-incident tables and the column roles used by the jobs.

Every accident table shares one 46-column record layout. The raw feed holds each value
as text, the landing files hold typed values with times as epoch milliseconds, and the
warehouse holds typed values with wall-clock times and ``state`` moved last.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 46 record columns, in file order.
RECORD_COLUMNS = [
    "id", "source", "severity", "start_time", "end_time", "start_lat", "start_lng",
    "end_lat", "end_lng", "distance_mi", "description", "street", "city", "county",
    "state", "zipcode", "country", "timezone", "airport_code", "weather_timestamp",
    "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi",
    "wind_direction", "wind_speed_mph", "precipitation_in", "weather_condition",
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
    "sunrise_sunset", "civil_twilight", "nautical_twilight", "astronomical_twilight",
]

# The 13 road-feature flags, in table order.
FLAG_COLUMNS = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
]

# Wall-clock time columns.
TIME_COLUMNS = ["start_time", "end_time", "weather_timestamp"]

# Coordinates and measures (double precision).
DOUBLE_COLUMNS = [
    "start_lat", "start_lng", "end_lat", "end_lng", "distance_mi", "temperature_f",
    "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi", "wind_speed_mph",
    "precipitation_in",
]

INT_COLUMNS = ["severity"]

# Feed bookkeeping columns that precede the record values in the raw feed.
FEED_META_COLUMNS = ["line_no", "file_name", "arrived_at"]

# Model input roles.
REQUIRED_COLUMNS = ["severity", "start_time", "start_lat", "start_lng"]
CATEGORICAL_COLUMNS = [
    "source", "timezone", "airport_code", "wind_direction", "weather_condition",
    "sunrise_sunset", "civil_twilight", "nautical_twilight", "astronomical_twilight", "state",
]
NUMERIC_COLUMNS = [
    "distance_mi", "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in",
    "visibility_mi", "wind_speed_mph", "precipitation_in",
]
TIME_FEATURE_COLUMNS = [
    "year_num", "month_sin", "month_cos", "day_sin", "day_cos", "hour_sin", "hour_cos",
]
POSITION_FEATURE_COLUMNS = ["ecef_x", "ecef_y", "ecef_z"]

# "High severity" means severity of at least this level.
HIGH_SEVERITY = 3


def _record_type(name: str, time_type: T.DataType) -> T.DataType:
    if name in FLAG_COLUMNS:
        return T.BooleanType()
    if name in TIME_COLUMNS:
        return time_type
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    return T.StringType()


def staging_schema() -> T.StructType:
    """Typed record layout in file order, times as wall-clock timestamps."""
    return T.StructType(
        [T.StructField(c, _record_type(c, T.TimestampNTZType()), True) for c in RECORD_COLUMNS]
    )


def landing_schema() -> T.StructType:
    """Landing record layout: file order, every field nullable, times as epoch milliseconds."""
    return T.StructType(
        [T.StructField(c, _record_type(c, T.LongType()), True) for c in RECORD_COLUMNS]
    )


def warehouse_columns() -> list[str]:
    """Record columns with the partition column ``state`` moved last."""
    return [c for c in RECORD_COLUMNS if c != "state"] + ["state"]


def warehouse_schema() -> T.StructType:
    by_name = {f.name: f for f in staging_schema().fields}
    return T.StructType([by_name[c] for c in warehouse_columns()])


def text_schema(columns: list[str] | None = None) -> T.StructType:
    """All-string schema, used to bind headed CSV files by position."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in (columns or RECORD_COLUMNS)])


def clean_schema() -> T.StructType:
    """Layout of the clean dataset: text values with the flags already parsed."""
    return T.StructType(
        [
            T.StructField(c, T.BooleanType() if c in FLAG_COLUMNS else T.StringType(), True)
            for c in RECORD_COLUMNS
        ]
    )
