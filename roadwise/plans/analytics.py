"""Named analytical queries over the warehouse rows (``accident_rows``).

Each function takes a session and the folder holding the input tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL over views
named after the tables; the tests run them on DuckDB and compare. Percentages in SQL
use ``((20000 * k + n) // (2 * n)) / 100.0``, the exact half-up rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwise.operators import analytics as A
from roadwise.operators import profile as P
from roadwise.operators.weather import WEATHER_COLUMNS, fill_from_station
from roadwise.sources.tables import accident_rows

_PCT = "((20000 * count_if(severity >= 3) + count(*)) // (2 * count(*))) / 100.0"


def road_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and high-severity share for each road-feature flag that is ever true."""
    return A.road_feature_impact(accident_rows(spark, data_dir))


def _flag_union_sql() -> str:
    from roadwise.schema import FLAG_COLUMNS

    return " UNION ALL ".join(
        f"SELECT '{f}' AS road_feature, severity FROM accident_rows WHERE {f}" for f in FLAG_COLUMNS
    )


ROAD_FEATURE_IMPACT_SQL = f"""
SELECT road_feature, count(*) AS accident_count, {_PCT} AS high_severity_pct
FROM ({_flag_union_sql()}) t
GROUP BY road_feature
ORDER BY accident_count DESC, road_feature
"""


def wind_speed_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and high-severity share per wind-speed band."""
    return A.wind_speed_severity(accident_rows(spark, data_dir))


WIND_SPEED_SEVERITY_SQL = f"""
SELECT bucket, count(*) AS accident_count, {_PCT} AS high_severity_pct FROM (
  SELECT CASE WHEN wind_speed_mph < 5 THEN '1: 0-5 mph (Calm)'
              WHEN wind_speed_mph < 15 THEN '2: 5-15 mph (Light)'
              WHEN wind_speed_mph < 25 THEN '3: 15-25 mph (Moderate)'
              WHEN wind_speed_mph < 35 THEN '4: 25-35 mph (Strong)'
              ELSE '5: 35+ mph (Very Strong)' END AS bucket, severity
  FROM accident_rows WHERE wind_speed_mph IS NOT NULL) t
GROUP BY bucket ORDER BY bucket
"""


def visibility_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and high-severity share per visibility band."""
    return A.visibility_severity(accident_rows(spark, data_dir))


VISIBILITY_SEVERITY_SQL = f"""
SELECT bucket, count(*) AS accident_count, {_PCT} AS high_severity_pct FROM (
  SELECT CASE WHEN visibility_mi < 1 THEN '1: 0-1 mi (Near Zero)'
              WHEN visibility_mi < 3 THEN '2: 1-3 mi (Low)'
              WHEN visibility_mi < 7 THEN '3: 3-7 mi (Moderate)'
              WHEN visibility_mi < 10 THEN '4: 7-10 mi (Good)'
              ELSE '5: 10+ mi (Clear)' END AS bucket, severity
  FROM accident_rows WHERE visibility_mi IS NOT NULL) t
GROUP BY bucket ORDER BY bucket
"""


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (city, state) pairs with the most accidents."""
    return A.top_cities(accident_rows(spark, data_dir), k=10)


TOP_CITIES_SQL = """
SELECT city, state, count(*) AS accident_count FROM accident_rows
WHERE city IS NOT NULL GROUP BY city, state
ORDER BY accident_count DESC, city, state NULLS FIRST LIMIT 10
"""


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per hour of the wall-clock start time."""
    return A.hourly_counts(accident_rows(spark, data_dir))


HOURLY_COUNTS_SQL = """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS accident_count
FROM accident_rows WHERE start_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def top_weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most frequent weather conditions seen in more than 100 accidents."""
    return A.top_weather_conditions(accident_rows(spark, data_dir), min_count=100, k=15)


TOP_WEATHER_CONDITIONS_SQL = f"""
SELECT weather_condition, count(*) AS accident_count, {_PCT} AS high_severity_pct
FROM accident_rows WHERE weather_condition IS NOT NULL GROUP BY weather_condition
HAVING count(*) > 100 ORDER BY accident_count DESC, weather_condition LIMIT 15
"""


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per severity and each severity's share of all accidents."""
    return A.severity_distribution(accident_rows(spark, data_dir))


SEVERITY_DISTRIBUTION_SQL = """
SELECT severity, n AS accident_count,
       ((20000 * n + t) // (2 * t)) / 100.0 AS percentage
FROM (SELECT severity, count(*) AS n, sum(count(*)) OVER () AS t FROM accident_rows GROUP BY severity)
ORDER BY severity
"""


def accident_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load check: the number of accident rows."""
    return A.row_count(accident_rows(spark, data_dir))


ACCIDENT_ROW_COUNT_SQL = "SELECT count(*) AS accidents_count FROM accident_rows"


def top_state_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per state for the five largest states."""
    return A.partition_counts(accident_rows(spark, data_dir), "state", 5)


TOP_STATE_PARTITIONS_SQL = """
SELECT state, count(*) AS row_count FROM accident_rows GROUP BY state
ORDER BY row_count DESC, state LIMIT 5
"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, columns and distinct states of the warehouse table."""
    return A.dataset_overview(accident_rows(spark, data_dir))


DATASET_OVERVIEW_SQL = """
SELECT count(*) AS record_count, 46 AS column_count, count(DISTINCT state) AS state_count
FROM accident_rows
"""


def high_severity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident count and high-severity share per state."""
    return A.high_severity_by(accident_rows(spark, data_dir), "state")


HIGH_SEVERITY_BY_STATE_SQL = f"""
SELECT state, count(*) AS accident_count, {_PCT} AS high_severity_pct
FROM accident_rows GROUP BY state ORDER BY accident_count DESC, state
"""


def high_severity_by_daylight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident count and high-severity share for day and night."""
    return A.high_severity_by(accident_rows(spark, data_dir), "sunrise_sunset")


HIGH_SEVERITY_BY_DAYLIGHT_SQL = f"""
SELECT sunrise_sunset, count(*) AS accident_count, {_PCT} AS high_severity_pct
FROM accident_rows GROUP BY sunrise_sunset ORDER BY accident_count DESC, sunrise_sunset NULLS FIRST
"""


def high_severity_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident count and high-severity share per reporting source."""
    return A.high_severity_by(accident_rows(spark, data_dir), "source")


HIGH_SEVERITY_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS accident_count, {_PCT} AS high_severity_pct
FROM accident_rows GROUP BY source ORDER BY accident_count DESC, source
"""


def state_share_of_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's accident count and percentage of all accidents."""
    return A.state_share_of_accidents(accident_rows(spark, data_dir))


STATE_SHARE_OF_ACCIDENTS_SQL = """
SELECT state, n AS accident_count, ((20000 * n + t) // (2 * t)) / 100.0 AS percentage
FROM (SELECT state, count(*) AS n, sum(count(*)) OVER () AS t FROM accident_rows GROUP BY state)
ORDER BY accident_count DESC, state
"""


def earliest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest accidents, as a sample check after a load."""
    return A.earliest_records(accident_rows(spark, data_dir), 5)


EARLIEST_RECORDS_SQL = """
SELECT id, source, severity, start_time, city, state FROM accident_rows
ORDER BY start_time NULLS LAST, id LIMIT 5
"""


def yearly_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per year and severity, with each severity's share of its year."""
    return A.yearly_severity_mix(accident_rows(spark, data_dir))


YEARLY_SEVERITY_MIX_SQL = """
SELECT year, severity, n AS accident_count, ((20000 * n + t) // (2 * t)) / 100.0 AS year_share
FROM (SELECT CAST(year(start_time) AS INTEGER) AS year, severity, count(*) AS n,
             sum(count(*)) OVER (PARTITION BY CAST(year(start_time) AS INTEGER)) AS t
      FROM accident_rows WHERE start_time IS NOT NULL GROUP BY 1, 2)
ORDER BY year, severity
"""


def severity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident count and high-severity share per hour of the day."""
    return A.severity_by_hour(accident_rows(spark, data_dir))


SEVERITY_BY_HOUR_SQL = f"""
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS accident_count, {_PCT} AS high_severity_pct
FROM accident_rows WHERE start_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def severity_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident count and high-severity share per day of the week, the weekly cycle."""
    return A.severity_by_weekday(accident_rows(spark, data_dir))


SEVERITY_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(start_time) AS INTEGER) AS weekday, dayname(start_time) AS weekday_name,
       count(*) AS accident_count, {_PCT} AS high_severity_pct
FROM accident_rows WHERE start_time IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""


def monthly_accident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per calendar month, the dashboard's trend line."""
    return A.monthly_accident_counts(accident_rows(spark, data_dir))


MONTHLY_ACCIDENT_COUNTS_SQL = """
SELECT strftime(start_time, '%Y-%m') AS month, count(*) AS accident_count
FROM accident_rows WHERE start_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def null_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null profile of the warehouse table, one row per column."""
    return P.null_counts_by_column(accident_rows(spark, data_dir))


def _null_counts_sql() -> str:
    from roadwise.schema import warehouse_columns

    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM accident_rows"
        for c in warehouse_columns()
    )


NULL_COUNTS_BY_COLUMN_SQL = _null_counts_sql()


def approx_distinct_cities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cities per state."""
    return P.distinct_count_by(accident_rows(spark, data_dir), "state", "city", "approx_cities")


# The distinct-city count is exact, which the estimate's tolerance allows.
APPROX_DISTINCT_CITIES_BY_STATE_SQL = """
SELECT state, CAST(count(DISTINCT city) AS DOUBLE) AS approx_cities FROM accident_rows GROUP BY state
"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of incident duration per severity."""
    return P.approx_duration_quantiles(accident_rows(spark, data_dir))


def duration_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident durations per state: rows, how many end before they start, and the
    approximate median in minutes, to compare clearance times between states."""
    return P.duration_by(accident_rows(spark, data_dir), "state")


def clearance_time_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and approximate median duration per weather condition, to see how weather
    slows clearance."""
    return P.clearance_time_by(accident_rows(spark, data_dir), "weather_condition")


def peak_open_incidents_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most incidents open at once in each state and when that began, to size
    emergency and clearance crews."""
    return A.peak_open(accident_rows(spark, data_dir), "state")


PEAK_OPEN_INCIDENTS_BY_STATE_SQL = """
WITH changes AS (
  SELECT state, start_time AS moment, 1 AS change FROM accident_rows WHERE end_time > start_time
  UNION ALL SELECT state, end_time, -1 FROM accident_rows WHERE end_time > start_time),
counts AS (
  SELECT state, moment, sum(sum(change)) OVER (PARTITION BY state ORDER BY moment) AS n
  FROM changes GROUP BY state, moment)
SELECT state, CAST(n AS BIGINT) AS peak_open, moment AS peak_start FROM counts
QUALIFY row_number() OVER (PARTITION BY state ORDER BY n DESC, moment) = 1
ORDER BY state
"""


def approx_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport weather stations on at least one per cent of accidents, with counts."""
    return P.frequent_values(accident_rows(spark, data_dir), "airport_code", 0.01, "est_count")


# Exact counts of the codes on at least one per cent of all rows.
APPROX_TOP_AIRPORTS_SQL = """
SELECT airport_code, CAST(n AS DOUBLE) AS est_count FROM (
  SELECT airport_code, count(*) AS n, sum(count(*)) OVER () AS total FROM accident_rows GROUP BY airport_code)
WHERE airport_code IS NOT NULL AND n >= 0.01 * total
ORDER BY est_count DESC, airport_code
"""


def fill_weather_from_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather of every accident, with gaps filled from the nearest reading of its station
    within three hours."""
    return fill_from_station(accident_rows(spark, data_dir))


def _fill_weather_sql() -> str:
    doubles = [c for c in WEATHER_COLUMNS if c not in ("wind_direction", "weather_condition")]
    known = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" if c in doubles else c for c in WEATHER_COLUMNS)
    order = "abs(epoch_us(r.weather_timestamp) - epoch_us(q.start_time)), r.weather_timestamp, r.id"
    near = ", ".join(f"first(r.{c} ORDER BY {order}) FILTER (r.{c} IS NOT NULL) AS {c}" for c in WEATHER_COLUMNS)
    values = ", ".join(f"coalesce(k.{c}, n.{c}) AS {c}" for c in WEATHER_COLUMNS)
    filled = " + ".join(f"(k.{c} IS NULL AND n.{c} IS NOT NULL)::INT" for c in WEATHER_COLUMNS)
    return f"""
WITH k AS (SELECT id, airport_code, start_time, weather_timestamp, {known} FROM accident_rows),
n AS (
  SELECT q.id, {near}
  FROM k q JOIN k r ON q.airport_code = r.airport_code AND q.id <> r.id
    AND r.weather_timestamp BETWEEN q.start_time - INTERVAL 3 HOUR AND q.start_time + INTERVAL 3 HOUR
  GROUP BY q.id)
SELECT k.id, {values}, {filled} AS filled
FROM k LEFT JOIN n ON k.id = n.id
"""


FILL_WEATHER_FROM_STATION_SQL = _fill_weather_sql()
