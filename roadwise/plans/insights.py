"""Queries that look for patterns in the warehouse rows: dashboard cube, hotspots, combined
factors and forecasts. The ``*_SQL`` constants state the same results in plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwise.operators.cube import filter_cube
from roadwise.operators.factors import severe_combinations
from roadwise.operators.forecast import forecast_daily
from roadwise.operators.hotspots import hotspots
from roadwise.schema import FLAG_COLUMNS
from roadwise.sources.tables import accident_rows


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and high-severity shares for every combination of the dashboard's filters."""
    filters = {"year": F.year("start_time")} | {c: F.col(c) for c in ("state", "weather_condition", "sunrise_sunset")}
    return filter_cube(accident_rows(spark, data_dir), filters)


DASHBOARD_CUBE_SQL = """
WITH r AS (SELECT CAST(year(start_time) AS INTEGER) AS year, state, weather_condition, sunrise_sunset, severity FROM accident_rows)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(state) = 0 THEN 'state' END,
         CASE WHEN grouping(weather_condition) = 0 THEN 'weather_condition' END,
         CASE WHEN grouping(sunrise_sunset) = 0 THEN 'sunrise_sunset' END) AS grouped_by,
       year, state, weather_condition, sunrise_sunset, count(*) AS accident_count,
       ((20000 * count_if(severity >= 3) + count(*)) // (2 * count(*))) / 100.0 AS high_severity_pct
FROM r GROUP BY CUBE (year, state, weather_condition, sunrise_sunset) HAVING count(*) > 0
"""


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of a tenth of a degree with their accidents, and how far the accidents around them
    exceed chance."""
    return hotspots(accident_rows(spark, data_dir))


ACCIDENT_HOTSPOTS_SQL = """
WITH c AS (
  SELECT CAST(floor(start_lat * 10) AS INTEGER) AS cell_lat, CAST(floor(start_lng * 10) AS INTEGER) AS cell_lng, count(*) AS n
  FROM accident_rows WHERE start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180 GROUP BY 1, 2),
t AS (SELECT count(*)::DOUBLE AS n, avg(n) AS m, stddev_pop(n) AS s FROM c),
b AS (
  SELECT c.cell_lat, c.cell_lng, any_value(c.n) AS accident_count, CAST(sum(o.n) AS BIGINT) AS nearby_count, count(*)::DOUBLE AS w
  FROM c JOIN c o ON o.cell_lat BETWEEN c.cell_lat - 1 AND c.cell_lat + 1 AND o.cell_lng BETWEEN c.cell_lng - 1 AND c.cell_lng + 1
  GROUP BY 1, 2)
SELECT cell_lat, cell_lng, accident_count, nearby_count,
       (nearby_count - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z_score
FROM b, t
"""


def severity_factor_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of road, weather and light factors seen in at least one per cent of accidents, with
    how much more often those are severe."""
    return severe_combinations(accident_rows(spark, data_dir))


def _combinations_sql() -> str:
    flags = ", ".join(f"CASE WHEN {f} THEN '{f}' END" for f in FLAG_COLUMNS)
    return f"""
WITH RECURSIVE alike AS (
  SELECT list_sort(list_filter([{flags}, 'weather=' || weather_condition, 'daylight=' || sunrise_sunset,
    'visibility=' || CASE WHEN visibility_mi < 1 THEN '1: 0-1 mi (Near Zero)' WHEN visibility_mi < 3 THEN '2: 1-3 mi (Low)'
      WHEN visibility_mi < 7 THEN '3: 3-7 mi (Moderate)' WHEN visibility_mi < 10 THEN '4: 7-10 mi (Good)'
      WHEN visibility_mi IS NOT NULL THEN '5: 10+ mi (Clear)' END,
    'wind=' || CASE WHEN wind_speed_mph < 5 THEN '1: 0-5 mph (Calm)' WHEN wind_speed_mph < 15 THEN '2: 5-15 mph (Light)'
      WHEN wind_speed_mph < 25 THEN '3: 15-25 mph (Moderate)' WHEN wind_speed_mph < 35 THEN '4: 25-35 mph (Strong)'
      WHEN wind_speed_mph IS NOT NULL THEN '5: 35+ mph (Very Strong)' END], lambda x: x IS NOT NULL)) AS has,
    count(*) AS n, count_if(severity >= 3) AS high
  FROM accident_rows GROUP BY 1),
sets AS (
  SELECT has, n, high, []::VARCHAR[] AS chosen, 0::BIGINT AS last FROM alike
  UNION ALL
  SELECT has, n, high, list_append(chosen, has[i]), i FROM (SELECT *, unnest(range(last + 1, len(has) + 1)) AS i FROM sets)),
total AS (SELECT sum(n) AS n, sum(high) AS high FROM alike)
SELECT array_to_string(chosen, ' + ') AS factors, CAST(len(chosen) AS INTEGER) AS factor_count, CAST(sum(s.n) AS BIGINT) AS accident_count,
       ((20000 * sum(s.high) + sum(s.n)) // (2 * sum(s.n)))::DOUBLE / 100 AS high_severity_pct,
       (sum(s.high)::DOUBLE / sum(s.n)) / nullif(any_value(t.high)::DOUBLE / any_value(t.n), 0) AS lift
FROM sets s, total t WHERE len(chosen) > 0 GROUP BY chosen HAVING sum(s.n) * 100 >= any_value(t.n)
"""


SEVERITY_FACTOR_COMBINATIONS_SQL = _combinations_sql()


def forecast_daily_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's accidents per day: the last four weeks with what would have been forecast for
    them, and the forecast of the next four."""
    return forecast_daily(accident_rows(spark, data_dir))
