"""Version history of incidents and the filling of weather gaps, against SQL and by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from roadwise.operators.history import lines_of_repeated_ids, version_history
from roadwise.operators.weather import WEATHER_COLUMNS, fill_from_station
from roadwise.plans import analytics, ingest, ingest_sql
from roadwise.runtime import with_conf
from roadwise.schema import RECORD_COLUMNS
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql


def test_version_history_matches_sql(spark, data_dir):
    got = ingest.incident_version_history(spark, data_dir)
    want = rows_of_sql(duck(data_dir), ingest_sql.INCIDENT_VERSION_HISTORY_SQL)
    assert_same(rows_of_spark(got), want, ordered=False)


def test_versions_go_on_across_blocks_of_lines(spark):
    lines = [(1, "a", "x"), (2, "a", "x"), (3, "b", None), (4, "a", "y"), (7, "a", " y "), (12, "a", "x"), (13, "a", "x"), (14, " ", "x"), (15, "", "x")]
    feed = spark.createDataFrame(lines, "line_no long, id string, city string")
    others = {c: F.lit("same") for c in RECORD_COLUMNS if c not in ("id", "city")}
    feed = feed.withColumns(others | {"arrived_at": F.timestamp_add("DAY", F.col("line_no"), F.lit(datetime(2020, 1, 1))).cast("timestamp_ntz")})
    for block in (1, 3, 5, 100):
        rows = version_history(feed, block).collect()
        found = {(r.id, r.version): (r.line_no, r.valid_from.day, r.valid_to and r.valid_to.day, r.deliveries, r.changed_columns) for r in rows}
        assert len(rows) == 5 and found == {
            ("a", 1): (1, 2, 5, 2, []),
            ("a", 2): (4, 5, 13, 2, ["city"]),
            ("a", 3): (12, 13, None, 2, ["city"]),
            ("b", 1): (3, 4, None, 1, []),
            (None, 1): (14, 15, None, 2, []),
        }


def test_lines_of_few_repeated_ids_are_not_shuffled(spark, tmp_path):
    ids = F.when(F.col("line_no") < 20, F.lit("again")).otherwise(F.concat(F.lit("A-"), "line_no"))
    lines = spark.range(50_000).select(F.col("id").alias("line_no")).select("line_no", ids.alias("id"), F.sha2(F.col("line_no").cast("string"), 256).alias("city"))
    lines.write.parquet(f"{tmp_path}/lines")
    with with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "100000"}):  # less than all ids take
        found = lines_of_repeated_ids(spark.read.parquet(f"{tmp_path}/lines"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.line_no for r in found.collect()) == list(range(20))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_filled_weather_matches_sql(spark, data_dir):
    got = rows_of_spark(analytics.fill_weather_from_station(spark, data_dir))
    assert_same(got, rows_of_sql(duck(data_dir), analytics.FILL_WEATHER_FROM_STATION_SQL), ordered=False)
    assert any(row[-1] for row in got)


def test_nearest_reading_fills_a_gap(spark):
    rows = [  # id, station, start, reading, temperature
        ("q1", "KAAA", "2020-01-02 00:30:00", None, None),
        ("q2", "KAAA", "2020-01-02 03:00:01", None, float("nan")),
        ("q3", None, "2020-01-02 00:30:00", None, None),
        ("q4", "KAAA", "2020-01-01 20:59:59", "2020-01-01 20:59:59", None),
        ("r2", "KAAA", "2020-01-09 00:00:00", "2020-01-02 00:00:00", 2.0),
        ("r1", "KAAA", "2020-01-09 00:00:00", "2020-01-02 00:00:00", 1.0),
        ("r3", "KAAA", "2020-01-09 00:00:00", "2020-01-02 01:00:00", 3.0),
        ("r4", "KBBB", "2020-01-09 00:00:00", "2020-01-02 00:30:00", 4.0),
    ]
    df = spark.createDataFrame(rows, "id string, airport_code string, start_time string, weather_timestamp string, temperature_f double")
    df = df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("start_time", "weather_timestamp")})
    df = df.withColumns({c: F.lit(None).cast("string" if c in ("wind_direction", "weather_condition") else "double") for c in WEATHER_COLUMNS[1:]})
    found = {r.id: (r.temperature_f, r.filled) for r in fill_from_station(df).collect() if r.id.startswith("q")}
    assert found == {"q1": (1.0, 1), "q2": (3.0, 1), "q3": (None, 0), "q4": (None, 0)}
