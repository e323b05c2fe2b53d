"""Analytical queries against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from roadwise.operators.analytics import peak_open
from roadwise.operators import analytics as A
from roadwise.plans import analytics as Q
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (Q.road_feature_impact, Q.ROAD_FEATURE_IMPACT_SQL, True),
    (Q.wind_speed_severity, Q.WIND_SPEED_SEVERITY_SQL, True),
    (Q.visibility_severity, Q.VISIBILITY_SEVERITY_SQL, True),
    (Q.top_cities, Q.TOP_CITIES_SQL, True),
    (Q.hourly_counts, Q.HOURLY_COUNTS_SQL, True),
    (Q.top_weather_conditions, Q.TOP_WEATHER_CONDITIONS_SQL, True),
    (Q.severity_distribution, Q.SEVERITY_DISTRIBUTION_SQL, True),
    (Q.accident_row_count, Q.ACCIDENT_ROW_COUNT_SQL, True),
    (Q.top_state_partitions, Q.TOP_STATE_PARTITIONS_SQL, True),
    (Q.dataset_overview, Q.DATASET_OVERVIEW_SQL, True),
    (Q.high_severity_by_state, Q.HIGH_SEVERITY_BY_STATE_SQL, True),
    (Q.high_severity_by_daylight, Q.HIGH_SEVERITY_BY_DAYLIGHT_SQL, True),
    (Q.high_severity_by_source, Q.HIGH_SEVERITY_BY_SOURCE_SQL, True),
    (Q.state_share_of_accidents, Q.STATE_SHARE_OF_ACCIDENTS_SQL, True),
    (Q.earliest_records, Q.EARLIEST_RECORDS_SQL, True),
    (Q.yearly_severity_mix, Q.YEARLY_SEVERITY_MIX_SQL, True),
    (Q.severity_by_hour, Q.SEVERITY_BY_HOUR_SQL, True),
    (Q.monthly_accident_counts, Q.MONTHLY_ACCIDENT_COUNTS_SQL, True),
    (Q.severity_by_weekday, Q.SEVERITY_BY_WEEKDAY_SQL, True),
    (Q.peak_open_incidents_by_state, Q.PEAK_OPEN_INCIDENTS_BY_STATE_SQL, False),
    (Q.null_counts_by_column, Q.NULL_COUNTS_BY_COLUMN_SQL, False),
    (Q.approx_distinct_cities_by_state, Q.APPROX_DISTINCT_CITIES_BY_STATE_SQL, False),
    (Q.approx_top_airports, Q.APPROX_TOP_AIRPORTS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, query, sql, ordered):
    got = rows_of_spark(query(spark, data_dir))
    want = rows_of_sql(duck(data_dir), sql)
    assert_same(got, want, ordered)


def test_approx_distinct_cities_within_tolerance(spark, data_dir):
    got = {r.state: r.approx_cities for r in Q.approx_distinct_cities_by_state(spark, data_dir).collect()}
    exact = dict(
        duck(data_dir).execute("SELECT state, count(DISTINCT city) FROM accident_rows GROUP BY state").fetchall()
    )
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


def test_approx_duration_quantiles_within_rank_tolerance(spark, data_dir):
    con = duck(data_dir)
    for r in Q.approx_duration_quantiles(spark, data_dir).collect():
        durations = sorted(
            v[0]
            for v in con.execute(
                "SELECT epoch_us(end_time - start_time) / 60000000.0 FROM accident_rows "
                "WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND severity IS NOT DISTINCT FROM ?",
                [r.severity],
            ).fetchall()
        )
        assert r.rows == len(durations)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, d in enumerate(durations) if abs(d - value) < 1e-9]
            assert ranks, (r.severity, q, value)
            target = q * len(durations)
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * len(durations))


def test_approx_top_airports_threshold(spark, data_dir):
    con = duck(data_dir)
    total = con.execute("SELECT count(*) FROM accident_rows").fetchone()[0]
    exact = dict(
        con.execute(
            "SELECT airport_code, count(*) FROM accident_rows WHERE airport_code IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.airport_code: r.est_count for r in Q.approx_top_airports(spark, data_dir).collect()}
    for code, n in exact.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.009 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.01 * exact[code]


def test_duration_by_state_counts_and_median(spark, data_dir):
    con = duck(data_dir)
    for r in Q.duration_by_state(spark, data_dir).collect():
        durations = sorted(
            v[0]
            for v in con.execute(
                "SELECT epoch_us(end_time - start_time) / 60000000.0 FROM accident_rows "
                "WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND state IS NOT DISTINCT FROM ?",
                [r.state],
            ).fetchall()
        )
        assert r.rows == len(durations)
        assert r.negative_durations == sum(1 for d in durations if d < 0)
        ranks = [i + 1 for i, d in enumerate(durations) if abs(d - r.median_minutes) < 1e-9]
        assert ranks and min(abs(k - 0.5 * len(durations)) for k in ranks) <= max(1.0, 0.01 * len(durations))


def _incidents(spark, rows):
    """Rows of (state, weather, start, end) with times as hours after the start of 2020."""
    day = dt.datetime(2020, 1, 1)
    at = [(s, w, day + dt.timedelta(hours=a), None if b is None else day + dt.timedelta(hours=b)) for s, w, a, b in rows]
    schema = "state string, weather_condition string, start_time timestamp_ntz, end_time timestamp_ntz"
    return spark.createDataFrame(at, schema)


def test_peak_open_counts_across_midnight_and_not_across_touching_times(spark):
    rows = [
        ("TX", None, 1, 30), ("TX", None, 22, 26), ("TX", None, 25, 26), ("TX", None, 26, 27),
        ("TX", None, 40, 41), ("OH", None, 1, 2), ("OH", None, 2, 3), ("OH", None, 5, 5), ("OH", None, 6, None),
        ("ME", None, 9, 8),
    ]
    got = {r.state: (r.peak_open, r.peak_start) for r in peak_open(_incidents(spark, rows)).collect()}
    assert got == {"TX": (3, dt.datetime(2020, 1, 2, 1)), "OH": (1, dt.datetime(2020, 1, 1, 1))}


def test_true_flags_become_rows(spark):
    rows = spark.createDataFrame([("a", True, None), ("b", True, True), ("c", False, None)], "id string, bump boolean, stop boolean")
    found = A.unpivot_flags(rows, ["bump", "stop"], keep=["id"]).collect()
    assert sorted((r["id"], r["road_feature"]) for r in found) == [("a", "bump"), ("b", "bump"), ("b", "stop")]
