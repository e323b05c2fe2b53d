"""Dashboard cube, hotspots, combined factors, forecasts, merged reports and model checks."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from roadwise.ml import features as M
from roadwise.ml.drift import stability_index
from roadwise.operators.components import connected_components
from roadwise.operators.factors import severe_combinations
from roadwise.operators.forecast import forecast_daily
from roadwise.operators.hotspots import hotspots
from roadwise.operators.matching import merge_reports
from roadwise.plans import insights as Q
from roadwise.plans import training as QT
from roadwise.plans import training_sql as TS
from roadwise.sources.tables import accident_rows
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (Q.dashboard_cube, Q.DASHBOARD_CUBE_SQL),
    (Q.accident_hotspots, Q.ACCIDENT_HOTSPOTS_SQL),
    (Q.severity_factor_combinations, Q.SEVERITY_FACTOR_COMBINATIONS_SQL),
    (QT.landing_drift_report, TS.LANDING_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_same(rows_of_spark(query(spark, data_dir)), rows_of_sql(duck(data_dir), sql), ordered=False, tol=1e-9)


def test_tables_without_rows(spark, data_root):
    none = accident_rows(spark, os.path.join(data_root, "sf0.001")).where("false")
    for operator in (hotspots, severe_combinations, forecast_daily, merge_reports):
        assert operator(none).isEmpty()
    frame, roles = M.training_frame(none)
    drift = stability_index(frame, frame, roles).collect()
    assert len(drift) == 31 and all(r.psi is None for r in drift)
    assert QT.backtest_by_year(frame, roles).isEmpty()


def test_hotspots_without_spread_have_no_score(spark):
    rows = spark.createDataFrame([(1.05, 2.05), (1.05, 2.15), (float("nan"), 2.0), (91.0, 2.0)], "start_lat double, start_lng double")
    assert {tuple(r) for r in hotspots(rows).collect()} == {(10, 20, 1, 2, None), (10, 21, 1, 2, None)}


def test_frequent_sets_match_all_subsets(spark):
    rng = random.Random(5)
    baskets = [(sorted(rng.sample("abcdefg", rng.randint(0, 6))), rng.randint(1, 4)) for _ in range(60)]
    rows = spark.createDataFrame(baskets, "has array<string>, severity int")
    want = {}
    for has, severity in baskets:
        for size in range(1, len(has) + 1):
            for chosen in itertools.combinations(has, size):
                n, high = want.get(chosen, (0, 0))
                want[chosen] = (n + 1, high + (severity >= 3))
    got = {tuple(r.factors.split(" + ")): r for r in severe_combinations(rows, F.col("has"), min_percent=10).collect()}
    assert set(got) == {c for c, (n, _) in want.items() if n >= 6}
    overall = sum(s >= 3 for _, s in baskets) / 60
    for chosen, row in got.items():
        n, high = want[chosen]
        assert (row.factor_count, row.accident_count) == (len(chosen), n)
        assert math.isclose(row.lift, high / n / overall, abs_tol=1e-12)


def test_forecasts_beat_the_counts_of_four_weeks_before(spark, data_root):
    rows = Q.forecast_daily_accidents(spark, os.path.join(data_root, "sf0.1")).collect()
    assert all(r.forecast >= 0 for r in rows)
    known = [r for r in rows if r.actual_count is not None]
    assert len(known) * 2 == len(rows)
    actual = sum(r.actual_count for r in known)
    assert abs(sum(r.forecast for r in known) - actual) <= 0.25 * actual
    assert sum((r.forecast - r.actual_count) ** 2 for r in known) < sum((r.naive_count - r.actual_count) ** 2 for r in known)


def test_tested_days_do_not_change_their_forecasts(spark):
    start, last = dt.datetime(2020, 1, 1), dt.datetime(2021, 3, 1)
    days = [(state, start + dt.timedelta(d)) for d in range(0, (last - start).days + 1) for state in ("AA", "BB") if d % 3 or state == "AA"]
    extra = [("BB", last - dt.timedelta(3))] * 50

    def forecasts(rows):
        found = forecast_daily(spark.createDataFrame(rows, "state string, start_time timestamp_ntz")).collect()
        return {(r.state, r.accident_day): r for r in found}

    plain, changed = forecasts(days), forecasts(days + extra)
    assert len(plain) == 2 * 56
    for key, row in plain.items():
        assert changed[key].forecast == row.forecast or row.actual_count is None
    spot = ("BB", (last - dt.timedelta(3)).date())
    assert changed[spot].actual_count == plain[spot].actual_count + 50


def _reports(count: int) -> list[tuple]:
    """Made-up reports, many of them close together in time and place."""
    rng = random.Random(11)
    start = dt.datetime(2022, 5, 1)
    rows = [
        (f"r{i:04}", f"S{rng.randint(1, 3)}", start + dt.timedelta(seconds=rng.randint(0, 9000)),
         40 + rng.randint(0, 40) * 0.0007, -75 + rng.randint(0, 12) * 0.0009)
        for i in range(count)
    ]
    rows += [(f"s{i}", "S1", start, 10.0, 10.0) for i in range(5)]  # one source, one place: not linked
    rows += [(f"t{i}", "S1" if i else "S2", start, 20.0, 20.0) for i in range(5)]  # linked through the other source
    return rows + [("u1", "S1", start, 95.0, 1.0), ("u2", "S2", start, 95.0, 1.0), ("u3", None, start, 20.0, 20.0)]


def test_merged_reports_match_comparing_all_pairs(spark):
    rows = _reports(400)
    df = spark.createDataFrame(rows, "id string, source string, start_time timestamp_ntz, start_lat double, start_lng double")
    from roadwise.functions.geo import ecef_columns

    place = {r[0]: r[1:] for r in df.select("id", *ecef_columns(F.col("start_lat"), F.col("start_lng")).values()).collect()}
    root = {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        near = math.dist(place[a[0]], place[b[0]]) <= 250 and abs(a[2] - b[2]) <= dt.timedelta(minutes=10)
        if near and a[1] and b[1] and a[1] != b[1] and abs(a[3]) <= 90 and abs(b[3]) <= 90:
            x, y = sorted((find(a[0]), find(b[0])))
            root[y] = x
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r)
    want = {r[0]: (name, len(members), len({m[1] for m in members})) for name, members in groups.items() for r in members}
    assert {r[0]: tuple(r[1:]) for r in merge_reports(df).collect()} == want
    assert 20 < len(groups) < 400


def test_components_of_a_long_path(spark):
    path = list(range(200))
    random.Random(3).shuffle(path)
    links = spark.createDataFrame(list(zip(path, path[1:])) + [(500, 501), (501, 501)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {n: 0 for n in path} | {500: 500, 501: 500}


def test_backtest_uses_earlier_years_only(spark, data_root):
    frame, roles = M.training_frame(accident_rows(spark, os.path.join(data_root, "sf0.01")))
    early = frame.where(F.year("start_time") <= 2018)
    other = frame.where(F.year("start_time") == 2019).withColumn("label", F.lit(0.0))
    alone = {r.test_year: r for r in QT.backtest_by_year(early, roles).collect()}
    more = {r.test_year: r for r in QT.backtest_by_year(early.unionByName(other), roles).collect()}
    assert set(alone) == {2017, 2018} and set(more) == {2017, 2018, 2019}
    for year, row in alone.items():
        assert more[year][:3] == row[:3]
        assert all(math.isclose(x, y, abs_tol=0.01) for x, y in zip(more[year][3:], row[3:]))
    assert more[2019].train_rows == early.count()
