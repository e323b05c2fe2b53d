"""Edge cases of the cleaning, loading, analytics and feature rules, on small rows built
here. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from roadwise.functions.cyclical import cyclical_columns
from roadwise.functions.geo import ecef_columns
from roadwise.operators import analytics as A
from roadwise.operators import cleaning as C
from roadwise.runtime import written
from roadwise.schema import FEED_META_COLUMNS, FLAG_COLUMNS, RECORD_COLUMNS, text_schema
from roadwise.sources import csv as csvio


def feed_rows(spark, rows: list[dict]):
    """Raw feed lines: every record value text; unspecified values are valid defaults."""
    base = {c: None for c in RECORD_COLUMNS}
    base.update(
        source="Source1", severity="2", start_time="2020-01-01 10:00:00", start_lat="30.5",
        start_lng="-90.25", state="FL", country="US",
        **{f: "False" for f in FLAG_COLUMNS},
    )
    data = []
    for i, r in enumerate(rows):
        line = dict(base)
        line.update(r)
        data.append(
            (line.pop("line_no", i + 1), line.pop("file_name", "f.csv"), datetime.datetime(2020, 1, 2))
            + tuple(line[c] for c in RECORD_COLUMNS)
        )
    schema = "line_no long, file_name string, arrived_at timestamp_ntz, " + ", ".join(f"{c} string" for c in RECORD_COLUMNS)
    return spark.createDataFrame(data, schema)


def test_csv_reader_keeps_quoted_commas_newlines_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('ID,Description,City\n')
        fh.write('A-1,"x ""y"", z",N/A\n')
        fh.write('A-2,"two\nlines", N/A \n')
    rows = {r["ID"]: r for r in csvio.read_raw_csv(spark, path).collect()}
    assert rows["A-1"]["Description"] == 'x "y", z'
    assert rows["A-1"]["City"] is None
    assert rows["A-2"]["Description"] == "two\nlines"
    assert rows["A-2"]["City"] == " N/A "
    assert rows["A-1"]["line_no"] < rows["A-2"]["line_no"]


def test_missing_input_path_is_an_error(spark):
    with pytest.raises(Exception):
        csvio.read_raw_csv(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "absent.csv")).collect()


def test_trim_blank_and_tokens(spark):
    df = feed_rows(spark, [
        {"city": "\t Miami　\x1c"},
        {"city": "   "},
        {"city": "N/A"},
        {"city": " N/A "},
        {"city": "in  side"},
    ])
    got = [r.city for r in C.normalize_missing(df).orderBy("line_no").collect()]
    assert got == ["Miami", None, None, "N/A", "in  side"]
    blank = [r.city for r in C.trim_and_blank(df).orderBy("line_no").collect()]
    assert blank == ["Miami", None, "N/A", "N/A", "in  side"]


def test_first_line_per_id_and_bad_first_line(spark):
    df = feed_rows(spark, [
        {"line_no": 5, "id": "A-1", "description": "later copy"},
        {"line_no": 2, "id": " A-1", "description": "first"},
        {"line_no": 3, "id": "A-2", "start_lat": "91"},
        {"line_no": 4, "id": "A-2", "start_lat": "40"},
    ]).repartition(3)
    kept = {r.id: r.description for r in C.clean(df).collect()}
    assert kept == {"A-1": "first"}
    outcomes = {r.line_no: r.outcome for r in C.classify_feed(df).collect()}
    assert outcomes == {2: "kept", 5: "duplicate_id", 3: "bad_coordinates", 4: "duplicate_id"}


def test_flags_accept_only_exact_spellings(spark):
    df = feed_rows(spark, [{"amenity": v} for v in ["True", "False", "true", "1", "yes", " True", None]])
    parsed = [r.amenity for r in C.parse_flags(df.select("line_no", "amenity")).orderBy("line_no").collect()]
    assert parsed == [True, False, None, None, None, None, None]


def test_start_position_bounds(spark):
    cases = [
        ("90", "180", True), ("-90", "-180", True), ("90.0001", "0", False), ("abc", "0", False),
        ("1d", "0", False), ("NaN", "0", False), (None, "0", False), ("4O.1", "0", False),
        ("+45.5", "-0", True), ("1e1", "0", False),
    ]
    df = feed_rows(spark, [{"start_lat": a, "start_lng": b} for a, b, _ in cases])
    kept = {r.line_no for r in C.valid_start_coordinates(df).collect()}
    assert kept == {i + 1 for i, (_, _, ok) in enumerate(cases) if ok}


def test_duplicate_report_flags_disagreeing_copies(spark):
    df = feed_rows(spark, [
        {"line_no": 1, "id": "A-1", "description": "same", "file_name": "a.csv"},
        {"line_no": 2, "id": "A-1 ", "description": " same", "file_name": "b.csv"},
        {"line_no": 3, "id": "A-2", "description": "one"},
        {"line_no": 4, "id": "A-2", "description": "two"},
        {"line_no": 5, "id": "A-3"},
    ])
    got = {r.id: (r.copies, r.first_line_no, r.last_line_no, r.files, r.differing) for r in C.duplicate_id_report(df).collect()}
    assert got == {"A-1": (2, 1, 2, 2, False), "A-2": (2, 3, 4, 1, True)}


def _rows(spark, **cols):
    n = len(next(iter(cols.values())))
    names = list(cols)
    return spark.createDataFrame([tuple(cols[c][i] for c in names) for i in range(n)], names)


def test_percent_rounds_ties_half_up(spark):
    df = spark.createDataFrame([(3 if i < 201 else 2, "x") for i in range(20000)], "severity int, k string")
    assert A.high_severity_rate(df, ["k"]).first().high_severity_pct == 1.01


def test_band_edges(spark):
    wind = spark.createDataFrame([(v, 2) for v in [-1.0, 4.9, 5.0, 15.0, 25.0, 35.0, None]], "wind_speed_mph double, severity int")
    got = {r.bucket[0]: r.accident_count for r in A.wind_speed_severity(wind).collect()}
    assert got == {"1": 2, "2": 1, "3": 1, "4": 1, "5": 1}
    vis = spark.createDataFrame([(v, 2) for v in [0.99, 1.0, 3.0, 7.0, 10.0]], "visibility_mi double, severity int")
    got = {r.bucket[0]: r.accident_count for r in A.visibility_severity(vis).collect()}
    assert got == {"1": 1, "2": 1, "3": 1, "4": 1, "5": 1}


def test_same_city_in_two_states_is_two_groups(spark):
    df = spark.createDataFrame([("Springfield", "IL"), ("Springfield", "MO"), ("Springfield", "IL")], "city string, state string")
    assert [(r.city, r.state, r.accident_count) for r in A.top_cities(df).collect()] == [
        ("Springfield", "IL", 2), ("Springfield", "MO", 1)]


def test_hour_with_explicit_zone_shift(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2020, 6, 1, 22, 0),), (datetime.datetime(2012, 6, 1, 22, 0),)], "start_time timestamp_ntz"
    )
    shifted = df.select(F.hour(F.convert_timezone(F.lit("UTC"), F.lit("Europe/Moscow"), F.col("start_time"))).alias("h"))
    assert [r.h for r in shifted.collect()] == [1, 2]
    assert [r.hour for r in A.hourly_counts(df).collect()] == [22]


def test_weather_groups_need_more_than_the_minimum(spark):
    df = spark.createDataFrame([("A", 2)] * 100 + [("B", 2)] * 101, "weather_condition string, severity int")
    assert [r.weather_condition for r in A.top_weather_conditions(df).collect()] == ["B"]


def test_cyclical_periods_make_ends_meet(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2020, 1, 1, 0, 0),), (datetime.datetime(2020, 12, 31, 23, 0),)], "t timestamp_ntz"
    )
    a, b = df.select(*[c.alias(n) for n, c in cyclical_columns(F.col("t")).items()]).collect()
    for name in ["month_sin", "month_cos", "day_sin", "day_cos", "hour_sin", "hour_cos"]:
        assert a[name] == pytest.approx(b[name], abs=1e-9)


def test_ecef_reference_points(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 90.0), (90.0, 0.0)], "lat double, lng double")
    p = df.select(*[c.alias(n) for n, c in ecef_columns(F.col("lat"), F.col("lng")).items()]).collect()
    assert p[0].ecef_x == pytest.approx(6378137.0)
    assert p[1].ecef_y == pytest.approx(6378137.0)
    assert p[2].ecef_z == pytest.approx(6356752.314, abs=1e-3)
    for r in p:
        # Every point lies on the ellipsoid.
        a2, b2 = 6378137.0**2, (6378137.0**2) * (1 - 6.6943799901413165e-3)
        assert (r.ecef_x**2 + r.ecef_y**2) / a2 + r.ecef_z**2 / b2 == pytest.approx(1.0, abs=1e-9)


def test_unseen_category_and_constant_feature(spark):
    train = spark.createDataFrame([("a", 1.0, 5.0), ("a", 1.0, 7.0), ("b", 1.0, 9.0)], "cat string, const double, x double")
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="cat", outputCol="cat_idx", handleInvalid="keep", stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=["cat_idx", "const", "x"], outputCol="f"),
        StandardScaler(inputCol="f", outputCol="s", withMean=False, withStd=True),
    ]).fit(train)
    out = pipe.transform(spark.createDataFrame([("zzz", 1.0, 5.0)], "cat string, const double, x double")).first()
    assert out.cat_idx == 2.0
    assert out.s[1] == 0.0
    assert not math.isnan(out.s[2])


def test_feed_meta_columns_pass_through_trim(spark):
    df = feed_rows(spark, [{"id": " A-9 "}])
    out = C.trim_and_blank(df).first()
    assert [out[c] is not None for c in FEED_META_COLUMNS] == [True, True, True]
    assert out.id == "A-9"


def test_text_schema_binds_by_position(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "clean")
    df = spark.createDataFrame([("1", "2")], "whatever string, other string")
    csvio.write_csv(df, path)
    back = csvio.read_csv(spark, path, text_schema(["a", "b"])).first()
    assert (back.a, back.b) == ("1", "2")


def test_raw_lines_are_numbered_by_file_arrival_then_position(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, stamp, ids in [("b_late.csv", 2_000_000_000, ["A-3", "A-4"]), ("a_early.csv", 1_000_000_000, ["A-1", "A-2"])]:
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("ID,Description\n" + "".join(f'{i},"line\nof {i}"\n' for i in ids))
        os.utime(path, (stamp, stamp))
    rows = csvio.read_raw_csv(spark, folder).orderBy("line_no").collect()
    assert [r["ID"] for r in rows] == ["A-1", "A-2", "A-3", "A-4"]
    assert len({r.line_no for r in rows}) == 4


def test_csv_exports_clean_like_the_feed_table(spark, data_root):
    import csv

    import pyarrow.parquet as pq

    data_dir = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(data_dir, "accident_feed.parquet")).to_pylist()
    folder = tempfile.mkdtemp(prefix="run-")
    by_file: dict[str, list] = {}
    for row in sorted(table, key=lambda r: r["line_no"]):
        by_file.setdefault(row["file_name"], []).append(row)
    for i, (name, rows) in enumerate(sorted(by_file.items(), key=lambda kv: kv[1][0]["line_no"])):
        path = os.path.join(folder, f"{i:05d}.csv")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            writer = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
            writer.writerow(RECORD_COLUMNS)
            for r in rows:
                writer.writerow(["" if r[c] is None else r[c] for c in RECORD_COLUMNS])
        stamp = rows[0]["arrived_at"].timestamp()
        os.utime(path, (stamp, stamp))
    from roadwise.plans.ingest import clean_export_files

    from_files = clean_export_files(spark, folder, tempfile.mkdtemp(prefix="run-"))
    from roadwise.sources.tables import accident_feed

    from_table = C.clean(accident_feed(spark, data_dir))
    assert from_files.count() == from_table.count()
    assert from_files.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_files).count() == 0


def test_typed_load_falls_back_to_the_raw_export(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    raw = os.path.join(folder, "raw.csv")
    values = {c: "" for c in RECORD_COLUMNS}
    values.update(id="A-1", source="Source1", severity="3", start_time="2020-02-03 04:05:06",
                  start_lat="30.5", start_lng="-90.25", state="FL", zipcode="00501", amenity="True")
    with open(raw, "w", encoding="utf-8") as fh:
        fh.write(",".join(RECORD_COLUMNS) + "\n" + ",".join(values[c] for c in RECORD_COLUMNS) + "\n")
    row = csvio.load_typed_csv(spark, os.path.join(folder, "absent_clean"), fallback=raw).first()
    assert (row.id, row.severity, row.zipcode, row.amenity) == ("A-1", 3, "00501", True)
    assert row.start_time == datetime.datetime(2020, 2, 3, 4, 5, 6)
    with pytest.raises(FileNotFoundError):
        csvio.load_typed_csv(spark, os.path.join(folder, "absent_clean"))


def test_split_file_cleans_like_the_whole_file_whatever_its_headings(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    values = {c: "" for c in RECORD_COLUMNS} | {"severity": "2", "start_lat": "40.5", "start_lng": "-80.5"}
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join("Distance(mi)" if c == "distance_mi" else c.title() for c in RECORD_COLUMNS) + "\n")
        for i in range(3000):  # each id comes three times, with another city each time
            row = values | {"id": f"A-{i % 1000}", "city": f"City {i // 1000}"}
            fh.write(",".join(row[c] for c in RECORD_COLUMNS) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    try:
        split = csvio.read_raw_csv(spark, folder, multiline=False, columns=RECORD_COLUMNS)
        assert split.rdd.getNumPartitions() > 1
        kept = C.clean(split).select("id", "city").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(kept) == 1000 and {r.city for r in kept} == {"City 0"}
    whole = C.clean(csvio.read_raw_csv(spark, folder, columns=RECORD_COLUMNS)).select("id", "city")
    assert sorted(whole.collect()) == sorted(kept)


def test_only_repeated_ids_are_joined_to_the_feed(spark, monkeypatch):
    rows, joined = spark.range(1000).selectExpr("id AS line_no", "cast(least(id, 990) AS string) AS id"), []
    monkeypatch.setattr(C, "written", lambda df, purpose: joined.append(written(df, purpose)) or joined[-1])
    marked = C.mark_first(rows, F.col("id"))
    assert [r["_key"] for r in joined[0].collect()] == ["990"]
    assert "BroadcastHashJoin" in marked._jdf.queryExecution().executedPlan().toString()
    assert marked.where("_is_first").count() == 991
