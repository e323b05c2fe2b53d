"""Cleaning queries against their SQL statements, plus the laws between their results."""

from __future__ import annotations

import pytest

from roadwise.plans import ingest as I
from roadwise.schema import FLAG_COLUMNS
from roadwise.plans import ingest_sql as S
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (I.trim_and_blank_feed, S.TRIM_AND_BLANK_FEED_SQL),
    (I.dedupe_feed_keep_first, S.DEDUPE_FEED_KEEP_FIRST_SQL),
    (I.parse_feed_flags, S.PARSE_FEED_FLAGS_SQL),
    (I.valid_start_coordinates, S.VALID_START_COORDINATES_SQL),
    (I.feed_quality_report, S.FEED_QUALITY_REPORT_SQL),
    (I.feed_rejects, S.FEED_REJECTS_SQL),
    (I.feed_file_audit, S.FEED_FILE_AUDIT_SQL),
    (I.duplicate_id_report, S.DUPLICATE_ID_REPORT_SQL),
    (I.accident_constraint_check, S.ACCIDENT_CONSTRAINT_CHECK_SQL),
    (I.clean_accident_feed, S.CLEAN_ACCIDENT_FEED_SQL),
    (I.feed_delivery_lateness, S.FEED_DELIVERY_LATENESS_SQL),
    (I.repeat_delivery_rate_by_month, S.REPEAT_DELIVERY_RATE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_cleaning_matches_sql(spark, data_dir, query, sql):
    got = rows_of_spark(query(spark, data_dir))
    want = rows_of_sql(duck(data_dir), sql)
    assert_same(got, want, ordered=False, tol=1e-9)


def test_rejects_and_clean_rows_cover_every_line(spark, data_dir):
    audit = I.feed_file_audit(spark, data_dir).collect()
    assert all(r.lines == r.kept + r.duplicate_rejects + r.coordinate_rejects for r in audit)
    report = I.feed_quality_report(spark, data_dir).first()
    assert report.raw_rows == sum(r.lines for r in audit)
    assert report.clean_rows == sum(r.kept for r in audit)


def _python_typed(row: dict) -> dict:
    """The typed-load rules written out in plain Python, for one clean text row."""
    import datetime

    from roadwise.schema import DOUBLE_COLUMNS, INT_COLUMNS, TIME_COLUMNS

    out = {}
    for name, value in row.items():
        if value is None or name in FLAG_COLUMNS:
            out[name] = value
        elif name in INT_COLUMNS:
            out[name] = int(value)
        elif name in DOUBLE_COLUMNS:
            out[name] = float(value)
        elif name in TIME_COLUMNS:
            whole, _, frac = value.partition(".")
            stamp = datetime.datetime.strptime(whole, "%Y-%m-%d %H:%M:%S")
            out[name] = stamp.replace(microsecond=int((frac + "000000")[:6]) if frac else 0)
        else:
            out[name] = value
    return out


def test_typed_load_matches_plain_python_conversion(spark, data_root):
    import os

    data_dir = os.path.join(data_root, "sf0.01")
    clean = {r.id: r.asDict() for r in I.clean_accident_feed(spark, data_dir).collect()}
    typed = {r.id: r.asDict() for r in I.typed_accident_load(spark, data_dir).collect()}
    assert set(clean) == set(typed)
    for key, row in clean.items():
        assert _python_typed(row) == typed[key]
