"""Plan checks: no query evaluates Python, and scans read only the columns they need."""

from __future__ import annotations

import pytest

from roadwise.plans import analytics as QA
from roadwise.plans import ingest as QI
from roadwise.plans import training as QT

QUERIES = [
    QA.road_feature_impact, QA.wind_speed_severity, QA.visibility_severity, QA.top_cities,
    QA.hourly_counts, QA.top_weather_conditions, QA.severity_distribution, QA.high_severity_by_state,
    QA.yearly_severity_mix, QA.approx_duration_quantiles, QA.approx_top_airports,
    QI.trim_and_blank_feed, QI.dedupe_feed_keep_first, QI.feed_quality_report, QI.feed_file_audit,
    QI.duplicate_id_report, QI.valid_start_coordinates, QI.accident_constraint_check,
    QT.training_frame, QT.category_indexes, QT.evaluate_predictions, QT.per_class_metrics,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, data_root, query):
    import os

    plan = _plan(query(spark, os.path.join(data_root, "sf0.01")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scans_are_pruned_and_filters_pushed(spark, data_root):
    import os

    data_dir = os.path.join(data_root, "sf0.01")
    plan = _plan(QA.hourly_counts(spark, data_dir))
    assert "ReadSchema: struct<start_time:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(start_time)]" in plan
    plan = _plan(QA.wind_speed_severity(spark, data_dir))
    assert "ReadSchema: struct<severity:int,wind_speed_mph:double>" in plan
    plan = _plan(QI.feed_file_audit(spark, data_dir))
    assert "description" not in plan.split("ReadSchema")[1].split("\n")[0]
