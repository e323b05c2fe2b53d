"""Class weights, recall per severity and the balanced severity model."""

from __future__ import annotations

import os

from roadwise.ml.evaluation import recall_by_severity
from roadwise.plans import training


def test_recall_by_severity(spark):
    rows = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (3.0, 1.0)], "label double, prediction double")
    assert {tuple(r) for r in recall_by_severity(rows).collect()} == {(2, 2, 0.5), (4, 1, 0.0)}


def test_balanced_model_recognises_more_severe_accidents(spark, data_root):
    rows = training.train_balanced_severity_model(spark, os.path.join(data_root, "sf0.01")).orderBy("severity").collect()
    assert [r.severity for r in rows] == [1, 2, 3, 4]
    assert sum(r.test_rows for r in rows) >= 1000
    assert rows[3].recall > rows[3].plain_recall
    assert sum(r.recall for r in rows) > sum(r.plain_recall for r in rows)
