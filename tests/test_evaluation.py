"""Classifier metrics."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadwise.ml.evaluation import evaluate, per_class_metrics


def test_metrics_of_cached_rows_compute_the_predictions_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(label: float) -> float:
        seen.add(1)
        return label

    rows = spark.createDataFrame([("m", float(i % 4)) for i in range(40)], "model_name string, label double").persist()
    try:
        found = evaluate(rows.withColumn("prediction", F.udf(counted, "double")("label"))).first()
    finally:
        rows.unpersist()
    assert found.accuracy == 1.0
    assert seen.value == 40


def test_unknown_labels_and_unknown_predictions_are_separate_classes(spark):
    rows = [("m", 1.0, 1.0), ("m", None, 1.0), ("m", 1.0, None), ("m", None, None), (None, 2.0, 2.0)]
    found = per_class_metrics(spark.createDataFrame(rows, "model_name string, label double, prediction double"))
    counts = found.select("model_name", "class_label", "support", "predicted", "correct").collect()
    assert sorted(map(tuple, counts), key=str) == sorted([
        ("m", 1.0, 2, 2, 1), ("m", None, 2, 0, 0), ("m", None, 0, 2, 0), (None, 2.0, 1, 0, 1), (None, 2.0, 0, 1, 0),
    ], key=str)
