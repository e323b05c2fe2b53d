"""The training job: what it writes and returns, tuning, and how models are published."""

from __future__ import annotations

import json
import os
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadwise.ml import evaluation as E
from roadwise.ml.features import Roles
from roadwise.operators.analytics import preview
from roadwise.plans import training as P
from roadwise.runtime import new_work_dir
from roadwise.sources.tables import  accident_rows

KINDS = ("random_forest", "logistic_regression")


@pytest.fixture
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_models_are_found_by_the_state_of_the_files(spark, small_dir):
    folder = new_work_dir(spark, "versions-test")
    path = f"{folder}/accident_rows.parquet"
    accident_rows(spark, small_dir).limit(5).write.parquet(path)
    first = P.models_folder(spark, folder)
    assert P.models_folder(spark, folder) == first
    accident_rows(spark, small_dir).limit(9).write.mode("append").parquet(path)
    assert P.models_folder(spark, folder) != first


def test_exported_features_learn_from_train_rows_only(spark, small_dir):
    rows = {r["id"]: r for r in P.export_training_features(spark, small_dir).collect()}
    train, test, roles = P._train_and_test(spark, small_dir)
    known, names = train.collect(), Roles().feature_columns()
    assert len(rows) == len(known) + test.count()
    ranks = [v for v, _ in sorted(Counter(r["weather_condition"] for r in known).items(), key=lambda x: (-x[1], x[0]))]
    indexes = [ranks.index(r["weather_condition"]) for r in known]
    for name, values, value in (
        ("distance_mi", [r["distance_mi"] for r in known], lambda r: r["distance_mi"]),
        ("weather_condition_idx", indexes, lambda r: ranks.index(r["weather_condition"]) if r["weather_condition"] in ranks else len(ranks)),
    ):
        spread, at = statistics.stdev(values), names.index(name)
        for r in [*known, *test.collect()]:
            assert rows[r["id"]]["features"][at] == pytest.approx(value(r) / spread)
    assert json.dumps(rows[known[0]["id"]]["split"]) == '"train"'


def test_models_are_compared_on_fixed_predictions(spark):
    def measured(name: str, pairs: list[tuple[float, float]]):
        rows = spark.createDataFrame([(name, *p) for p in pairs], "model string, label double, prediction double")
        return E.evaluate(rows, groups=("model",))

    good, poor = measured("good", [(0.0, 0.0), (1.0, 1.0)]), measured("poor", [(0.0, 1.0), (1.0, 1.0)])
    found = {r["model"]: (r["accuracy"], r["f1"]) for r in E.compare_models([good, poor]).collect()}
    assert found == {"good": (1.0, 1.0), "poor": (0.5, pytest.approx(1 / 3))}


def test_preview_tags_rows_and_leaves_them_unchanged(spark):
    rows = spark.createDataFrame([(i, f"v{i}") for i in range(9)], "n int, v string")
    found = preview(rows, 4, tag="sample").collect()
    assert len(found) == 4 and all(r["tag"] == "sample" and r["v"] == f"v{r['n']}" for r in found)
    assert [r["n"] for r in preview(rows, 2, order_by=[F.desc("n")]).collect()] == [8, 7]
    assert preview(rows, 20).columns == ["n", "v"] and preview(rows, 20).count() == 9
