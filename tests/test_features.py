"""Feature preparation and model-quality queries against SQL statements, plus the laws
of the split, the scaling and stored models."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from roadwise.ml import evaluation as E
from roadwise.ml import features as M
from roadwise.plans import training as P
from roadwise.plans import training_sql as S
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (P.cyclical_time_features, S.CYCLICAL_TIME_FEATURES_SQL, None),
    (P.ecef_coordinates, S.ECEF_COORDINATES_SQL, None),
    (P.select_training_columns, S.SELECT_TRAINING_COLUMNS_SQL, None),
    (P.trainable_rows, S.TRAINABLE_ROWS_SQL, None),
    (P.impute_training_defaults, S.IMPUTE_TRAINING_DEFAULTS_SQL, None),
    (P.encode_label_and_flags, S.ENCODE_LABEL_AND_FLAGS_SQL, None),
    (P.training_frame, S.TRAINING_FRAME_SQL, None),
    (P.category_indexes, S.CATEGORY_INDEXES_SQL, None),
    (P.majority_class_baseline, S.MAJORITY_CLASS_BASELINE_SQL, None),
    (P.confusion_counts, S.CONFUSION_COUNTS_SQL, None),
    (P.per_class_metrics, S.PER_CLASS_METRICS_SQL, None),
    (P.evaluate_predictions, S.EVALUATE_PREDICTIONS_SQL, None),
    (P.feature_vectors, S.FEATURE_VECTORS_SQL, None),
    (P.scaled_feature_vectors, S.SCALED_FEATURE_VECTORS_SQL, None),
]


@pytest.mark.parametrize("query,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
def test_features_match_sql(spark, data_dir, query, sql, digits):
    got = rows_of_spark(query(spark, data_dir), digits)
    want = rows_of_sql(duck(data_dir), sql, digits)
    # Trigonometric values differ between engines in the last bits only.
    assert_same(got, want, ordered=False, tol=1e-9)


def test_metrics_worked_example(spark):
    pairs = [(0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (3.0, 1.0)]
    df = spark.createDataFrame([("m", a, b) for a, b in pairs], "model_name string, label double, prediction double")
    r = E.evaluate(df).first()
    assert r.accuracy == pytest.approx(0.5) and r.f1 == pytest.approx(0.396825, abs=1e-6)


def test_category_ranks_agree_with_string_indexer(spark, data_dir):
    frame = P.training_frame(spark, data_dir)
    model = StringIndexer(inputCols=["source", "state"], outputCols=["a", "b"], stringOrderType="frequencyDesc").fit(frame)
    ranks = M.category_ranks(frame, ["source", "state"])
    for col, labels in zip(["source", "state"], model.labelsArray):
        got = [r.value for r in ranks.where(F.col("feature") == col).orderBy("idx").collect()]
        assert got == list(labels)


def test_feature_vectors_layout_and_scaling(spark, data_dir):
    vectors = {r.id: r.features for r in P.feature_vectors(spark, data_dir).collect()}
    scaled = {r.id: r.scaled for r in P.scaled_feature_vectors(spark, data_dir).collect()}
    assert set(vectors) == set(scaled) and all(len(v) == 41 for v in vectors.values())
    n = len(vectors)
    for i in range(41):
        column = [v[i] for v in vectors.values()]
        mean = sum(column) / n
        std = math.sqrt(sum((x - mean) ** 2 for x in column) / (n - 1))
        for key in list(vectors)[:50]:
            want = vectors[key][i] / std if std > 0 else 0.0
            assert scaled[key][i] == pytest.approx(want, rel=1e-9, abs=1e-9)
    # turning_loop is never true, so its deviation is 0 and it scales to 0.0.
    assert all(v[40] == 0.0 for v in scaled.values())


def test_split_ignores_partitioning_and_keeps_share(spark, data_root):
    import os

    data_dir = os.path.join(data_root, "sf0.1")
    frame = P.training_frame(spark, data_dir)
    a = {r.id: r.split for r in frame.repartition(3).withColumn("split", M.split_column()).collect()}
    b = {r.id: r.split for r in frame.repartition(17, "state").withColumn("split", M.split_column()).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "train") / len(a)
    assert abs(share - 0.6) <= 0.01


def test_stored_model_predicts_the_same(spark, data_dir):
    rows = P.save_and_reload_model(spark, data_dir)
    assert rows.count() > 0 and rows.where(~F.col("same")).count() == 0


def test_missing_required_column_is_named(spark, data_dir):
    df = P.training_frame(spark, data_dir).drop("start_lat")
    with pytest.raises(ValueError, match="start_lat"):
        M.select_features(df)


def test_scoring_uses_the_published_model(spark, data_root):
    import os

    from roadwise.plans import training as PT

    data_dir = os.path.join(data_root, "sf0.001")
    trained = PT._trained(spark, data_dir, "random_forest")
    path = PT.published_model(spark, data_dir, "random_forest")
    assert path == trained.model_path
    scores = PT.score_landing_rows(spark, data_dir)
    direct = PT.score_with_stored_model(trained.model_path, PT.landing_rows_for_scoring(spark, data_dir))
    assert scores.exceptAll(direct).count() == 0 and direct.exceptAll(scores).count() == 0
    ids = [r.id for r in scores.collect()]
    assert len(ids) == len(set(ids))
    held_out = PT.predict_holdout(spark, data_dir)
    again = PT.T.predict(trained.tuned.model, PT._train_and_test(spark, data_dir)[1])
    assert held_out.exceptAll(again).count() == 0


def test_train_test_split_is_disjoint_and_complete(spark, data_dir):
    frame = P.training_frame(spark, data_dir)
    for key in ("id", None):
        train, test = M.train_test_split(frame, key=key)
        a = {r.id for r in train.select("id").collect()}
        b = {r.id for r in test.select("id").collect()}
        assert not (a & b) and (a | b) == {r.id for r in frame.select("id").collect()}
