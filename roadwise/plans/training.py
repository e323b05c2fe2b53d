"""Model input preparation, training, scoring and model-quality queries.

Queries over ``accident_rows`` prepare the training frame, encode features, split the
rows by a hash of the incident id, tune the two classifiers by cross-validation and
score the held-out part. Queries over ``scored_rows`` evaluate stored predictions.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwise.functions.cyclical import cyclical_columns
from roadwise.functions.geo import ecef_columns
from roadwise.ml import evaluation as E
from roadwise.ml import features as M
from roadwise.ml import training as T
from roadwise.ml.drift import stability_index
from roadwise.ml.importance import permutation_importance
from roadwise.operators.analytics import preview
from roadwise.operators.landing import collapse_repeats, to_warehouse_rows
from roadwise.runtime import data_version, new_work_dir, shared_root
from roadwise.schema import CATEGORICAL_COLUMNS, FLAG_COLUMNS, NUMERIC_COLUMNS
from roadwise.sources import csv as csvio
from roadwise.sources.tables import accident_landing, accident_rows, scored_rows, table_path

# Feature-vector output rows are compared by id; ids pass through every step.
KEY = "id"

# Folder of the model in which every severity weighs the same.
BALANCED = "balanced_logistic_regression"


def cyclical_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and sine/cosine of month, day and hour of each start time."""
    rows = accident_rows(spark, data_dir)
    return rows.select(KEY, *[c.alias(n) for n, c in cyclical_columns(F.col("start_time")).items()])


def ecef_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earth-centred Cartesian metres of each start position."""
    rows = accident_rows(spark, data_dir)
    return rows.select(KEY, *[c.alias(n) for n, c in ecef_columns(F.col("start_lat"), F.col("start_lng")).items()])


def select_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id, the required columns and whichever feature columns exist."""
    return M.select_features(accident_rows(spark, data_dir), KEY)[0]


def trainable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows usable for training: required values present, severity 1-4."""
    return M.trainable(accident_rows(spark, data_dir))


def impute_training_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns with training defaults in place of missing values."""
    rows = accident_rows(spark, data_dir)
    roles = M.Roles()
    return M.impute_defaults(rows, roles).select(KEY, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, *FLAG_COLUMNS)


def encode_label_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class label from severity and the 13 flags as numbers."""
    rows = accident_rows(spark, data_dir)
    return M.encode_label_and_flags(rows, M.Roles()).select(KEY, "label", *FLAG_COLUMNS)


def _frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, M.Roles]:
    return M.training_frame(accident_rows(spark, data_dir), KEY)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input frame."""
    return _frame(spark, data_dir)[0]


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of every categorical value, as the models see it."""
    frame, roles = _frame(spark, data_dir)
    return M.category_ranks(frame, roles.categorical)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41 model features of each trainable accident, unscaled."""
    frame, roles = _frame(spark, data_dir)
    model = M.feature_pipeline(roles, scale=False).fit(frame)
    return model.transform(frame).select(KEY, "label", M.as_array("features").alias("features"))


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41 features divided by their sample standard deviations."""
    frame, roles = _frame(spark, data_dir)
    model = M.feature_pipeline(roles, scale=True).fit(frame)
    return model.transform(frame).select(KEY, "label", M.as_array("scaledFeatures").alias("scaled"))


def _split(frame: DataFrame) -> DataFrame:
    return frame.withColumn("split", M.split_column(KEY, seed=17, train_share=0.6))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """60/40 train/test assignment of each trainable accident, fixed by its id."""
    return _split(training_frame(spark, data_dir)).select(KEY, "split")


def export_features(frame: DataFrame, roles: M.Roles, out_dir: str) -> tuple[str, str]:
    """Fit the feature steps on the train rows and write ``id, features, label`` of the
    train and test rows as JSON lines, one folder each. Returns the two folders."""
    split = _split(frame)
    prep = M.feature_pipeline(roles, scale=True).fit(split.where(F.col("split") == "train"))
    rows = prep.transform(split).select(
        KEY, "split", M.as_array("scaledFeatures").alias("features"), "label"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    paths = (f"{out_dir}/train", f"{out_dir}/test")
    try:
        for part, path in zip(("train", "test"), paths):
            rows.where(F.col("split") == part).write.mode("overwrite").json(path)
    finally:
        rows.unpersist()
    return paths


def export_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scaled train and test feature vectors as JSON lines; returns them read back."""
    frame, roles = _frame(spark, data_dir)
    paths = export_features(frame, roles, new_work_dir(spark, "features"))
    schema = f"{KEY} string, split string, features array<double>, label double"
    return spark.read.schema(schema).json(list(paths))


@dataclass
class TrainedModel:
    """A tuned classifier, its held-out predictions and where it was stored."""

    tuned: T.Tuned
    test_predictions: DataFrame
    metrics: DataFrame
    model_path: str


def _train_and_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, M.Roles]:
    frame, roles = _frame(spark, data_dir)
    split = _split(frame)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test"), roles


def train_model(kind: str, train: DataFrame, test: DataFrame, roles: M.Roles, model_path: str) -> TrainedModel:
    """Tune ``kind`` ('random_forest' or 'logistic_regression') on the train rows, store
    the chosen pipeline and score the test rows."""
    tuned = T.tune_forest(train, roles) if kind == "random_forest" else T.tune_logistic(train, roles)
    T.save_model(tuned.model, model_path)
    pred = T.predict(tuned.model, test, KEY)
    metrics = E.evaluate(pred.withColumn("model", F.lit(kind)), groups=("model",))
    return TrainedModel(tuned, pred, metrics, model_path)


def models_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the models trained on the rows of ``data_dir`` are published: one place under
    the shared root for this state of its files, whose models every training run replaces."""
    path = table_path(data_dir, "accident_rows")
    digest = hashlib.sha1(f"{path} {data_version(spark, path)}".encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/models/{digest}"


def _trained(spark: SparkSession, data_dir: str, kind: str) -> TrainedModel:
    train, test, roles = _train_and_test(spark, data_dir)
    return train_model(kind, train, test, roles, f"{models_folder(spark, data_dir)}/{kind}")


def published_model(spark: SparkSession, data_dir: str, kind: str) -> str:
    """The published model of ``kind`` for ``data_dir``, trained first if none exists."""
    path = f"{models_folder(spark, data_dir)}/{kind}"
    if not T.has_model(spark, path):
        _trained(spark, data_dir, kind)
    return path


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and fit the random forest; its chosen grid point and test-set quality."""
    t = _trained(spark, data_dir, "random_forest")
    return t.metrics.select(
        "model",
        F.lit(t.tuned.best["numTrees"]).cast("int").alias("num_trees"),
        F.lit(t.tuned.best["maxDepth"]).cast("int").alias("max_depth"),
        "accuracy", "f1",
    )


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and fit the logistic regression; its chosen grid point and test-set quality."""
    t = _trained(spark, data_dir, "logistic_regression")
    return t.metrics.select(
        "model",
        F.lit(t.tuned.best["regParam"]).cast("double").alias("reg_param"),
        F.lit(t.tuned.best["elasticNetParam"]).cast("double").alias("elastic_net_param"),
        "accuracy", "f1",
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weighted F1 of every random-forest grid point over three folds."""
    train, _, roles = _train_and_test(spark, data_dir)
    means = T.cross_validate(train, roles, lambda **p: T.forest(p["numTrees"], p["maxDepth"]),
                             T.FOREST_GRID, fold_seed=91)
    best_i = max(range(len(means)), key=lambda i: (means[i], -i))
    tuned = T.Tuned("random_forest", T.FOREST_GRID, means, T.FOREST_GRID[best_i], None)
    return T.grid_table(spark, tuned, [("numTrees", "num_trees", "int"), ("maxDepth", "max_depth", "int")])


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weighted F1 of every logistic-regression grid point over three folds."""
    train, _, roles = _train_and_test(spark, data_dir)
    means = T.cross_validate(train, roles, lambda **p: T.logistic(p["regParam"], p["elasticNetParam"]),
                             T.LOGISTIC_GRID, fold_seed=92)
    best_i = max(range(len(means)), key=lambda i: (means[i], -i))
    tuned = T.Tuned("logistic_regression", T.LOGISTIC_GRID, means, T.LOGISTIC_GRID[best_i], None)
    return T.grid_table(
        spark, tuned, [("regParam", "reg_param", "double"), ("elasticNetParam", "elastic_net_param", "double")]
    )


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the published random forest, also written as headed CSV."""
    _, test, _ = _train_and_test(spark, data_dir)
    model = T.load_model(published_model(spark, data_dir, "random_forest"))
    path = f"{new_work_dir(spark, 'predictions')}/random_forest"
    csvio.write_csv(T.predict(model, test, KEY), path)
    return csvio.read_csv(spark, path, schema=None).select(
        KEY, F.col("label").cast("double"), F.col("prediction").cast("double")
    )


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest pipeline, store it, load it back and score the test rows with
    both; ``same`` tells whether the two predictions agree."""
    train, test, roles = _train_and_test(spark, data_dir)
    model = T.fit_full(train, roles, T.forest())
    path = f"{new_work_dir(spark, 'models')}/random_forest"
    T.save_model(model, path)
    before = T.predict(model, test, KEY).select(KEY, F.col("prediction").alias("prediction"))
    after = T.predict(T.load_model(path), test, KEY).select(KEY, F.col("prediction").alias("reloaded_prediction"))
    return before.join(after, KEY).withColumn("same", F.col("prediction") == F.col("reloaded_prediction"))


def landing_rows_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows in warehouse form, repeats collapsed, prepared by the training rules."""
    batch = collapse_repeats(to_warehouse_rows(accident_landing(spark, data_dir)))
    return M.training_frame(batch, KEY)[0]


def score_with_stored_model(path: str, rows: DataFrame, table: str | None = None) -> DataFrame:
    """Load a stored pipeline and predict a class (0-3) for each row; optionally store
    the predictions as a table."""
    pred = T.predict(T.load_model(path), rows, KEY).select(KEY, "prediction")
    if table is not None:
        pred.write.mode("overwrite").saveAsTable(table)
        return rows.sparkSession.table(table)
    return pred


def score_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the landed rows with the published random forest, loaded from storage."""
    from roadwise.plans.warehouse import new_warehouse

    path = published_model(spark, data_dir, "random_forest")
    _, database = new_warehouse(spark, "scores")
    return score_with_stored_model(path, landing_rows_for_scoring(spark, data_dir), f"{database}.landing_scores")


def train_severity_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job: features, split, both classifiers, predictions, comparison."""
    out, models = new_work_dir(spark, "training"), models_folder(spark, data_dir)
    return run_training(accident_rows(spark, data_dir), out, models)


def run_training(rows: DataFrame, out_dir: str, models: str | None = None) -> DataFrame:
    """Prepare, split, tune both classifiers, and replace the models in the folder ``models``
    (``out_dir``'s own by default). Publish under ``out_dir``: train and test features as JSON lines (``data/train``,
    ``data/test``), each model's test predictions as headed CSV
    (``output/<name>_predictions``) and the comparison table (``output/evaluation``).
    Returns the comparison table."""
    spark = rows.sparkSession
    frame, roles = M.training_frame(rows, KEY)
    export_features(frame, roles, f"{out_dir}/data")
    split = _split(frame).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    results = []
    for kind in ("random_forest", "logistic_regression"):
        t = train_model(kind, train, test, roles, f"{models or out_dir + '/models'}/{kind}")
        csvio.write_csv(t.test_predictions.select("label", "prediction"), f"{out_dir}/output/{kind}_predictions")
        results.append(t.metrics)
    evaluation = E.compare_models(results)
    csvio.write_csv(evaluation, f"{out_dir}/output/evaluation", single_file=True)
    split.unpersist()
    return csvio.read_csv(spark, f"{out_dir}/output/evaluation", None).select(
        "model", F.col("accuracy").cast("double"), F.col("f1").cast("double")
    )


def _fit_balanced(train: DataFrame, roles: M.Roles, folder: str) -> PipelineModel:
    """Fit and store a logistic regression in which every severity weighs the same."""
    model = T.fit_full(T.with_balanced_weights(train), roles, T.logistic(weight="weight"))
    T.save_model(model, folder)
    return model


def train_balanced_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a logistic regression in which every severity weighs the same, so that
    it recognises rare severe accidents; its recall per severity on the test rows beside
    that of the published unweighted model."""
    train, test, roles = _train_and_test(spark, data_dir)
    model = _fit_balanced(train, roles, f"{models_folder(spark, data_dir)}/{BALANCED}")
    plain = T.load_model(published_model(spark, data_dir, "logistic_regression"))
    found = E.recall_by_severity(T.predict(model, test, KEY))
    usual = E.recall_by_severity(T.predict(plain, test, KEY), "plain_recall").drop("test_rows")
    severities = spark.range(1, 5).select(F.col("id").cast("int").alias("severity"))
    joined = severities.join(found, "severity", "left").join(usual, "severity", "left")
    return joined.select("severity", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "recall", "plain_recall")


def severity_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stored balanced severity model loses on the test rows when the values of one
    feature are shuffled, for each of its features. The model is trained only if none is stored."""
    train, test, roles = _train_and_test(spark, data_dir)
    folder = f"{models_folder(spark, data_dir)}/{BALANCED}"
    if not T.has_model(spark, folder):
        _fit_balanced(train, roles, folder)
    return permutation_importance(T.load_model(folder), test, roles, KEY)


def backtest_by_year(frame: DataFrame, roles: M.Roles, parallelism: int = 4) -> DataFrame:
    """Per calendar year but the first: the quality, on that year's rows, of a logistic
    regression trained on all earlier years, beside always predicting their most frequent
    label. Years are independent, so a few are trained at the same time."""
    spark = frame.sparkSession
    dated = frame.withColumn("_year", F.year("start_time")).persist(StorageLevel.MEMORY_AND_DISK)
    counts = dated.groupBy("_year", "label").count().collect()  # a few labels per year
    years = sorted({r["_year"] for r in counts})

    def backtest(year: int) -> tuple:
        before: Counter = Counter()
        for r in counts:
            if r["_year"] < year:
                before[r["label"]] += r["count"]
        usual = min(before, key=lambda label: (-before[label], label))
        train, test = dated.where(F.col("_year") < year), dated.where(F.col("_year") == year)
        found = T.predict(T.fit_full(train, roles, T.logistic()), test, KEY)
        both = found.select("label", F.explode(F.array(
            F.struct(F.lit("model").alias("by"), "prediction"), F.struct(F.lit("usual").alias("by"), F.lit(usual).alias("prediction"))
        )).alias("_p")).select("label", "_p.*")
        quality = {r["by"]: r for r in E.evaluate(both, groups=("by",)).collect()}
        rows = sum(r["count"] for r in counts if r["_year"] == year)
        return year, sum(before.values()), rows, quality["model"]["accuracy"], quality["model"]["f1"], quality["usual"]["f1"]

    try:
        with ThreadPoolExecutor(parallelism) as pool:
            results = list(pool.map(backtest, years[1:]))
    finally:
        dated.unpersist()
    schema = "test_year int, train_rows long, test_rows long, accuracy double, f1 double, baseline_f1 double"
    return spark.createDataFrame(results, schema)


def backtest_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a severity model trained on past years predicts the next one."""
    frame, roles = _frame(spark, data_dir)
    finite = [F.abs(F.col(c)) < F.lit(float("inf")) for c in ("start_lat", "start_lng")]  # not a number is the largest value
    return backtest_by_year(frame.where(finite[0] & finite[1]), roles)


def landing_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input column, how far the landed rows differ from the training rows, to know
    when the severity models need training again."""
    frame, roles = _frame(spark, data_dir)
    return stability_index(frame, landing_rows_for_scoring(spark, data_dir), roles)


def majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of always predicting the most common severity."""
    return E.majority_class_baseline(accident_rows(spark, data_dir))


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of each model's stored predictions."""
    return E.evaluate(scored_rows(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of each model's stored predictions."""
    return E.confusion_counts(scored_rows(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per class and model."""
    return E.per_class_metrics(scored_rows(spark, data_dir)).drop("correct")


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few stored predictions behind the tag 'prediction_sample'."""
    return preview(scored_rows(spark, data_dir), 5, tag="prediction_sample")
