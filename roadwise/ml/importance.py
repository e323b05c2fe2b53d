"""Permutation importance: what a model loses when one feature is shuffled."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwise.ml.features import Roles, as_array
from roadwise.ml.training import scoring_steps

GROUP_ROWS = 10_000  # rows among which values are exchanged, on average


def feature_names(roles: Roles) -> list[str]:
    """The features in vector order; a category index bears its column's name."""
    return roles.categorical + roles.feature_columns()[len(roles.categorical):]


def permutation_importance(model: PipelineModel, test: DataFrame, roles: Roles, key: str = "id", seed: int = 7) -> DataFrame:
    """``feature, score, shuffled_score, importance`` of every feature of a fitted pipeline.

    A score is the mean, over the classes with test rows, of the share of rows recognised.
    The test rows are laid out in random order in random groups, and every row takes the
    value of the next row of its group, the last that of the first. That exchanges a
    feature's values at random without bringing all rows into one task, and a single pass scores
    all features. Without test rows the three numbers are null.
    """
    *steps, classifier = scoring_steps(model)
    groups = max(1, test.count() // GROUP_ROWS)
    vectors = PipelineModel(steps).transform(test).select(
        "label", as_array("scaledFeatures").alias("own"),
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(groups)).alias("_group"), F.xxhash64(F.lit(seed + 1), key).alias("_order"),
    )
    group = Window.partitionBy("_group").orderBy("_order")
    following = F.coalesce(F.lead("own").over(group), F.first("own").over(group))
    names = feature_names(roles)
    # Position -1 leaves the row as it is.
    tried = vectors.withColumn("other", following).select(
        "label", "own", "other", F.explode(F.sequence(F.lit(-1), F.lit(len(names) - 1))).alias("at")
    )
    mixed = F.transform("own", lambda x, i: F.when(i == F.col("at"), F.get("other", i)).otherwise(x))
    predicted = classifier.transform(tried.select("label", "at", array_to_vector(mixed).alias("scaledFeatures")))
    recall = predicted.groupBy("at", "label").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("recall"))
    scores = recall.groupBy("at").agg((F.sum("recall") / F.count("recall")).alias("score"))
    found = dict(scores.collect())  # one row per feature
    rows = [(name, found.get(-1), found.get(i), found[-1] - found[i] if found else None) for i, name in enumerate(names)]
    return test.sparkSession.createDataFrame(rows, "feature string, score double, shuffled_score double, importance double")
