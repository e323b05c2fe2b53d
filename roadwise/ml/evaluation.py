"""Classifier metrics from one confusion-count aggregation.

Predictions are reduced once to ``(group, label, prediction, rows)``, which has at most
classes x classes rows per group; accuracy, per-class precision/recall/F1 and the
weighted F1 are all derived from that small table with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(pred: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    """Rows per (group, label, prediction) pair that occurs."""
    return pred.groupBy(*groups, "label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_metrics(pred: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    """Per group and class (seen as a label or a prediction): support, predicted,
    precision, recall and F1; a ratio with a zero denominator is 0.0.

    Each cell counts for its label and for its prediction in one aggregation, so ``pred``,
    which may have a model to apply, is computed once."""
    cells = confusion_counts(pred, groups).withColumn("_side", F.explode(F.array(F.lit("label"), F.lit("prediction"))))
    as_label = F.col("_side") == "label"
    hit = F.col("label") == F.col("prediction")
    cells = cells.withColumn("class_label", F.when(as_label, F.col("label")).otherwise(F.col("prediction")))
    # Unknown classes and groups aren't equal to each other, so their two sides stay apart.
    unknown = reduce(or_, (F.col(c).isNull() for c in (*groups, "class_label")))
    totals = cells.groupBy(*groups, "class_label", F.when(unknown, F.col("_side")).alias("_apart")).agg(
        F.sum(F.when(as_label, F.col("rows")).otherwise(0)).alias("support"),
        F.sum(F.when(as_label & hit, F.col("rows")).otherwise(0)).alias("correct"),
        F.sum(F.when(as_label, 0).otherwise(F.col("rows"))).alias("predicted"),
    )
    precision = _ratio(F.col("correct"), F.col("predicted"))
    recall = _ratio(F.col("correct"), F.col("support"))
    return (
        totals.withColumn("precision", precision.cast("double"))
        .withColumn("recall", recall.cast("double"))
        .withColumn(
            "f1",
            _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        )
        .select(*groups, "class_label", F.col("support").cast("long"), F.col("predicted").cast("long"),
                "correct", "precision", "recall", "f1")
    )


def evaluate(pred: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    """Per group: accuracy, and F1 per true class weighted by that class's share of rows."""
    pcm = per_class_metrics(pred, groups)
    return pcm.groupBy(*groups).agg(
        (F.sum("correct") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1"),
    )


def majority_class_baseline(df: DataFrame, severity: str = "severity") -> DataFrame:
    """Accuracy and weighted F1 of always predicting the most common severity."""
    counts = (
        df.where(F.col(severity).between(1, 4))
        .groupBy(severity)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", F.sum("n").over(Window.partitionBy()))
    )
    top = counts.orderBy(F.col("n").desc(), F.col(severity).asc()).limit(1)
    share = F.col("n") / F.col("total")
    return top.select(
        (F.col(severity) - F.lit(1.0)).alias("majority_label"),
        share.alias("accuracy"),
        (share * F.lit(2.0) * share / (F.lit(1.0) + share)).alias("f1"),
    )


def compare_models(results: Sequence[DataFrame]) -> DataFrame:
    """One ``model, accuracy, f1`` row per evaluated model, from per-model metric rows."""
    combined = results[0]
    for other in results[1:]:
        combined = combined.unionByName(other)
    return combined.select("model", "accuracy", "f1")


def recall_by_severity(predictions: DataFrame, out: str = "recall") -> DataFrame:
    """Per severity (class plus 1) that occurs: ``test_rows`` and the share of them
    predicted as that severity."""
    hit = (F.col("prediction") == F.col("label")).cast("double")
    severity = (F.col("label") + 1).cast("int").alias("severity")
    return predictions.groupBy(severity).agg(F.count(F.lit(1)).alias("test_rows"), F.avg(hit).alias(out))
