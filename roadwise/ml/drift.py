"""How far a batch of model input differs from the rows that models were trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwise.ml.features import Roles


def _counts(train: DataFrame, batch: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """``feature, value`` with its training rows ``a`` and batch rows ``b``, for every value found."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns]))
    sides = train.select(pairs.alias("p"), F.lit(1).alias("a")).union(batch.select(pairs.alias("p"), F.lit(0).alias("a")))
    return sides.groupBy("p.feature", "p.value").agg(F.sum("a").alias("a"), F.sum(1 - F.col("a")).alias("b"))


def stability_index(train: DataFrame, batch: DataFrame, roles: Roles, floor: float = 0.0001) -> DataFrame:
    """``feature`` and ``psi``, the population stability index, for every categorical, numeric
    and flag column; null if either side has no rows.

    A category or flag has one bin per value. Numbers are cut at the deciles of the training
    rows, each bin including its upper cut. Shares below ``floor`` are raised to it. The
    deciles are exact: they come from the counts of distinct values, whose number is limited
    by the precision of the instruments.
    """
    below = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    numbers = _counts(train, batch, roles.numeric, "double")
    trained = F.sum("a").over(Window.partitionBy("feature"))
    # The number of cuts below a value is the number of whole tenths of the training rows below it.
    tenths = F.least(F.lit(9), F.floor(10 * F.coalesce(F.sum("a").over(below), F.lit(0)) / F.nullif(trained, F.lit(0))))
    bins = (
        numbers.withColumn("value", tenths.cast("string")).groupBy("feature", "value")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .union(_counts(train, batch, roles.categorical + roles.flags, "string"))
    )

    def share(side: str) -> Column:
        total = F.sum(side).over(Window.partitionBy("feature"))
        return F.when(total > 0, F.greatest(F.col(side) / total, F.lit(floor)))

    shares = bins.select("feature", share("a").alias("a"), share("b").alias("b"))
    term = (F.col("b") - F.col("a")) * F.ln(F.col("b") / F.col("a"))
    names = [(c,) for c in roles.categorical + roles.numeric + roles.flags]
    found = shares.groupBy("feature").agg(F.sum(term).alias("psi"))
    return train.sparkSession.createDataFrame(names, "feature string").join(found, "feature", "left")
