"""Accident counts for every combination of a dashboard's filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwise.functions.rates import high_severity_count, percent_half_up


def filter_cube(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """``grouped_by``, the filters, ``accident_count`` and ``high_severity_pct`` for each subset
    of ``filters`` and each combination of its values that occurs.

    ``grouped_by`` names the subset's filters, joined by commas. Filters outside the subset are
    null there, and so is a missing value, which forms a group of its own. The rows are counted
    once by all filters together; the subsets are added up from those counts, so the
    data isn't multiplied by the number of subsets.
    """
    names = list(filters)
    finest = df.groupBy(*[c.alias(n) for n, c in filters.items()]).agg(
        F.count(F.lit(1)).alias("_n"), high_severity_count().alias("_high")
    )
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(n) == 0, F.lit(n)) for n in names])
    sums = finest.cube(*names).agg(grouped_by.alias("grouped_by"), F.sum("_n").alias("_n"), F.sum("_high").alias("_high"))
    return sums.select(
        "grouped_by", *names, F.col("_n").alias("accident_count"),
        percent_half_up(F.col("_high"), F.col("_n")).alias("high_severity_pct"),
    )
