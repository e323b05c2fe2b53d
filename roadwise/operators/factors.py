"""Combinations of road, weather and light that go with severe accidents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwise.functions.rates import high_severity_count, percent_half_up
from roadwise.operators.analytics import (
    VISIBILITY_EDGES,
    VISIBILITY_LABELS,
    WIND_SPEED_EDGES,
    WIND_SPEED_LABELS,
    bucketize,
)
from roadwise.runtime import written
from roadwise.schema import FLAG_COLUMNS


def accident_factors() -> Column:
    """The factors of an accident as sorted texts: the names of its true flags, and its weather,
    daylight, visibility and wind band where known."""
    bands = {
        "visibility=": ("visibility_mi", VISIBILITY_EDGES, VISIBILITY_LABELS),
        "wind=": ("wind_speed_mph", WIND_SPEED_EDGES, WIND_SPEED_LABELS),
    }
    return F.array_sort(F.array_compact(F.array(
        *[F.when(F.col(f), F.lit(f)) for f in FLAG_COLUMNS],
        F.concat(F.lit("weather="), F.col("weather_condition")),
        F.concat(F.lit("daylight="), F.col("sunrise_sunset")),
        *[F.when(F.col(c).isNotNull(), F.concat(F.lit(name), bucketize(F.col(c), edges, labels)))
          for name, (c, edges, labels) in bands.items()],
    )))


def severe_combinations(df: DataFrame, factors: Column | None = None, min_percent: int = 1) -> DataFrame:
    """Every set of factors that at least ``min_percent`` % of all rows have together, with its
    accidents, high-severity share and ``lift``, that share against the one of all rows.

    Rows with equal factors are counted together first. Sets then grow by one factor at a time,
    in ascending order, and only from sets that are frequent themselves, because a set can't be
    more frequent than a part of it. So rare sets are never spelled out, however many factors a row has.
    """
    alike = written(
        df.groupBy((accident_factors() if factors is None else factors).alias("has"))
        .agg(F.count(F.lit(1)).alias("n"), high_severity_count().alias("high")),
        "factor-groups",
    )
    rows, severe = alike.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("high"), F.lit(0))).first()
    grown = alike.select("has", "n", "high", F.array().cast("array<string>").alias("chosen"))
    levels = []
    while True:
        # ``has`` keeps only the factors that may still follow the chosen ones.
        longer = grown.select("n", "high", "chosen", "has", F.posexplode("has").alias("at", "next")).select(
            "n", "high", F.concat("chosen", F.array("next")).alias("chosen"),
            F.slice("has", F.col("at") + 2, F.greatest(F.size("has"), F.lit(1))).alias("has"),
        )
        counts = longer.groupBy("chosen").agg(F.sum("n").alias("n"), F.sum("high").alias("high"))
        levels.append(written(counts.where(F.col("n") * 100 >= F.lit(min_percent * rows)), "frequent-factors"))
        if levels[-1].isEmpty():
            break
        grown = written(longer.join(levels[-1].select("chosen"), "chosen", "left_semi"), "factor-groups")
    share, overall = F.col("high") / F.col("n"), F.lit(severe / rows if severe else None).cast("double")
    return reduce(DataFrame.unionByName, levels).select(
        F.array_join("chosen", " + ").alias("factors"),
        F.size("chosen").alias("factor_count"),
        F.col("n").alias("accident_count"),
        percent_half_up(F.col("high"), F.col("n")).alias("high_severity_pct"),
        (share / overall).alias("lift"),
    )
