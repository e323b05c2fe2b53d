"""Daily accident forecasts per state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwise.runtime import written

LEVEL_DAYS = 56  # the days whose mean gives a state's level
WEEKDAY_DAYS = 364  # the days from which the weekly cycle is learned


def _forecast_from(daily: DataFrame, first: dt.date, last: dt.date) -> tuple[Column, Column]:
    """A state's mean daily accidents up to ``last``, as an aggregate over its days, and the
    factor of a day's weekday, learned from all states together."""
    days = min(LEVEL_DAYS, (last - first).days + 1)
    since = last - dt.timedelta(LEVEL_DAYS)
    recent = (F.col("day") > F.lit(since)) & (F.col("day") <= F.lit(last))
    level = F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)) / F.lit(float(max(days, 1)))
    year = (F.col("day") > F.lit(last - dt.timedelta(WEEKDAY_DAYS))) & (F.col("day") <= F.lit(last))
    sums = dict(daily.where(year).groupBy(F.weekday("day")).agg(F.sum("n")).collect())  # at most seven rows
    whole_weeks = (last - first).days + 1 >= WEEKDAY_DAYS
    shares = [7 * sums.get(d, 0) / sum(sums.values()) if whole_weeks and sums else 1.0 for d in range(7)]
    return level, F.element_at(F.array(*[F.lit(s) for s in shares]), F.weekday("accident_day") + 1)


def forecast_daily(df: DataFrame, key: str = "state", horizon: int = 28) -> DataFrame:
    """Per ``key`` and day, for the last ``horizon`` known days and as many after them: the
    actual count (null in the future), the count ``horizon`` days earlier, and a forecast.

    The forecast is the key's mean over the last eight weeks, times the share that the weekday
    has in the accidents of all keys over a year. Known days are forecast from the days before
    the first of them, so comparing them with the actual counts shows how good forecasts are.
    """
    known = df.where(F.col("start_time").isNotNull())
    daily = written(known.groupBy(key, F.to_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("n")), "daily-counts")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        first = last = dt.date(1970, 1, 1)  # no rows, so no key and no result row either
    tested_level, tested_factor = _forecast_from(daily, first, last - dt.timedelta(horizon))
    next_level, next_factor = _forecast_from(daily, first, last)
    recent = F.when(F.col("day") > F.lit(last - dt.timedelta(2 * horizon)), F.struct("day", "n"))
    keys = daily.groupBy(key).agg(
        tested_level.alias("_tested"), next_level.alias("_next"), F.map_from_entries(F.collect_list(recent)).alias("_counts")
    )
    span = F.sequence(F.lit(last - dt.timedelta(horizon - 1)), F.lit(last + dt.timedelta(horizon)))
    days = keys.select("*", F.explode(span).alias("accident_day"))
    future = F.col("accident_day") > F.lit(last)

    def count_on(day: Column) -> Column:
        return F.coalesce(F.try_element_at("_counts", day), F.lit(0)).cast("long")

    return days.select(
        key, "accident_day",
        F.when(~future, count_on(F.col("accident_day"))).alias("actual_count"),
        count_on(F.date_sub("accident_day", horizon)).alias("naive_count"),
        F.when(future, F.col("_next") * next_factor).otherwise(F.col("_tested") * tested_factor).alias("forecast"),
    )
