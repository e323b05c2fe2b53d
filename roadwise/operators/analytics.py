"""Aggregations over warehouse rows: severity rates, bands, top lists and time profiles.

Each operator is a plain ``DataFrame -> DataFrame`` function with its column names and
constants as parameters. Grouped aggregations run as partial (map-side) aggregation,
then one shuffle of the partial results, so a hot key such as one very large city costs
no more than any other. Totals that a share needs come from a window over the already
aggregated rows, whose number is bounded by the number of groups, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwise.functions.rates import high_severity_count, percent_half_up
from roadwise.schema import FLAG_COLUMNS, HIGH_SEVERITY

# Wind-speed bands: upper edges (exclusive) in mph and their labels.
WIND_SPEED_EDGES = [5, 15, 25, 35]
WIND_SPEED_LABELS = [
    "1: 0-5 mph (Calm)",
    "2: 5-15 mph (Light)",
    "3: 15-25 mph (Moderate)",
    "4: 25-35 mph (Strong)",
    "5: 35+ mph (Very Strong)",
]

# Visibility bands: upper edges (exclusive) in miles and their labels.
VISIBILITY_EDGES = [1, 3, 7, 10]
VISIBILITY_LABELS = [
    "1: 0-1 mi (Near Zero)",
    "2: 1-3 mi (Low)",
    "3: 3-7 mi (Moderate)",
    "4: 7-10 mi (Good)",
    "5: 10+ mi (Clear)",
]


def bucketize(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a value by the first ``value < edge`` that holds, else by the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = None
    for edge, label in zip(edges, labels):
        cond = c < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def high_severity_rate(
    df: DataFrame,
    keys: Sequence[str | Column],
    severity: str = "severity",
    threshold: int = HIGH_SEVERITY,
) -> DataFrame:
    """Per group: ``accident_count`` and ``high_severity_pct`` (half-up, 2 decimals).

    A null severity counts only in ``accident_count``.
    """
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("accident_count"),
            high_severity_count(severity, threshold).alias("_high"),
        )
        .withColumn("high_severity_pct", percent_half_up(F.col("_high"), F.col("accident_count")))
        .drop("_high")
    )


def share_of_total(df: DataFrame, value: str, out: str = "percentage") -> DataFrame:
    """Add ``round(100 * value / sum(value) over all rows, 2)``; use on aggregated rows."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(out, percent_half_up(F.col(value), total))


def top_k(df: DataFrame, by: Sequence[Column], k: int | None = None) -> DataFrame:
    """Order by ``by`` (ties broken by the columns given last) and keep ``k`` rows."""
    ordered = df.orderBy(*by)
    return ordered.limit(k) if k is not None else ordered


def unpivot_flags(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """One ``(road_feature, *keep)`` row per true flag; false and null emit nothing."""
    stacked = df.select(
        *keep,
        F.explode(
            F.array(*[F.when(F.col(f), F.lit(f)) for f in flags])
        ).alias("road_feature"),
    )
    return stacked.where(F.col("road_feature").isNotNull())


def road_feature_impact(
    df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS, severity: str = "severity"
) -> DataFrame:
    """``road_feature, accident_count, high_severity_pct`` for each flag that is ever true.

    All flags are counted in a single pass (two conditional counts per flag), and only
    the resulting one-row summary is unpivoted, instead of multiplying every input row
    by the number of flags.
    """
    high = F.col(severity) >= F.lit(HIGH_SEVERITY)
    aggs = []
    for f in flags:
        aggs.append(F.count_if(F.col(f)).alias(f"{f}__n"))
        aggs.append(F.count_if(F.col(f) & high).alias(f"{f}__h"))
    summary = df.agg(*aggs)
    pairs = ", ".join(f"'{f}', `{f}__n`, `{f}__h`" for f in flags)
    long = summary.selectExpr(f"stack({len(flags)}, {pairs}) as (road_feature, accident_count, _high)")
    return (
        long.where(F.col("accident_count") > 0)
        .select(
            "road_feature",
            F.col("accident_count").cast("long").alias("accident_count"),
            percent_half_up(F.col("_high"), F.col("accident_count")).alias("high_severity_pct"),
        )
        .orderBy(F.col("accident_count").desc(), F.col("road_feature").asc())
    )


def banded_severity(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str]) -> DataFrame:
    """``bucket, accident_count, high_severity_pct`` over rows with a non-null ``column``."""
    banded = df.where(F.col(column).isNotNull()).select(
        bucketize(F.col(column), edges, labels).alias("bucket"), "severity"
    )
    return high_severity_rate(banded, ["bucket"]).orderBy("bucket")


def wind_speed_severity(df: DataFrame) -> DataFrame:
    """High-severity rate per wind-speed band (edges 5, 15, 25, 35 mph)."""
    return banded_severity(df, "wind_speed_mph", WIND_SPEED_EDGES, WIND_SPEED_LABELS)


def visibility_severity(df: DataFrame) -> DataFrame:
    """High-severity rate per visibility band (edges 1, 3, 7, 10 miles)."""
    return banded_severity(df, "visibility_mi", VISIBILITY_EDGES, VISIBILITY_LABELS)


def top_cities(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (city, state) pairs with most rows; a null state is its own group."""
    counts = (
        df.where(F.col("city").isNotNull())
        .groupBy("city", "state")
        .agg(F.count(F.lit(1)).alias("accident_count"))
    )
    return top_k(
        counts,
        [F.col("accident_count").desc(), F.col("city").asc(), F.col("state").asc_nulls_first()],
        k,
    )


def hourly_counts(df: DataFrame, time_col: str = "start_time", tz: str | None = None) -> DataFrame:
    """Rows per hour of the wall-clock time; ``tz`` optionally shifts from UTC first."""
    ts = F.col(time_col)
    if tz is not None:
        ts = F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("accident_count"))
        .orderBy("hour")
    )


def severity_by_hour(df: DataFrame, time_col: str = "start_time") -> DataFrame:
    """High-severity rate per hour of the wall-clock time."""
    rows = df.where(F.col(time_col).isNotNull()).select(F.hour(time_col).alias("hour"), "severity")
    return high_severity_rate(rows, ["hour"]).orderBy("hour")


def top_weather_conditions(df: DataFrame, min_count: int = 100, k: int = 15) -> DataFrame:
    """Conditions seen in more than ``min_count`` rows: the ``k`` largest, with their rate."""
    rates = high_severity_rate(df.where(F.col("weather_condition").isNotNull()), ["weather_condition"])
    return top_k(
        rates.where(F.col("accident_count") > F.lit(min_count)),
        [F.col("accident_count").desc(), F.col("weather_condition").asc()],
        k,
    )


def severity_distribution(df: DataFrame) -> DataFrame:
    """``severity, accident_count, percentage`` of all rows, ordered by severity."""
    counts = df.groupBy("severity").agg(F.count(F.lit(1)).alias("accident_count"))
    return share_of_total(counts, "accident_count").orderBy(F.col("severity").asc_nulls_first())


def high_severity_by(df: DataFrame, key: str) -> DataFrame:
    """Count and high-severity share per value of ``key``, largest groups first."""
    return high_severity_rate(df, [key]).orderBy(
        F.col("accident_count").desc(), F.col(key).asc_nulls_first()
    )


def state_share_of_accidents(df: DataFrame) -> DataFrame:
    """Rows per state and their share of all rows, largest first."""
    counts = df.groupBy("state").agg(F.count(F.lit(1)).alias("accident_count"))
    return share_of_total(counts, "accident_count").orderBy(
        F.col("accident_count").desc(), F.col("state").asc_nulls_first()
    )


def yearly_severity_mix(df: DataFrame, time_col: str = "start_time") -> DataFrame:
    """Rows per (year, severity) and each severity's share within its year."""
    counts = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.year(time_col).alias("year"), "severity")
        .agg(F.count(F.lit(1)).alias("accident_count"))
    )
    year_total = F.sum("accident_count").over(Window.partitionBy("year"))
    return counts.withColumn(
        "year_share", percent_half_up(F.col("accident_count"), year_total)
    ).orderBy("year", F.col("severity").asc_nulls_first())


def severity_by_weekday(df: DataFrame, time_col: str = "start_time") -> DataFrame:
    """Count and high-severity share per ISO weekday (1 = Monday) of the wall-clock time."""
    rows = df.where(F.col(time_col).isNotNull()).select(
        (F.weekday(time_col) + F.lit(1)).alias("weekday"),
        F.date_format(time_col, "EEEE").alias("weekday_name"),
        "severity",
    )
    return high_severity_rate(rows, ["weekday", "weekday_name"]).orderBy("weekday")


def monthly_accident_counts(df: DataFrame, time_col: str = "start_time") -> DataFrame:
    """Rows per calendar month ('YYYY-MM') of the wall-clock time."""
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.date_format(time_col, "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("accident_count"))
        .orderBy("month")
    )


def row_count(df: DataFrame, out: str = "accidents_count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def partition_counts(df: DataFrame, key: str = "state", k: int = 5) -> DataFrame:
    """Rows per value of the partition column, the ``k`` largest first."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return top_k(counts, [F.col("row_count").desc(), F.col(key).asc_nulls_first()], k)


def dataset_overview(df: DataFrame) -> DataFrame:
    """Record count, column count and distinct non-null states."""
    return df.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.count_distinct("state").alias("state_count"),
    )


def peak_open(df: DataFrame, key: str = "state", start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Per ``key``: ``peak_open``, the most incidents open at one moment, and ``peak_start``,
    the earliest moment at which that many were open.

    An incident is open from ``start`` until just before ``end``; rows that don't end after
    they start are left out. Openings and closings are summed in order within each day,
    then across the days, so the largest ordered group is one day of one key and a key
    with very many incidents still spreads over many tasks.
    """
    opened = F.struct(F.col(start).alias("at"), F.lit(1).alias("change"))
    closed = F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"))
    changes = (
        df.where(F.col(end) > F.col(start))
        .select(key, F.explode(F.array(opened, closed)).alias("_c"))
        .groupBy(key, F.to_date("_c.at").alias("_day"), F.col("_c.at").alias("_at"))
        .agg(F.sum("_c.change").alias("_change"))
    )
    in_day = Window.partitionBy(key, "_day").orderBy("_at")
    days = (
        changes.withColumn("_open", F.sum("_change").over(in_day))
        .groupBy(key, "_day")
        .agg(F.sum("_change").alias("_net"), F.min(F.struct((-F.col("_open")).alias("n"), "_at")).alias("_top"))
    )
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("_net").over(earlier), F.lit(0))
    tops = days.select(key, F.struct((F.col("_top.n") - carried).alias("n"), F.col("_top._at").alias("at")).alias("_top"))
    best = tops.groupBy(key).agg(F.min("_top").alias("_top"))
    return best.select(key, (-F.col("_top.n")).alias("peak_open"), F.col("_top.at").alias("peak_start")).orderBy(key)


def earliest_records(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` earliest rows by start time (then id), null times last."""
    return top_k(
        df.select("id", "source", "severity", "start_time", "city", "state"),
        [F.col("start_time").asc_nulls_last(), F.col("id").asc_nulls_last()],
        k,
    )


def preview(
    df: DataFrame, n: int = 5, tag: str | None = None, order_by: Sequence[Column] | None = None
) -> DataFrame:
    """``n`` rows (the first ``n`` by ``order_by`` when given), optionally behind a literal
    ``tag`` column."""
    cols = ([F.lit(tag).alias("tag")] if tag is not None else []) + [F.col(c) for c in df.columns]
    picked = df.orderBy(*order_by) if order_by else df
    return picked.select(*cols).limit(n)
