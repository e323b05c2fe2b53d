"""Missing weather values from the nearest reading of the same weather station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The values of a weather reading.
WEATHER_COLUMNS = [
    "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi",
    "wind_direction", "wind_speed_mph", "precipitation_in", "weather_condition",
]
_STATION = "airport_code"


def _shifted(at: str, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), F.col(at))


def fill_from_station(rows: DataFrame, hours: int = 3) -> DataFrame:
    """Each row's ``id``, its weather values with gaps filled, and how many were ``filled``.

    A null or NaN takes the column's value from the reading at the same station that is
    nearest to the row's start time and at most ``hours`` away; of two equally near ones the
    earlier counts, and of several at one time that of the least id. Values stay null where
    no reading is near enough.

    Readings are first reduced to one for each station and time, and asked for once for each
    station and start time. They are ordered within a station's day, so the largest group is
    bounded by the moments of a day however many accidents a station has. Readings near
    midnight count for all days that they are near to.
    """
    kinds = dict(rows.dtypes)
    known = {c: F.when(~F.isnan(c), F.col(c)) if kinds[c] == "double" else F.col(c) for c in WEATHER_COLUMNS}
    rows = rows.select("id", _STATION, "start_time", "weather_timestamp", *[v.alias(c) for c, v in known.items()])
    readings = (
        rows.where(F.col(_STATION).isNotNull() & F.col("weather_timestamp").isNotNull())
        .groupBy(_STATION, F.col("weather_timestamp").alias("at"))
        .agg(*[F.min(F.when(F.col(c).isNotNull(), F.struct("id", F.col(c).alias("value")))).alias(c) for c in WEATHER_COLUMNS])
    )
    days = F.sequence(F.to_date(_shifted("at", -hours)), F.to_date(_shifted("at", hours)))
    readings = readings.select(
        _STATION, "at", F.explode(days).alias("day"), F.lit(False).alias("asked"),
        *[F.when(F.col(c).isNotNull(), F.struct("at", f"{c}.value")).alias(c) for c in WEATHER_COLUMNS],
    )
    gaps = F.lit(False)
    for c in WEATHER_COLUMNS:
        gaps = gaps | F.col(c).isNull()
    asked = rows.where(gaps & F.col(_STATION).isNotNull() & F.col("start_time").isNotNull())
    asked = asked.select(_STATION, F.col("start_time").alias("at")).distinct()
    asked = asked.withColumns({"day": F.to_date("at"), "asked": F.lit(True)})

    moments = readings.unionByName(asked, allowMissingColumns=True)
    in_day = Window.partitionBy(_STATION, "day")
    earlier = in_day.orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    later = in_day.orderBy(F.desc("at"), "asked").rowsBetween(Window.unboundedPreceding, 0)

    def nearest(c: str) -> Column:
        near = []
        for side in (f"{c}_earlier", f"{c}_later"):
            away = F.abs(F.timestamp_diff("MICROSECOND", F.col(f"{side}.at"), F.col("at")))
            near.append(F.when(away <= hours * 3_600_000_000, F.struct(away.alias("away"), f"{side}.at", f"{side}.value")))
        return F.least(*near)["value"]

    sides = {f"{c}_earlier": F.last(c, ignorenulls=True).over(earlier) for c in WEATHER_COLUMNS}
    sides |= {f"{c}_later": F.last(c, ignorenulls=True).over(later) for c in WEATHER_COLUMNS}
    found = moments.withColumns(sides).where("asked")
    found = found.select(_STATION, F.col("at").alias("start_time"), *[nearest(c).alias(f"near_{c}") for c in WEATHER_COLUMNS])
    joined = rows.join(found, [_STATION, "start_time"], "left")
    filled = sum((F.col(c).isNull() & F.col(f"near_{c}").isNotNull()).cast("int") for c in WEATHER_COLUMNS)
    return joined.select("id", *[F.coalesce(c, f"near_{c}").alias(c) for c in WEATHER_COLUMNS], filled.alias("filled"))
