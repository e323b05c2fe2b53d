"""Areas in which accidents cluster more than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hotspots(df: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Accidents per grid cell, with the Getis-Ord Gi* statistic of the 3 by 3 cells around it.

    ``z_score`` tells by how many standard deviations ``nearby_count``, the accidents of the
    block, exceeds what as many cells with average counts would hold; null where that isn't
    defined, as with one cell or equal counts. Only cells with accidents count. Rows with a
    position out of range are left out, and blocks end at the 180th meridian.

    Each cell sends its count to its nine neighbours, so the blocks need one small shuffle and no join.
    """
    inside = F.col("start_lat").between(-90, 90) & F.col("start_lng").between(-180, 180)
    lat, lng = [F.floor(F.col(c) * F.lit(float(cells_per_degree))).cast("int") for c in ("start_lat", "start_lng")]
    cells = df.where(inside).groupBy(lat.alias("lat"), lng.alias("lng")).agg(F.count(F.lit(1)).alias("n"))
    steps = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    sent = cells.select("lat", "lng", "n", F.explode(steps).alias("step"))
    blocks = (
        sent.groupBy((F.col("lat") + F.col("step.y")).alias("cell_lat"), (F.col("lng") + F.col("step.x")).alias("cell_lng"))
        .agg(
            F.sum(F.when((F.col("step.y") == 0) & (F.col("step.x") == 0), F.col("n"))).alias("accident_count"),
            F.sum("n").alias("nearby_count"),
            F.count(F.lit(1)).alias("_w"),
        )
        .where(F.col("accident_count").isNotNull())
    )
    # The variance comes from whole numbers, so equal counts give exactly 0.
    whole = F.col("n").cast("decimal(19,0)")
    total = cells.agg(
        F.count(F.lit(1)).alias("_cells"),
        F.sum("n").alias("_sum"),
        (F.count(F.lit(1)) * F.sum(whole * whole) - F.sum(whole) * F.sum(whole)).cast("double").alias("_spread"),
    )
    n, w = F.col("_cells").cast("double"), F.col("_w").cast("double")
    deviation = F.sqrt("_spread") / n
    width = F.sqrt((n * w - w * w) / F.nullif(n - 1, F.lit(0.0)))
    z = (F.col("nearby_count") - F.col("_sum") / n * w) / F.nullif(deviation * width, F.lit(0.0))
    # ``total`` is a single row.
    return blocks.crossJoin(F.broadcast(total)).select(
        "cell_lat", "cell_lng", "accident_count", "nearby_count", z.alias("z_score")
    )
