"""Reports of one accident by several sources, recognised by time and place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwise.functions.geo import ecef_columns
from roadwise.functions.timecols import wallclock_to_millis
from roadwise.operators.components import connected_components
from roadwise.runtime import written

SPOT = ["source", "start_time", "start_lat", "start_lng"]


def _matching_spots(spots: DataFrame, metres: float, minutes: int) -> DataFrame:
    """Pairs ``a``, ``b`` of spots from different sources within reach of each other.

    Each spot lies in one block of space and time, four times the reach wide and twice as long. The later
    spot of a pair also looks into every block that its reach touches, mostly one to four,
    so that an equality join on the block finds each pair once.
    """
    side, span = 4 * metres, 2 * minutes * 60_000
    reach = metres + 1  # covers the rounding of coordinates
    placed = spots.select(
        "spot", "source", "start_time", *[c.alias(n[-1]) for n, c in ecef_columns(F.col("start_lat"), F.col("start_lng")).items()],
        wallclock_to_millis(F.col("start_time")).alias("t"),
    )

    def block(value: Column, width: float) -> Column:
        return F.floor(value / F.lit(width)).cast("long")

    axes = ["x", "y", "z"]
    earlier = placed.select(
        *[F.col(c).alias(f"a_{c}") for c in placed.columns],
        *[block(F.col(c), side).alias(f"in_{c}") for c in axes], block(F.col("t"), span).alias("in_t"),
    )
    later = placed.withColumn("in_t", F.explode(F.sequence(block(F.col("t") - minutes * 60_000, span), block(F.col("t"), span))))
    for c in axes:
        later = later.withColumn(f"in_{c}", F.explode(F.sequence(block(F.col(c) - reach, side), block(F.col(c) + reach, side))))
    distance = F.sqrt(sum((F.col(c) - F.col(f"a_{c}")) * (F.col(c) - F.col(f"a_{c}")) for c in axes))
    in_order = F.struct("a_start_time", "a_spot") < F.struct("start_time", "spot")
    in_time = F.timestamp_diff("MICROSECOND", F.col("a_start_time"), F.col("start_time")) <= minutes * 60_000_000
    pairs = earlier.join(later, [f"in_{c}" for c in (*axes, "t")])
    return pairs.where(in_order & in_time & (F.col("source") != F.col("a_source")) & (distance <= metres)).select(
        F.col("a_spot").alias("a"), F.col("spot").alias("b")
    )


def merge_reports(df: DataFrame, metres: float = 250.0, minutes: int = 10) -> DataFrame:
    """Per report, the incident it belongs to: ``id``, ``incident_id``, ``reports``, ``sources``.

    Two reports match if their sources differ, they start at most ``minutes`` apart and lie at
    most ``metres`` apart in a straight line. Reports linked by a chain of matches are one
    incident, named by its smallest id; ``reports`` and ``sources`` count its reports and
    distinct sources. Reports without a match stand alone, as do those whose position is out
    of range or whose source, time or position is missing. ``id`` must be unique.

    Reports of one source with equal time and place match the same others, so they're compared
    as one spot; a place reported very often costs no more than any other.
    """
    reports = written(df.select("id", *SPOT), "reports")
    usable = F.col("start_lat").between(-90, 90) & F.col("start_lng").between(-180, 180)
    spots = written(
        reports.where(usable & F.col("source").isNotNull() & F.col("start_time").isNotNull())
        .groupBy(*SPOT).agg(F.min("id").alias("spot"), F.count(F.lit(1)).alias("n")),
        "spots",
    )
    members = connected_components(_matching_spots(spots, metres, minutes))
    linked = spots.join(members.withColumnRenamed("node", "spot"), "spot")
    incidents = linked.groupBy("component").agg(F.sum("n").alias("reports"), F.count_distinct("source").alias("sources"))
    known = linked.join(incidents, "component").select(*SPOT, "component", "reports", "sources")
    return reports.join(known, SPOT, "left").select(
        "id", F.coalesce("component", "id").alias("incident_id"),
        F.coalesce("reports", F.lit(1)).cast("long").alias("reports"),
        F.when(F.col("component").isNotNull(), F.col("sources")).otherwise(F.lit(1)).cast("long").alias("sources"),
    )
