"""Every version of a record that the feed delivers more than once."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwise.operators.cleaning import normalize_missing
from roadwise.runtime import written
from roadwise.schema import RECORD_COLUMNS

#: Line numbers that are ordered together, so that an id on very many lines spreads over tasks.
BLOCK = 1_000_000


def _joined(rows: DataFrame, more: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """``rows`` with the columns of ``more`` where ``keys`` agree, null with null."""
    other = {k: f"_{k}" for k in keys}
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(o)) for k, o in other.items()))
    return rows.join(more.withColumnsRenamed(other), same, how).drop(*other.values())


def lines_of_repeated_ids(lines: DataFrame) -> DataFrame:
    """The lines whose id stands on another line too.

    These ids are written first: if they prove to be few, Spark broadcasts them and the wide lines
    aren't shuffled.
    """
    repeated = lines.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("id")
    return _joined(lines, written(repeated, "repeated-ids"), ["id"], "left_semi")


def version_history(feed: DataFrame, block: int = BLOCK) -> DataFrame:
    """The versions of each incident id, in order of delivery.

    A line starts a version if any of its normalised values differs from the id's line
    before. ``valid_from`` is when it arrived, ``valid_to`` when the next version did (null
    for the last), ``deliveries`` counts the version's lines and ``changed_columns`` names
    what differs from the version before.

    Ids on a single line need no more than one narrow aggregation. The lines of the others
    are written once, then compared within blocks of line numbers and from the end of one block
    to the start of the next.
    """
    lines = normalize_missing(feed.select("line_no", "arrived_at", *RECORD_COLUMNS))
    ids = lines.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("line_no").alias("line_no"), F.min("arrived_at").alias("valid_from")
    )
    once = ids.where("deliveries = 1").select(
        "id", F.lit(1).alias("version"), "line_no", "valid_from", F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        "deliveries", F.array().cast("array<string>").alias("changed_columns"),
    )
    again = written(lines_of_repeated_ids(lines), "repeated-lines").select(
        "id", "line_no", "arrived_at", F.struct(*RECORD_COLUMNS).alias("now"), F.floor(F.col("line_no") / block).alias("block")
    )
    in_block = Window.partitionBy("id", "block").orderBy("line_no")
    by_block = Window.partitionBy("id").orderBy("block")

    ends = again.groupBy("id", "block").agg(F.max_by("now", "line_no").alias("end"))
    ends = ends.select("id", "block", F.lag("end").over(by_block).alias("carried"))
    compared = _joined(again, ends, ["id", "block"]).withColumn("before", F.coalesce(F.lag("now").over(in_block), "carried"))
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in RECORD_COLUMNS]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    compared = compared.select("id", "block", "line_no", "arrived_at", changed.alias("changed_columns"), F.col("before").isNull().alias("first"))
    starts = (F.col("first") | (F.size("changed_columns") > 0)).cast("int")
    counted = compared.withColumn("nth", F.sum(starts).over(in_block))

    sums = counted.groupBy("id", "block").agg(F.max("nth").alias("n"))
    sums = sums.select("id", "block", F.coalesce(F.sum("n").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    numbered = _joined(counted, sums, ["id", "block"]).withColumn("version", (F.col("nth") + F.col("base")).cast("int"))
    versions = numbered.groupBy("id", "version").agg(
        F.min(F.struct("line_no", "arrived_at", "changed_columns")).alias("start"), F.count(F.lit(1)).alias("deliveries")
    )
    following = versions.select("id", (F.col("version") - 1).alias("version"), F.col("start.arrived_at").alias("valid_to"))
    several = _joined(versions, following, ["id", "version"]).select(
        "id", "version", "start.line_no", F.col("start.arrived_at").alias("valid_from"), "valid_to",
        "deliveries", "start.changed_columns",
    )
    return once.unionByName(several)
