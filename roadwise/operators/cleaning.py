"""Cleaning of raw export lines: white space, missing values, repeated ids, flags, positions.

The raw feed holds one row per line of an export file: ``line_no`` (delivery order),
``file_name``, ``arrived_at`` and the 46 record values as text. The cleaning rules are:

1. a value that is null or exactly one of ``NULL_TOKENS`` becomes null; any other value
   loses surrounding white space and becomes null when left empty;
2. per id only the line with the smallest ``line_no`` survives;
3. the 13 flags map exactly ``True``/``False`` to booleans and anything else to null;
4. only lines whose start latitude and longitude are plain decimals inside
   [-90, 90] and [-180, 180] are kept, so an id whose first line fails disappears.

"First line per id" is found without a window over the id: the first ``line_no`` and the
number of lines per id are a partial aggregation (a hot id is reduced map-side before the
shuffle), and only ids on several lines are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwise.functions.text import (
    NULL_TOKENS,
    exact_boolean,
    plain_decimal_in_range,
    strip_or_null,
    strip_ws,
)
from roadwise.runtime import written
from roadwise.schema import FEED_META_COLUMNS, FLAG_COLUMNS, RECORD_COLUMNS

KEPT = "kept"
DUPLICATE_ID = "duplicate_id"
BAD_COORDINATES = "bad_coordinates"


def _map_columns(df: DataFrame, cols: Sequence[str], fn) -> DataFrame:
    targets = set(cols)
    return df.select(*[fn(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def _blank_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values left empty become null. A step of its own, so that no value is trimmed twice."""
    return _map_columns(df, cols, lambda c: F.when(c != "", c))


def trim_and_blank(df: DataFrame, cols: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Strip surrounding white space from ``cols``; values left empty become null."""
    return _blank_to_null(_map_columns(df, cols, strip_ws), cols)


def normalize_missing(df: DataFrame, cols: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Missing-value tokens become null (exact match before trimming), then trim and blank."""
    return _blank_to_null(_map_columns(df, cols, lambda c: strip_ws(F.when(~c.isin(NULL_TOKENS), c))), cols)


def parse_flags(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Exactly 'True' and 'False' become booleans; booleans pass; anything else is null."""
    present = [f for f in flags if f in df.columns]
    types = dict(df.dtypes)
    return df.select(
        *[
            (exact_boolean(F.col(c)) if types[c] == "string" else F.col(c).cast("boolean")).alias(c)
            if c in present
            else F.col(c)
            for c in df.columns
        ]
    )


def start_position_ok(lat: Column, lng: Column) -> Column:
    """Both coordinates are plain decimals inside the valid latitude and longitude ranges."""
    return plain_decimal_in_range(lat, -90.0, 90.0) & plain_decimal_in_range(lng, -180.0, 180.0)


def mark_first(df: DataFrame, key: Column, order: str = "line_no", out: str = "_is_first") -> DataFrame:
    """Add ``out``: true on the row with the smallest ``order`` among rows sharing ``key``.

    ``order`` must be unique. Null keys form one group. The joined side holds only keys
    that several rows share. It is written first: if they prove to be few, Spark broadcasts them
    and the wide rows aren't shuffled.
    """
    repeated = (
        df.select(key.alias("_key"), F.col(order))
        .groupBy("_key")
        .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_key", "_first")
    )
    repeated = written(repeated, "repeated-keys")
    first = F.col("_first").isNull() | (F.col("_first") == F.col(order))
    return (
        df.join(repeated, key.eqNullSafe(F.col("_key")), "left")
        .withColumn(out, first)
        .drop("_key", "_first")
    )


def dedupe_keep_first(df: DataFrame, key: Column, order: str = "line_no") -> DataFrame:
    """Keep one row per ``key``: the one with the smallest ``order``; columns unchanged."""
    cols = df.columns
    return mark_first(df, key, order).where(F.col("_is_first")).select(*cols)


def filter_valid_coordinates(df: DataFrame, lat: str = "start_lat", lng: str = "start_lng") -> DataFrame:
    """Keep rows whose (already trimmed) coordinates are plain decimals in range; the
    columns stay text."""
    return df.where(start_position_ok(F.col(lat), F.col(lng)))


def valid_start_coordinates(feed: DataFrame, lat: str = "start_lat", lng: str = "start_lng") -> DataFrame:
    """``line_no, start_lat, start_lng`` (as doubles) of lines with a usable start position."""
    lat_t, lng_t = strip_ws(F.col(lat)), strip_ws(F.col(lng))
    return feed.where(start_position_ok(lat_t, lng_t)).select(
        "line_no",
        lat_t.cast("double").alias(lat),
        lng_t.cast("double").alias(lng),
    )


def classify_feed(feed: DataFrame) -> DataFrame:
    """Apply every cleaning rule and label each line with its ``outcome``.

    Returns the feed's bookkeeping columns, ``trimmed_id`` (the raw id without white
    space), the 46 normalised record values with parsed flags, and ``outcome``: ``kept``,
    ``duplicate_id`` (a line with a smaller ``line_no`` has the same id) or
    ``bad_coordinates`` (the id's first line has an unusable start position).
    """
    meta = [c for c in FEED_META_COLUMNS if c in feed.columns]
    normalized = normalize_missing(
        feed.select(*meta, strip_ws(F.col("id")).alias("trimmed_id"), *RECORD_COLUMNS)
    )
    flagged = parse_flags(normalized)
    marked = mark_first(flagged, F.col("id"))
    outcome = (
        F.when(~F.col("_is_first"), F.lit(DUPLICATE_ID))
        .when(start_position_ok(F.col("start_lat"), F.col("start_lng")), F.lit(KEPT))
        .otherwise(F.lit(BAD_COORDINATES))
    )
    return marked.select(*meta, "trimmed_id", *RECORD_COLUMNS, outcome.alias("outcome"))


def clean_rows(classified: DataFrame) -> DataFrame:
    """The clean dataset: one row per surviving id, 46 record columns, flags boolean."""
    return classified.where(F.col("outcome") == KEPT).select(*RECORD_COLUMNS)


def clean(feed: DataFrame) -> DataFrame:
    """All cleaning rules in order; the 46 record columns of the surviving lines."""
    return clean_rows(classify_feed(feed))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """``line_no, file_name, id, reason`` of every line the cleaning removes."""
    return classified.where(F.col("outcome") != KEPT).select(
        "line_no", "file_name", F.col("trimmed_id").alias("id"), F.col("outcome").alias("reason")
    )


def quality_counts() -> list[Column]:
    """The six counts of one cleaning run, as aggregates over its labelled lines."""
    kept = F.col("outcome") == KEPT
    return [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(kept).alias("clean_rows"),
        (F.count(F.lit(1)) - F.count_if(kept)).alias("removed_rows"),
        F.count_if(kept & F.col("description").isNull()).alias("null_description"),
        F.count_if(kept & F.col("city").isNull()).alias("null_city"),
        F.count_if(kept & F.col("weather_condition").isNull()).alias("null_weather_condition"),
    ]


def quality_report(classified: DataFrame) -> DataFrame:
    """Six counts of one cleaning run, from a single aggregation over the labelled lines."""
    return classified.agg(*quality_counts())


def file_audit(classified: DataFrame) -> DataFrame:
    """Per export file: lines, kept lines and rejected lines by reason."""
    return (
        classified.groupBy("file_name")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("outcome") == KEPT).alias("kept"),
            F.count_if(F.col("outcome") == DUPLICATE_ID).alias("duplicate_rejects"),
            F.count_if(F.col("outcome") == BAD_COORDINATES).alias("coordinate_rejects"),
        )
        .orderBy("arrived_at", "file_name")
    )


def duplicate_id_report(feed: DataFrame) -> DataFrame:
    """Ids on two or more lines: copies, first and last ``line_no``, files, and whether
    the copies' 46 values (trimmed, empty as null) disagree.

    First a narrow count of lines per id finds the repeated ids; only their lines then
    go through the exact comparison, two plain aggregations per (id, file) and per id.
    Equal copies have equal smallest and largest value tuples, so
    ``min(struct) <=> max(struct)`` decides agreement exactly. Every aggregate merges
    map-side, so a hot id never gathers its lines in one task; the set of repeated ids
    is joined back by adaptive execution (broadcast when measured small, otherwise a
    shuffle join with skew splitting).
    """
    keyed = feed.withColumn("_id", strip_ws(F.col("id")))
    repeated = (
        keyed.groupBy("_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_id")
    )
    values = F.struct(*[strip_or_null(F.col(c)).alias(c) for c in RECORD_COLUMNS])
    per_file = (
        keyed.join(repeated, "_id", "left_semi")
        .select(F.col("_id").alias("id"), "line_no", "file_name", values.alias("_v"))
        .groupBy("id", "file_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("line_no").alias("_first"),
            F.max("line_no").alias("_last"),
            F.min("_v").alias("_lo"),
            F.max("_v").alias("_hi"),
        )
    )
    return (
        per_file.groupBy("id")
        .agg(
            F.sum("_n").alias("copies"),
            F.min("_first").alias("first_line_no"),
            F.max("_last").alias("last_line_no"),
            F.count("file_name").alias("files"),
            F.min("_lo").alias("_lo"),
            F.max("_hi").alias("_hi"),
        )
        .select(
            "id", "copies", "first_line_no", "last_line_no", "files",
            (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing"),
        )
    )


def mark_seen_before(classified: DataFrame, seen_ids: DataFrame | None) -> DataFrame:
    """Relabel as ``duplicate_id`` every line whose id occurs in ``seen_ids`` (the ids of
    earlier batches or runs, kept or rejected).

    The seen-id table grows with every batch, the batch does not: only seen ids that the
    batch holds too are joined to its lines. How to join is left to adaptive execution.
    """
    if seen_ids is None:
        return classified
    batch_ids = classified.select("id").distinct()
    old = seen_ids.select("id").distinct()
    wanted = batch_ids.select(F.col("id").alias("_batch_id"))
    old = old.join(wanted, old["id"].eqNullSafe(wanted["_batch_id"]), "left_semi")
    flagged = old.select(F.col("id").alias("_seen_id"), F.lit(True).alias("_seen"))
    return (
        classified.join(flagged, classified["id"].eqNullSafe(flagged["_seen_id"]), "left")
        .withColumn("outcome", F.when(F.col("_seen"), F.lit(DUPLICATE_ID)).otherwise(F.col("outcome")))
        .drop("_seen_id", "_seen")
    )


def delivery_lateness(feed: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per arrival year of the export files: lines, lines whose start time parses, lines
    delivered more than ``late_after_days`` days after the incident started, their share
    (percent, half-up to 2 decimals) and the largest delay in days."""
    from roadwise.functions.rates import percent_half_up
    from roadwise.functions.text import LOADABLE_TIME

    start_text = strip_ws(F.col("start_time"))
    start = F.when(start_text.rlike(LOADABLE_TIME), start_text).try_cast("timestamp_ntz")
    days = F.timestamp_diff("SECOND", start, F.col("arrived_at")) / F.lit(86400.0)
    rows = feed.select(F.year("arrived_at").alias("arrival_year"), days.alias("_days"))
    late = F.count_if(F.col("_days") > F.lit(late_after_days))
    return (
        rows.groupBy("arrival_year")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("_days").alias("timed_lines"),
            late.alias("late_lines"),
            F.max("_days").alias("max_days_late"),
        )
        .withColumn("late_share", percent_half_up(F.col("late_lines"), F.col("timed_lines")))
        .select("arrival_year", "lines", "timed_lines", "late_lines", "late_share", "max_days_late")
        .orderBy("arrival_year")
    )


def repeat_delivery_rate(classified: DataFrame) -> DataFrame:
    """Per arrival month of the export files: lines, lines repeating an id delivered
    before, and their share (percent, half-up to 2 decimals)."""
    from roadwise.functions.rates import percent_half_up

    return (
        classified.groupBy(F.date_format("arrived_at", "yyyy-MM").alias("arrival_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("outcome") == DUPLICATE_ID).alias("repeated_lines"),
        )
        .withColumn("repeat_share", percent_half_up(F.col("repeated_lines"), F.col("lines")))
        .orderBy("arrival_month")
    )
