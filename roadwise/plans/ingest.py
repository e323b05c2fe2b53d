"""Ingest: raw export lines to a clean dataset, typed staging rows and the warehouse table.

The cleaning job labels every raw line (kept, repeated id, unusable position) and writes the
kept ones as the clean dataset (headed CSV), counting all of them on the way for the quality
report. The quarantine of rejected lines with their reason comes from a second scan, which
reads only the columns that decide.
The typed load reads the clean CSV back by column position and fails on any value that
does not convert; the warehouse load checks the staging rules first and writes nothing
when one is broken.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadwise.functions.text import exact_boolean, strip_ws
from roadwise.operators import cleaning as C
from roadwise.operators.history import version_history
from roadwise.operators.typed import constraint_violations, require_constraints
from roadwise.runtime import new_work_dir, unique_name
from roadwise.schema import FLAG_COLUMNS, RECORD_COLUMNS, clean_schema, warehouse_columns
from roadwise.sources import csv as csvio
from roadwise.sources import warehouse as wh
from roadwise.sources.tables import accident_feed, accident_landing


@dataclass
class CleaningRun:
    """Where one cleaning run put its outputs."""

    clean_path: str
    report_path: str
    quarantine_path: str


def run_cleaning(feed: DataFrame, out_dir: str) -> CleaningRun:
    """Clean the raw lines and write the clean dataset (headed CSV, replacing earlier
    output), the quarantine of rejected lines and the quality report under ``out_dir``.
    """
    run = CleaningRun(f"{out_dir}/clean", f"{out_dir}/quality_report", f"{out_dir}/quarantine")
    spark, classified, counts = feed.sparkSession, C.classify_feed(feed), Observation()
    csvio.write_csv(C.clean_rows(classified.observe(counts, *C.quality_counts())), run.clean_path)
    C.rejected_lines(classified).write.mode("overwrite").parquet(run.quarantine_path)
    report = spark.createDataFrame([counts.get], C.quality_report(classified).schema)
    csvio.write_csv(report, run.report_path, single_file=True)
    return run


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean dataset written by ``run_cleaning``: text values, boolean flags."""
    return csvio.read_csv(spark, path, clean_schema())


def clean_export_files(spark: SparkSession, export_path: str, out_dir: str, by_name: bool = False) -> DataFrame:
    """Cleaning job over a folder of headed CSV export files in the record layout, whatever
    their headings; all values are read as text. The files count as delivered in order of
    arrival or, with ``by_name``, of their names. Fails if the path is missing. Returns the
    clean dataset as written under ``out_dir``."""
    lines = csvio.read_raw_csv(spark, export_path, columns=RECORD_COLUMNS, by_name=by_name, work_dir=f"{out_dir}/lines")
    return read_clean(spark, run_cleaning(lines, out_dir).clean_path)


def trim_and_blank_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw value without surrounding white space; values left empty become null."""
    return C.trim_and_blank(accident_feed(spark, data_dir))


def dedupe_feed_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivered line of each (trimmed) incident id, all columns unchanged."""
    return C.dedupe_keep_first(accident_feed(spark, data_dir), strip_ws(F.col("id")))


def parse_feed_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 raw flag texts as booleans: only exact 'True' and 'False' are accepted."""
    feed = accident_feed(spark, data_dir)
    return feed.select("line_no", *[exact_boolean(F.col(f)).alias(f) for f in FLAG_COLUMNS])


def valid_start_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose start latitude and longitude are plain decimals in range."""
    return C.valid_start_coordinates(accident_feed(spark, data_dir))


def clean_accident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cleaning job; returns the clean dataset as written."""
    run = run_cleaning(accident_feed(spark, data_dir), new_work_dir(spark, "cleaning"))
    return read_clean(spark, run.clean_path)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, clean and removed rows and the nulls left in three columns of the clean rows."""
    return C.quality_report(C.classify_feed(accident_feed(spark, data_dir)))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every removed raw line with its reason, as written to the quarantine folder."""
    out = new_work_dir(spark, "quarantine")
    C.rejected_lines(C.classify_feed(accident_feed(spark, data_dir))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, kept lines and rejects by reason."""
    return C.file_audit(C.classify_feed(accident_feed(spark, data_dir)))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident ids delivered more than once, with where and whether the copies differ."""
    return C.duplicate_id_report(accident_feed(spark, data_dir))


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each incident in the feed, stored as a table."""
    database = unique_name("roadwise_history")
    wh.create_database(spark, database, f"{new_work_dir(spark, 'history')}/{database}.db")
    return wh.materialize(version_history(accident_feed(spark, data_dir)), f"{database}.incident_versions")


def feed_delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival year: how many export lines arrive more than 30 days after the
    incident, the backfill that late-delivered files bring."""
    return C.delivery_lateness(accident_feed(spark, data_dir), 30)


def repeat_delivery_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival month: the share of export lines that repeat an earlier incident id,
    to watch how often the feed resends incidents."""
    return C.repeat_delivery_rate(C.classify_feed(accident_feed(spark, data_dir)))


def typed_accident_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, then load the clean CSV into the typed staging layout."""
    run = run_cleaning(accident_feed(spark, data_dir), new_work_dir(spark, "typed-load"))
    return csvio.load_typed_csv(spark, run.clean_path)


def accident_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the ten staging rules over the landed rows."""
    return constraint_violations(accident_landing(spark, data_dir))


def ingest_feed_to_warehouse(
    spark: SparkSession, feed: DataFrame, work_dir: str, table: str, location: str | None = None
) -> DataFrame:
    """Raw lines to the state-partitioned warehouse table, replacing its contents.

    Cleans (writing the clean dataset and report), loads the typed rows, stops before
    writing when a staging rule is broken, drops rows without state and writes the
    table partitioned by state with 4 buckets on severity.
    """
    run = run_cleaning(feed, f"{work_dir}/cleaning")
    typed = csvio.load_typed_csv(spark, run.clean_path)
    require_constraints(typed)
    rows = typed.where(F.col("state").isNotNull()).select(*warehouse_columns())
    wh.write_partitioned_bucketed(rows, table, only_present_partitions=False, location=location)
    return spark.table(table)


def ingest_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job over the raw feed; returns the warehouse table as written."""
    work = new_work_dir(spark, "ingest")
    database = unique_name("roadwise_ingest")
    wh.create_database(spark, database, f"{work}/{database}.db")
    return ingest_feed_to_warehouse(spark, accident_feed(spark, data_dir), work, f"{database}.accidents")

