"""Incremental warehouse ingest that takes only export files not processed before.

Each run finds the files of the feed that the ledger does not list, cleans their lines
with the batch rules (an id met in any earlier committed run, kept or rejected, makes
its lines duplicates), loads them typed and checks the staging rules. Its rows carry
only ids never seen before, so a normal run appends them to the state-partitioned
warehouse, at a cost that grows with the run rather than the table. Only then are the
run's ids and files recorded. A run stopped before that point left no ledger entry but
a start marker, so its rerun takes the same files again and upserts by id instead,
replacing rather than repeating whatever the stopped attempt had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwise.operators import cleaning as C
from roadwise.operators.typed import require_constraints
from roadwise.schema import warehouse_columns
from roadwise.sources import csv as csvio
from roadwise.sources import warehouse as wh
from roadwise.runtime import path_exists


def _committed(spark: SparkSession, state_dir: str) -> tuple[DataFrame | None, DataFrame | None]:
    ledger_path, ids_path = f"{state_dir}/done_files", f"{state_dir}/seen_ids"
    if not path_exists(spark, ledger_path):
        return None, None
    ledger = spark.read.parquet(ledger_path)
    runs = ledger.select("run_id").distinct()
    ids = spark.read.parquet(ids_path).join(runs, "run_id", "left_semi") if path_exists(spark, ids_path) else None
    return ledger, ids


def ingest_new_files(spark: SparkSession, feed: DataFrame, state_dir: str, table: str) -> DataFrame:
    """Process the files of ``feed`` not yet in the ledger; returns the warehouse table."""
    ledger, seen = _committed(spark, state_dir)
    new_lines = feed if ledger is None else feed.join(ledger.select("file_name").distinct(), "file_name", "left_anti")
    first = new_lines.agg(F.min("line_no").alias("m")).first()["m"]
    if first is None:
        return spark.table(table) if spark.catalog.tableExists(table) else None
    run_id = f"from-line-{first}"
    classified = C.mark_seen_before(C.classify_feed(new_lines), seen)
    run_dir = f"{state_dir}/runs/{run_id}"
    csvio.write_csv(C.clean_rows(classified), f"{run_dir}/clean")
    C.rejected_lines(classified).write.mode("overwrite").parquet(f"{run_dir}/quarantine")
    typed = csvio.load_typed_csv(spark, f"{run_dir}/clean")
    require_constraints(typed)
    rows = typed.where(F.col("state").isNotNull()).select(*warehouse_columns())
    if not spark.catalog.tableExists(table):
        wh.create_partitioned_bucketed(spark, table, rows)
    marker = f"{run_dir}/_started"
    if path_exists(spark, marker):
        wh.upsert_by_key(rows, table, f"{run_dir}/staging")
    else:
        spark.createDataFrame([(run_id,)], "run_id string").write.mode("overwrite").parquet(marker)
        wh.append_rows(rows, table)
    record_run(classified, new_lines, state_dir, run_id)
    return spark.table(table)


def record_run(classified: DataFrame, new_lines: DataFrame, state_dir: str, run_id: str) -> None:
    """Commit a run: its ids (kept or rejected), then its files into the ledger."""
    (
        classified.where(F.col("outcome") != F.lit(C.DUPLICATE_ID))
        .select("id")
        .write.mode("overwrite")
        .parquet(f"{state_dir}/seen_ids/run_id={run_id}")
    )
    (
        new_lines.select("file_name").distinct()
        .write.mode("overwrite")
        .parquet(f"{state_dir}/done_files/run_id={run_id}")
    )
