"""Reading the input tables, one Parquet dataset per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def accident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows: typed, wall-clock times, ``state`` last."""
    return read_table(spark, data_dir, "accident_rows")


def accident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines: ``line_no, file_name, arrived_at`` and 46 text values."""
    return read_table(spark, data_dir, "accident_feed")


def accident_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows: typed, times as epoch milliseconds, may hold exact repeats."""
    return read_table(spark, data_dir, "accident_landing")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the severity models: ``model_name, label, prediction``."""
    return read_table(spark, data_dir, "scored_rows")
