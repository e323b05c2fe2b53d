"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadwise.runtime import shared_root

#: The characters that part words: space, tab, line feed, vertical tab, form feed, return.
BREAKS = " \t\n\v\f\r"


def words_of(text: str) -> list[bytes]:
    """The words of a text as UTF-8: maximal runs without any of ``BREAKS``.

    ``bytes.split`` parts at exactly these six characters, while ``str.split`` would
    also part at other Unicode white space.
    """
    return text.encode().split()


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that no column of ``df`` has, in any case of letters."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the session's shared checkpoint folder.

    The files survive the loss of executors, and Spark's cleaner may remove them once
    the returned frame is no longer used.
    """
    spark = df.sparkSession
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_groups(batches: Iterator[pa.RecordBatch], by: Sequence[str]) -> Iterator[pa.Table]:
    """Rows that come sorted by some number columns, in tables that split no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows = pa.Table.from_batches(held)
        last = np.logical_and.reduce([rows[c].to_numpy() == batch[c][-1].as_py() for c in by])
        begins = int(np.argmax(last))  # the last group may go on in the next batch
        if begins:
            yield rows.slice(0, begins)
            held = rows.slice(begins).to_batches()
    if held:
        yield pa.Table.from_batches(held)
