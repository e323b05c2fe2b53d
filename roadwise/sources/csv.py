"""Headed CSV in the standard dialect: doubled quotes, quoted newlines, empty as null.

Values are written and read verbatim: leading and trailing white space is not touched
by the reader or the writer, and newlines inside quotes stay in their value. Spark's own reader
takes a file with such newlines whole into one task. ``records`` reads it in parts instead: a
newline ends a record where an even number of quotes stands before it in the file, and those are
counted for all parts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from roadwise.functions.text import NULL_TOKENS
from roadwise.operators.typed import to_staging_types
from roadwise.runtime import path_exists
from roadwise.schema import RECORD_COLUMNS, text_schema

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


# Where in its file the part begins from which a task read a line.
BLOCK_START = "_block_start"
# The place of a line or record inside that part.
PLACE = "_place"
_RECORDS = pa.schema(
    {"file_name": pa.string(), "arrived_at": pa.timestamp("us"), BLOCK_START: pa.int64(), PLACE: pa.int64(), "begins": pa.bool_(), "ends": pa.bool_(), "record": pa.string()}
)
# Bits of ``line_no`` that hold the position of a line inside that part.
_POSITION_BITS = 33


def raw_lines(raw: DataFrame, null_tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Text values of headed export files, batch or streaming, with ``file_name``,
    ``arrived_at`` (the file's modification time) and ``BLOCK_START``; exact null tokens
    become null."""
    tokens = list(null_tokens)
    values = [F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns]
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias(BLOCK_START),
        *values,
    )


def number_lines(lines: DataFrame, by_name: bool = False) -> DataFrame:
    """Add ``line_no``, ordering lines by file arrival (then file name) and by position
    inside the file, and put it first. With ``by_name``, only the names order the files.

    Large files are read in parts by several tasks. Parts are ranked by file and place. The column
    ``PLACE`` orders the lines of a part, or else an id taken at the scan. The ranking is a window over
    one row per part, not per line.
    """
    part = ["arrived_at", "file_name", BLOCK_START]
    data_columns = [c for c in lines.columns if c not in (*part, PLACE)]
    scanned = lines if PLACE in lines.columns else lines.withColumn(PLACE, F.monotonically_increasing_id())
    ranked = scanned.select(*part).distinct().withColumn(
        "_part_rank", F.row_number().over(Window.orderBy(*part[by_name:])).cast("long")
    )
    position = F.col(PLACE).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    line_no = F.shiftleft(F.col("_part_rank"), _POSITION_BITS) + position
    return scanned.join(ranked.drop("arrived_at"), ["file_name", BLOCK_START]).select(
        line_no.alias("line_no"), "file_name", "arrived_at", *data_columns
    )


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def _joined(batches: Iterator[pa.RecordBatch], inside: frozenset[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each part of a file into records.

    ``inside`` has the parts that begin within quotes. What a part holds of a record that began before
    it, or goes on after it, is marked by ``begins`` or ``ends`` being false.
    """
    part, held, place = None, None, 0
    first = True  # whether the next record is the first of its part

    def table(texts: pa.Array, begins: bool, ends: bool) -> pa.RecordBatch:
        nonlocal place, first
        count = len(texts)
        known = {"file_name": [part[0]] * count, "arrived_at": [part[2]] * count, BLOCK_START: [part[1]] * count}
        started = np.ones(count, bool)
        started[0] = begins
        places = np.arange(place, place + count)
        place, first = place + count, False
        columns = {**known, PLACE: places, "begins": started, "ends": np.full(count, ends), "record": texts}
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in _RECORDS], schema=_RECORDS)

    def rest() -> Iterator[pa.RecordBatch]:
        if held is not None and len(held):
            yield table(pa.array(["\n".join(held.to_pylist())]), not (first and part[:2] in inside), False)

    for batch in batches:
        starts = batch[BLOCK_START].to_numpy()
        names = pc.run_end_encode(batch["file_name"]).run_ends.to_numpy()
        cuts = sorted({0, batch.num_rows, *(np.flatnonzero(np.diff(starts)) + 1).tolist(), *names.tolist()})
        for a, b in zip(cuts, cuts[1:], strict=False):
            here = (batch["file_name"][a].as_py(), int(starts[a]), batch["arrived_at"][a].as_py())
            if here != part:
                yield from rest()
                part, held, place, first = here, None, 0, True
            lines = batch["line"].slice(a, b - a)
            if held is not None:
                lines = pa.concat_arrays([held, lines])
            odd = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + (first and part[:2] in inside)
            ends = np.flatnonzero(odd % 2 == 0) + 1
            if len(ends):
                offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                yield table(pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n"), not (first and part[:2] in inside), True)
                lines = lines.slice(int(ends[-1]))
            held = lines
    if part is not None:
        yield from rest()


def records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as texts, read in parts by many tasks.

    Each has its file and the part and ``PLACE`` where it ends. Headings and empty lines are left out. The driver
    learns only which parts begin within quotes, at most one name for each part of a file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias(BLOCK_START),
        F.col("value").alias("line"),
    )
    in_file = Window.partitionBy("file_name").orderBy(BLOCK_START)
    before = F.sum("quotes").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    parts = lines.groupBy("file_name", BLOCK_START).agg(F.sum(_quotes(F.col("line"))).alias("quotes"))
    odd = parts.withColumn("before", before).where(F.col("before") % 2 == 1)
    inside = frozenset((r[0], r[1]) for r in odd.select("file_name", BLOCK_START).collect())
    found = lines.mapInArrow(lambda batches: _joined(batches, inside), from_arrow_schema(_RECORDS))
    if inside:  # join what the parts hold of the same record
        whole = F.col("begins") & F.col("ends")
        pieces = found.where(~whole).withColumn("number", F.sum(F.col("begins").cast("int")).over(in_file.orderBy(BLOCK_START, PLACE)))
        texts = F.array_sort(F.collect_list(F.struct(BLOCK_START, PLACE, "record")))
        one = pieces.groupBy("file_name", "number").agg(F.min("arrived_at").alias("arrived_at"), texts.alias("t"))
        last = F.element_at("t", -1)
        merged = one.select("file_name", "arrived_at", last[BLOCK_START].alias(BLOCK_START), last[PLACE].alias(PLACE), F.array_join("t.record", "\n").alias("record"))
        found = found.where(whole).drop("begins", "ends").unionByName(merged)
    heading = (F.col(BLOCK_START) == 0) & (F.col(PLACE) == 0)
    return found.select("file_name", "arrived_at", BLOCK_START, PLACE, F.regexp_replace("record", "\r$", "").alias("record")).where(~heading & (F.col("record") != ""))


def read_raw_csv(
    spark: SparkSession,
    path: str,
    null_tokens: list[str] = NULL_TOKENS,
    multiline: bool = True,
    columns: list[str] | None = None,
    by_name: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Read headed export files with every column as text, large files in parts by many tasks.

    Values that are exactly a null token become null. Each line gets ``file_name``,
    ``arrived_at`` and ``line_no`` (see ``number_lines``), so "first delivered" has a
    meaning across files. With ``columns``, values bind to these names by position and
    headings don't matter. Files with newlines inside quotes need ``multiline`` (see ``records``).
    Finding their records takes several passes over the files; with ``work_dir`` the parsed lines are
    stored there, and whatever uses the result reads only the columns it needs. A missing path is an error.
    """
    if not multiline:
        reader = spark.read.options(**dict(CSV_OPTIONS, multiLine="false", mode="FAILFAST"))
        if columns is not None:
            reader = reader.schema(text_schema(columns)).option("enforceSchema", "true")
        return number_lines(raw_lines(reader.csv(path), null_tokens), by_name)
    names = columns or spark.read.options(**CSV_OPTIONS).csv(path).columns
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"} | {"mode": "FAILFAST"}
    slots = text_schema([f"c{i}" for i in range(len(names))])
    parsed = records(spark, path).withColumn("record", F.from_csv("record", ", ".join(f"{slot} string" for slot in slots.names), options))
    values = [F.col(f"record.{slot}") for slot in slots.names]
    values = [F.when(~v.isin(null_tokens), v).alias(n) for v, n in zip(values, names, strict=True)]
    lines = parsed.select("file_name", "arrived_at", BLOCK_START, PLACE, *values)
    if work_dir is not None:
        lines.write.mode("overwrite").parquet(work_dir)
        lines = spark.read.schema(lines.schema).parquet(work_dir)
    return number_lines(lines, by_name)


# Rows per written CSV file. Files with quoted newlines are read whole by one task, so
# capping their size keeps later reads parallel.
MAX_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write headed CSV, replacing earlier output. ``single_file`` only for small results;
    otherwise each file holds at most ``MAX_ROWS_PER_FILE`` rows."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").options(**CSV_OPTIONS)
    if not single_file:
        writer = writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV; with a schema, columns bind by position and the header is skipped."""
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    return reader.csv(path)


def load_typed_csv(spark: SparkSession, path: str, fallback: str | None = None) -> DataFrame:
    """Load clean CSV text into the typed staging layout, binding the 46 columns by
    position. Uses ``fallback`` (the raw export) when no clean dataset exists. Any value
    that does not convert fails the whole load.
    """
    source = path
    if not path_exists(spark, path):
        if fallback is None:
            raise FileNotFoundError(path)
        source = fallback
    text = read_csv(spark, source, text_schema(RECORD_COLUMNS))
    return to_staging_types(text)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Export a small result as one headed CSV file with bare column names."""
    write_csv(df, path, single_file=single_file)
