"""Removing every long byte string that occurs more than once in a corpus.

Neighbouring windows of ``LENGTH`` bytes that hold the same least hash of ``GRAM`` bytes form
a run. Equal windows have equal least hashes, so only runs that share theirs are compared.
Runs with equal bytes are settled at once. Of the others, one of each form is sent on, and
a suffix array of the forms that share a least hash shows which of their windows recur.
A string with many different surroundings gives many forms. They are first divided by more of
what equal windows share, so that no suffix array has to hold them all. The bytes of the forms are
taken from the texts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from roadwise.llm.common import stored, whole_groups
from roadwise.llm.rolling import BASE, Hashes, mixed, repeated
from roadwise.llm.suffixes import recurring_windows

#: Bytes of a string that may occur only once.
LENGTH = 400
#: Bytes whose least hash leads equal windows to each other.
GRAM = 64
#: Forms that one suffix array may hold.
CROWD = 1000
#: Windows that stay together each time that a crowd is divided. Single ones are equal or not.
WIDTHS = (18, 1)


def _ranges(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - 1


def runs(data: bytes) -> tuple[np.ndarray, ...]:
    """Least hash, hash of all bytes, first and last window of each run, and the windows
    that recur within ``data`` as first and last ones too."""
    hashes = Hashes(data)
    windows, grams = hashes.every(LENGTH), hashes.every(GRAM)
    width = len(grams) - len(windows) + 1
    filled = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max)
    filled[: len(grams)] = grams
    blocks = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 :][: len(windows)]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[: len(windows)]
    least = np.minimum(ahead, behind)
    first = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
    last = np.append(first[1:] - 1, len(least) - 1)
    ends = (last + LENGTH).tolist()
    content = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), ends, strict=True)], np.uint64)
    return least[first], content, first, last, *_ranges(repeated(windows))


def divided(data: bytes, width: int) -> tuple[np.ndarray, ...]:
    """Key, hash of all bytes, first and last window of each part of the run ``data``.

    The least hash stands at the same offset in equal windows. Windows whose offsets fall into the
    same ``width`` form a part, and the bytes that all such windows hold around it give the key.
    """
    hashes = Hashes(data)
    grams, windows = hashes.every(GRAM), np.arange(len(data) - LENGTH + 1)
    places = np.flatnonzero(grams == grams.min())
    place = places[np.searchsorted(places, windows)]
    block = (place - windows) // width
    first = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(block, prepend=-1))
    last = np.append(first[1:] - 1, len(windows) - 1)
    start = place[first] - block[first] * width
    inner = hashes.of(start, start + LENGTH - width + 1)
    key = mixed(inner + block[first].astype(np.uint64) * np.uint64(BASE))
    return key, hashes.of(first, last + LENGTH) + (last - first).astype(np.uint64), first, last


def cut(text: str | None, found: list[dict] | None) -> dict:
    """A text without the bytes of the repeated windows ``found``, and its figures."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    if found:
        np.add.at(change, [r["first"] for r in found], 1)
        np.add.at(change, [r["last"] + LENGTH for r in found], -1)
    gone = np.cumsum(change[:-1]) > 0
    kept = data[~gone].tobytes()
    figures = {"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": len(_ranges(gone)[0])}
    return figures | {"kept_sha256": sha256(kept).hexdigest(), "text": kept.decode(errors="ignore")}


def without_copies(docs: DataFrame, key: str, text: str) -> DataFrame:
    """What remains of each text without the bytes of strings that occur elsewhere too.

    Texts are judged as UTF-8 and as they were, so no copy of a string stays, and the other
    place may be in the same text. Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans``
    (stretches removed), ``kept_sha256`` of the remaining bytes and the remaining ``text``, without
    characters that were cut apart. Null counts as empty.
    """
    code = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("code"))
    known = docs.select(code.alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    doc = f"doc {known.schema['doc'].dataType.simpleString()}"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch["text"][i].as_py().encode()
                if len(data) < LENGTH:
                    continue
                least, content, first, last, from_, to = runs(data)
                rows = pa.array(np.full(len(least) + len(from_), i))
                gap = np.ones(len(from_), bool)
                columns = {"doc": batch["doc"].take(rows), "base": pa.array(np.zeros(len(rows), np.int32))}
                for name, values in (("least", least), ("content", content)):
                    padded = np.concatenate([values.view(np.int64), np.zeros(len(gap), np.int64)])
                    columns[name] = pa.array(padded, mask=np.concatenate([np.zeros(len(least), bool), gap]))
                columns |= {"first": pa.array(np.concatenate([first, from_]), pa.int32()), "last": pa.array(np.concatenate([last, to]), pa.int32())}
                yield pa.RecordBatch.from_pydict(columns)

    every = stored(known.mapInArrow(scan, f"{doc}, base int, least long, content long, first int, last int"))
    place = ["doc", "first", "last"]
    found, rows = every.where("least is null").select(place), every.where("least is not null")
    source = known.select("doc", F.lit(0).alias("base"), F.encode("text", "utf-8").alias("bytes"))
    for width in (*WIDTHS, None):
        shared = rows.groupBy("least").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
        common = stored(rows.join(shared.where("n > 1").drop("n"), "least"))
        forms = common.where("mixed").groupBy("least", "content")
        forms = stored(forms.agg(F.count("*").alias("n"), F.min(F.struct("doc", "base", "first", "last")).alias("one")))
        settled = common.where("mixed").join(forms.where("n > 1").select("least", "content"), ["least", "content"])
        found = found.union(common.where("not mixed").select(place)).union(settled.select(place))
        pieces = stored(_pieces(source, forms, doc))
        crowds = stored(forms.groupBy("least").count().where(F.col("count") > CROWD).select("least"))
        if width is None or crowds.isEmpty():
            break
        found = found.union(_compared(pieces.join(crowds, "least", "left_anti"), doc))
        source = pieces.join(crowds, "least", "left_semi").withColumnRenamed("first", "base")
        rows = stored(_divided(source, doc, width))
    found = found.union(_compared(pieces, doc))
    spans = found.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    fields = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(), "text": pa.string()}

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    def remaining(texts: pa.Array, windows: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py(), w.as_py()) for t, w in zip(texts, windows, strict=True)], pa.struct(fields))

    joined = known.join(spans.hint("merge"), "doc", "left")  # the spans grow with the texts
    return joined.select(F.col("doc.key").alias(key), remaining("text", "found").alias("r")).select(key, "r.*")


def _in_parts(rows: pa.Table, size: int = 500) -> Iterator[pa.Table]:
    """Cut sorted rows into parts of about ``size``, which bounds what is sorted at once."""
    ends = np.append(np.flatnonzero(np.diff(rows["least"].to_numpy())) + 1, len(rows))
    start = 0
    for end in ends.tolist():
        if end - start >= size or end == len(rows):
            yield rows.slice(start, end - start)
            start = end


def _pieces(source: DataFrame, forms: DataFrame, doc: str) -> DataFrame:
    """The bytes of one run of each form. A form is ``open`` if only that run has it.

    ``source`` has ``bytes`` that start at ``base`` of their text.
    """
    wanted = forms.select("least", (F.col("n") == 1).alias("open"), "one.*").groupBy("doc", "base")
    wanted = wanted.agg(F.collect_list(F.struct("least", "open", "first", "last")).alias("runs"))
    held = source.join(wanted.hint("merge"), ["doc", "base"]).dropDuplicates(["doc", "base"])
    schema = f"{doc}, least long, open boolean, first int, bytes binary"
    sent = to_arrow_schema(_parse_datatype_string(schema))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, base, name, rows = batch["bytes"][i].as_py(), batch["base"][i].as_py(), batch["doc"][i].as_py(), []
                for run in batch["runs"][i].as_py():
                    rows.append(run | {"doc": name, "bytes": data[run["first"] - base : run.pop("last") - base + LENGTH]})
                yield pa.RecordBatch.from_pylist(rows, sent)

    return held.select("doc", "base", "bytes", "runs").mapInArrow(send, schema)


def _divided(source: DataFrame, doc: str, width: int) -> DataFrame:
    """The parts of the runs in ``source``, as runs whose least hash is the part's key."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                base, least = batch["base"][i].as_py(), batch["least"][i].as_py()
                key, content, first, last = divided(batch["bytes"][i].as_py(), width)
                rows = pa.array(np.full(len(key), i))
                columns = {"doc": batch["doc"].take(rows), "base": batch["base"].take(rows)}
                columns |= {"least": pa.array((key ^ np.int64(least).view(np.uint64)).view(np.int64)), "content": pa.array(content.view(np.int64))}
                columns |= {"first": pa.array(first + base, pa.int32()), "last": pa.array(last + base, pa.int32())}
                yield pa.RecordBatch.from_pydict(columns)

    return source.select("doc", "base", "least", "bytes").mapInArrow(divide, f"{doc}, base int, least long, content long, first int, last int")


def _compared(pieces: DataFrame, doc: str) -> DataFrame:
    """Repeated windows of runs that no other run equals, by suffix arrays."""
    result = f"{doc}, first int, last int"
    returned = to_arrow_schema(_parse_datatype_string(result))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for table in whole_groups(batches, ["least"]) for part in _in_parts(table)):
            marks, found = recurring_windows(rows["bytes"].to_pylist(), LENGTH), []
            for i in np.flatnonzero(rows["open"].to_numpy()):
                start, name = rows["first"][i].as_py(), rows["doc"][i].as_py()
                for a, b in zip(*map(np.ndarray.tolist, _ranges(marks[i])), strict=True):
                    found.append({"doc": name, "first": start + a, "last": start + b})
            yield pa.RecordBatch.from_pylist(found, returned)

    count = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(count, "least").sortWithinPartitions("least").mapInArrow(compare, result)
