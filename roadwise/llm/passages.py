"""Removing passages that repeat across documents, by hashing their sentences.

Lines are cut into sentences, and each sentence is hashed in a normal form. All documents
are compared: the first sentence of each form, by document key and place, stays, and
later ones go. Short sentences recur by chance, so they go only within a passage that also
holds a long one, or as many words in short ones that follow each other elsewhere too. What
goes is told by its place in the text as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from roadwise.llm.common import stored
from roadwise.runtime import written

#: Words from which a repeated sentence, or some short ones in the same order, go by themselves.
LONG = 8
#: A sentence with the white space before it, or white space at the end of a line.
SENTENCE = re.compile(r"[^\S\n]*+(?:[^\s.!?][^\n.!?]*+[.!?]*+|[.!?]++)|[^\S\n]++")
WORD = re.compile(r"\w+")


def units(text: str | None) -> list[tuple[int, int, bytes, int]]:
    """Start, end, digest and number of words of each sentence. Case and marks don't count.

    The last byte of a digest is the number of words, up to 255.
    """
    found = []
    for m in SENTENCE.finditer(text or ""):
        words = WORD.findall(m[0].lower())
        if words:
            digest = xxhash.xxh3_128_digest(" ".join(words))[:-1] + bytes([min(len(words), 255)])
            found.append((*m.span(), digest, len(words)))
    return found


def phrases(shared: list[tuple[int, bytes]]) -> list[tuple[int, bytes]]:
    """First number and digest of each sequence of short sentences with ``LONG`` words in all.

    ``shared`` has the numbers and digests of sentences that other places hold too, in order.
    """
    found = []
    for at, (number, _) in enumerate(shared):
        words, to = 0, at
        while words < LONG and to < len(shared) and shared[to][0] == number + to - at and shared[to][1][-1] < LONG:
            words += shared[to][1][-1]
            to += 1
        if words >= LONG:
            found.append((number, xxhash.xxh3_128_digest(b"".join(digest for _, digest in shared[at:to]))))
    return found


def cut(text: str | None, repeated: list[int] | None, starts: list[int] | None = None) -> tuple[str, list[tuple[int, int]]]:
    """A text without its repeated passages, and their places.

    ``repeated`` numbers the sentences that aren't the first of their form. Neighbours
    among them form a passage, which goes if one of them is long or among ``starts``, where
    repeated phrases begin.
    """
    text, known, begun = text or "", units(text) if repeated else [], set(starts or [])
    runs: list[list[int]] = []
    for number in sorted(repeated or []):
        if runs and runs[-1][-1] == number - 1:
            runs[-1].append(number)
        else:
            runs.append([number])
    spans = [(known[run[0]][0], known[run[-1]][1]) for run in runs if any(known[i][3] >= LONG or i in begun for i in run)]
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), spans


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose digest stands at several places, and whether each is a ``later`` one."""
    place = F.struct(F.col("key").isNull().alias("last"), "key", "code", "number")
    firsts = rows.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("final"))
    firsts = stored(firsts.where("first <> final").select("digest", "first"))
    return rows.join(firsts, "digest").withColumn("later", place != F.col("first")).drop("first")


def without_repeats(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each document without the passages that an earlier one, or itself earlier, holds.

    Returns ``key``, the remaining ``text``, ``n_removed`` characters and ``spans``, the
    start and end of each removed passage in the original text. A null text gives an empty
    one. Rows that repeat a key and its text count as one document and are alike.
    """
    kind = docs.schema[key].dataType
    arrow = to_arrow_type(kind)
    coded = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    coded = coded.withColumn("code", F.xxhash64("text"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [units(t) for t in part["text"].to_pylist()]
                rows = pa.array([i for i, some in enumerate(found) for _ in some], pa.int64())
                numbers = [n for some in found for n in range(len(some))]
                digests = [u[2] for some in found for u in some]
                columns = {"key": part["key"].take(rows).cast(arrow), "code": part["code"].take(rows)}
                columns |= {"number": pa.array(numbers, pa.int32()), "digest": pa.array(digests, pa.binary())}
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"key {kind.simpleString()}, code long, number int, digest binary"
    # columns of files take much less room than checkpointed rows, as keys and codes repeat
    sentences = written(coded.select("key", "text", "code").mapInArrow(explode, schema), "sentences")

    @F.arrow_udf("array<struct<number: int, digest: binary>>")
    def in_short_ones(shared: pa.Array) -> pa.Array:
        rows = [phrases([(u["number"], u["digest"]) for u in some]) for some in shared.to_pylist()]
        unit = pa.struct([("number", pa.int32()), ("digest", pa.binary())])
        return pa.array([[{"number": n, "digest": d} for n, d in row] for row in rows], pa.list_(unit))

    short = F.when(F.expr(f"conv(hex(substring(digest, 16, 1)), 16, 10) < {LONG}"), F.struct("number", "digest"))
    found = _shared(sentences).groupBy("key", "code")
    found = found.agg(F.collect_set(F.when(F.col("later"), F.col("number"))).alias("repeated"), F.sort_array(F.collect_set(short)).alias("short"))
    found = stored(found.select("key", "code", "repeated", in_short_ones("short").alias("phrases")))
    begun = _shared(found.select("key", "code", F.inline("phrases"))).where("later")
    begun = begun.groupBy(F.col("key").alias("its_key"), F.col("code").alias("its_code")).agg(F.collect_set("number").alias("starts"))
    same = found["key"].eqNullSafe(begun["its_key"]) & (found["code"] == begun["its_code"])
    repeated = found.where(F.size("repeated") > 0).join(begun, same, "left").select("key", "code", "repeated", "starts")

    @F.arrow_udf("text string, n_removed long, spans array<struct<start: long, end: long>>")
    def remaining(texts: pa.Array, numbers: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for value, some, begun in zip(texts.to_pylist(), numbers.to_pylist(), starts.to_pylist(), strict=True):
            left, spans = cut(value, some, begun)
            places = [{"start": a, "end": b} for a, b in spans]
            rows.append({"text": left, "n_removed": len(value) - len(left), "spans": places})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_removed", pa.int64()), ("spans", pa.list_(span))]))

    same = coded["key"].eqNullSafe(repeated["key"]) & (coded["code"] == repeated["code"])
    joined = coded.join(repeated, same, "left").select(coded["key"].alias(key), remaining(coded["text"], "repeated", "starts").alias("r"))
    return joined.select(key, "r.*")
