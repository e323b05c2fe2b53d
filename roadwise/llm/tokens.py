"""Token ids in binary shards with constant-time access by document key.

``write_shards`` puts the documents into key order, encodes them and writes two files per
shard: ``shard-N.ids`` holds nothing but the ids, ready to be memory-mapped for training,
and ``shard-N.idx`` holds a minimal perfect hash of the shard's keys with a fingerprint
and the record number for each key, and every record's start. ``read_records`` finds
records through that hash and never scans a shard.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from roadwise.llm.common import stored

#: Slots per key on each level of the perfect hash. More slots mean fewer levels.
SLOTS_PER_KEY = 2.0
#: Distinct words a task remembers before it starts afresh, which bounds its memory.
REMEMBERED_WORDS = 600_000
#: Documents encoded together.
SLICE = 1024


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit hashes, built level by level.

    A key takes its slot on the first level where no other remaining key wants the same
    slot. Its number is the count of taken slots before its own, so ``n`` keys get the
    numbers 0 to ``n - 1``.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [0, *accumulate(int(taken.sum()) for taken in levels)]
        self.ranks = [np.cumsum(taken) - 1 for taken in levels]

    @staticmethod
    def slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        """The slot of each hash on a level, from a fresh mix of its bits."""
        with np.errstate(over="ignore"):
            x = hashes + np.uint64(0x9E3779B97F4A7C15) * np.uint64(level + 1)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("two keys of a shard have the same 64-bit hash")
        levels = []
        while len(hashes):
            size = max(1, int(SLOTS_PER_KEY * len(hashes)))
            slots = cls.slots(hashes, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            hashes = hashes[~alone[slots]]
        return cls(levels)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash; -1 where the hash is certainly not among the keys."""
        found = np.full(len(hashes), -1, np.int64)
        for level, taken in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            slots = self.slots(hashes[open_], level, len(taken))
            hit = taken[slots]
            found[open_[hit]] = self.before[level] + self.ranks[level][slots[hit]]
        return found


def _hashed(keys: list) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and a 32-bit fingerprint for each key; null is a key of its own."""
    both = b"".join(xxhash.xxh3_128_digest(b"\0" if k is None else b"\1" + str(k).encode()) for k in keys)
    halves = np.frombuffer(both, "<u8").reshape(-1, 2)
    return halves[:, 0].copy(), halves[:, 1].astype(np.uint32)


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never merges across the space before a word. So a text can be parted
    at every single space between two other characters that aren't white space, and the
    ids of its parts, space included, follow each other in the ids of the text. Texts with other
    white space next to a space are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.starts_word = np.zeros(size, bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.starts_word[number] = token.startswith("Ġ")
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, self.dtype)
        self.bounds = np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Add new words, encoded as one text in which a leading space marks each."""
        plain = sorted(w for w in words if w and not (w[0].isspace() or w[-1].isspace()))
        self.known.update(dict.fromkeys(words, -1))
        if not plain:
            return
        ids = self._whole([" " + " ".join(plain)])[0]
        starts = np.flatnonzero(self.starts_word[ids])
        if len(starts) != len(plain):
            raise ValueError("the tokenizer does not begin each word with its space")
        first = len(self.bounds) - 1
        self.known.update(zip(plain, range(first, first + len(plain)), strict=True))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.append(starts[1:], len(ids))])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind each other, ``end_id`` after each, and how many each has.

        Python only looks at the distinct words. Their ids are then gathered for all places at once.
        """
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        parts = pc.split_pattern(texts, " ")
        words, edges = parts.flatten(), parts.offsets.to_numpy() - parts.offsets[0].as_py()
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := set(distinct).difference(self.known):
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        first, counts = edges[:-1], np.diff(edges)
        in_tail = np.ones(len(at), bool)
        in_tail[first] = False
        heads = words.take(pa.array(first)).to_pylist()
        joined = np.array([not h or h[-1].isspace() for h in heads]) & (counts > 1)
        alone = joined | np.logical_or.reduceat((at < 0) & in_tail, first)
        for i in np.flatnonzero(alone):
            heads[i] = texts[int(i)].as_py()

        own = self._whole(heads)
        pool = np.concatenate([self.ids, *own, np.array([end_id], self.dtype)])
        starts, sizes = self.bounds[at], self.bounds[at + 1] - self.bounds[at]
        sizes[in_tail & np.repeat(alone, counts)] = 0
        sizes[first] = [len(ids) for ids in own]
        starts[first] = len(self.ids) + np.cumsum(sizes[first]) - sizes[first]
        starts, sizes = np.insert(starts, edges[1:], len(pool) - 1), np.insert(sizes, edges[1:], 1)
        ends = np.cumsum(sizes)
        take = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return pool[take], np.diff(ends[edges[1:] + np.arange(len(counts))], prepend=0)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return Encoder(path)


def _write_whole(files: fs.FileSystem, path: str, write) -> None:
    """Write a file under another name first, so that a repeated task replaces it whole."""
    attempt = f"{path}.{uuid.uuid4().hex[:8]}"
    with files.open_output_stream(attempt) as out:
        write(out)
    files.move(attempt, path)


def _shard_writer(tokenizer: str, folder: str, end_id: int, key_type: pa.DataType):
    """The task that writes its sorted partition as one shard and lists its records."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(folder)
        encode = encoder(tokenizer)
        keys, sizes = [], []

        def payload(out) -> None:
            for batch in batches:
                keys.extend(batch.column(0).to_pylist())
                texts = batch.column(1).fill_null("")
                for at in range(0, len(texts), SLICE):
                    ids, counts = encode.encode(texts.slice(at, SLICE), end_id)
                    sizes.extend(counts.tolist())
                    out.write(ids.tobytes())

        _write_whole(files, f"{root}/shard-{shard}.ids", payload)
        if not keys:
            return
        changes = np.array([True, *(a != b for a, b in zip(keys, keys[1:], strict=False))])
        first = np.flatnonzero(changes)
        hashes, prints = _hashed([keys[i] for i in first])
        table = PerfectHash.build(hashes)
        order = np.argsort(table.numbers(hashes))
        index = {
            "dtype": np.array(encode.dtype.str),
            "levels": np.array([len(x) for x in table.levels]),
            "taken": np.packbits(np.concatenate(table.levels)),
            "prints": prints[order],
            "records": first[order],
            "starts": np.array([0, *accumulate(sizes)], np.int64),
        }
        packed = io.BytesIO()
        np.savez(packed, **index)
        _write_whole(files, f"{root}/shard-{shard}.idx", lambda out: out.write(packed.getvalue()))
        copies = np.arange(len(keys)) - first[np.cumsum(changes) - 1]
        for at in range(0, len(keys), 10_000):
            part = keys[at : at + 10_000]
            columns = {
                "key": pa.array(part, key_type),
                "shard": pa.array([shard] * len(part), pa.int32()),
                "copy": pa.array(copies[at : at + 10_000], pa.int64()),
                "size": pa.array(sizes[at : at + 10_000], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return write


class Shard:
    """One shard's files, opened for access by key."""

    def __init__(self, folder: str, number: int):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.path = f"{root}/shard-{number}"
        with self.files.open_input_stream(f"{self.path}.idx") as f:
            index = np.load(io.BytesIO(f.read()))
        self.dtype = np.dtype(str(index["dtype"]))
        sizes = index["levels"]
        taken = np.unpackbits(index["taken"], count=int(sizes.sum())).astype(bool)
        self.table = PerfectHash(np.split(taken, np.cumsum(sizes)[:-1]))
        self.prints, self.records, self.starts = index["prints"], index["records"], index["starts"]

    def find(self, keys: list) -> np.ndarray:
        """The number of each key's first record, or -1 for a key that isn't stored."""
        hashes, prints = _hashed(keys)
        numbers = self.table.numbers(hashes)
        right = (numbers >= 0) & (self.prints[numbers] == prints)
        return np.where(right, self.records[numbers], -1)

    def ids(self, records: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each record, end id included."""
        with self.files.open_input_file(f"{self.path}.ids") as f:
            for record in records:
                start, end = self.starts[record], self.starts[record + 1]
                f.seek(int(start) * self.dtype.itemsize)
                yield np.frombuffer(f.read(int(end - start) * self.dtype.itemsize), self.dtype)


def write_shards(
    docs: DataFrame, key: str, text: str, tokenizer: str, folder: str, end_id: int = 0
) -> DataFrame:
    """Encode all documents into binary shards under ``folder``, in ascending key order.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can
    read. ``end_id`` closes each document. There are as many shards as the session has
    shuffle partitions. A null or empty text is stored as the end id alone; documents that
    share a key stand next to each other, and null is a key like any other, before all
    others.

    Returns one row per document: ``key``, its ``shard``, ``copy`` (0 for the first
    document of its key, then 1, 2, ...) and ``size``, its ids with the end id.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, "key").sortWithinPartitions("key", "text")
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    schema = f"key {kind.simpleString()}, shard int, copy long, size long"
    return stored(dealt.mapInArrow(_shard_writer(tokenizer, folder, end_id, to_arrow_type(kind)), schema))


def read_records(records: DataFrame, folder: str) -> DataFrame:
    """Look up each record of ``write_shards`` in the files and describe its ids.

    Adds ``start``, the number of ids of all records before it, ``n_tokens`` and
    ``ids_crc32``, the unsigned CRC-32 of its ids as little-endian 32-bit integers. A key
    that the files lack gets nulls there.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = records.groupBy("shard").agg(F.sum("size").alias("ids"))
    bases = bases.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = None, None
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            shards = column["shard"].to_numpy()
            copies, base = column["copy"].to_numpy(), column["base"].to_numpy()
            keys = column["key"].to_pylist()
            starts, sizes, sums = [], [], []
            edges = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a == b:
                    continue
                if number != shards[a]:
                    number = shards[a]
                    shard = Shard(folder, number)
                first = shard.find(keys[a:b])
                there = first >= 0
                found = (first + copies[a:b])[there]
                content = shard.ids(found)
                for i, known in enumerate(there, a):
                    ids = next(content) if known else None
                    sizes.append(len(ids) if known else None)
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()) if known else None)
                    record = first[i - a] + copies[i]
                    starts.append(int(base[i] + shard.starts[record]) if known else None)
            column |= {"start": pa.array(starts, pa.int64()), "n_tokens": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
            yield pa.RecordBatch.from_pydict({name: column[name] for name in RESULT})

    kind = records.schema["key"].dataType.simpleString()
    joined = records.join(bases, "shard").sortWithinPartitions("shard")
    return joined.mapInArrow(look_up, f"key {kind}, start long, n_tokens long, ids_crc32 long")


#: What ``read_records`` returns for each record.
RESULT = ("key", "start", "n_tokens", "ids_crc32")
