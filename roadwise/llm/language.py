"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes. A byte that followed the longest
known context costs the share that it had there; any other first costs an escape and then
what the next shorter context says. The language whose tree needs the fewest bits for a
text is the answer. Trees are counted once and don't change while they score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes in the longest context.
ORDER = 3
#: Labelled texts of each language that the trees are counted on, about, and nodes in all trees.
TEXTS, NODES = 1000, 400_000
#: The answer for texts without letters.
UNKNOWN = "und"
#: Bytes scored at once, which bounds the memory that very long texts take.
BLOCK = 1 << 20


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """All stretches of ``size`` bytes, four at most, as numbers."""
    count = max(0, len(data) - size + 1)
    found = np.zeros(count, np.uint32)
    for i in range(size):
        found <<= np.uint32(8)
        found |= data[i : i + count]
    return found


def encoded(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode(), np.uint8)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class Places:
    """Finds numbers in a fixed set by hashing, a whole array at a time."""

    def __init__(self, known: np.ndarray):
        self.bits = max(4, int(len(known) * 4).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.known = known
        left, at = np.arange(len(known), dtype=np.int32), self._first(known)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            late = self.slots[at] != left
            left, at = left[late], (at[late] + 1) & (len(self.slots) - 1)

    def _first(self, numbers: np.ndarray) -> np.ndarray:
        return ((numbers * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.bits)).astype(np.int64)

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number among the known ones, or -1."""
        if not len(self.known):
            return np.full(len(numbers), -1, np.int32)
        at = self._first(numbers)
        found = self.slots[at]
        open_ = np.flatnonzero((found >= 0) & (self.known[found] != numbers))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.slots) - 1)
            found[open_] = self.slots[at[open_]]
            open_ = open_[(found[open_] >= 0) & (self.known[found[open_]] != numbers[open_])]
        return found


def _sum(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows)) @ table[rows]


class Trees:
    """The context trees of all languages, as one table for each length of context.

    ``counts`` has the columns ``lang``, ``size``, ``gram`` and ``n``: how often a stretch of bytes stood in
    the language's texts. Its last byte is the one predicted, those before are the context.
    """

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        column = counts["lang"].map({name: i for i, name in enumerate(self.languages)}).to_numpy()
        self.places: list[Places] = []
        self.bits: list[np.ndarray] = []  # cost of the last byte of a stretch, after its other bytes
        self.escape: list[np.ndarray] = []  # cost of leaving the context that a stretch is
        shape = (1, len(self.languages))
        for size in range(1, ORDER + 2):
            mine = (counts["size"] == size).to_numpy()
            known, row = np.unique(counts["gram"].to_numpy()[mine].astype(np.uint32), return_inverse=True)
            times = np.zeros((len(known), shape[1]))
            times[row, column[mine]] = counts["n"].to_numpy()[mine]
            context, group = np.unique(known >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(context), shape[1]))
            np.add.at(total, group, times)
            np.add.at(kinds, group, times > 0)
            leave = np.log2(np.where(total > 0, (total + kinds) / np.maximum(kinds, 1), 1))
            if size == 1:
                lower = np.full((len(known), shape[1]), 8.0)
                self.start = leave if len(leave) else np.zeros(shape)
            else:
                lower = self.bits[-1][self.places[-1].of(known & np.uint32((1 << 8 * (size - 1)) - 1))]
                escape = np.zeros((len(self.places[-1].known) + 1, shape[1]))
                escape[self.places[-1].of(context)] = leave
                self.escape.append(escape)
            seen = np.log2(np.maximum(total + kinds, 1)[group] / np.maximum(times, 1))
            self.places.append(Places(known))
            self.bits.append(np.where(times > 0, seen, leave[group] + lower))

    def lengths(self, data: np.ndarray) -> np.ndarray:
        """Bits that each language's tree needs for ``data``."""
        total = np.zeros(len(self.languages))
        for begin in range(0, len(data), BLOCK):
            before = min(begin, ORDER)
            total += self._cost(data[begin - before : begin + BLOCK], before)
        return total

    def _cost(self, data: np.ndarray, skipped: int) -> np.ndarray:
        """Bits for ``data`` without its first ``skipped`` bytes, which only serve as context."""
        numbers = grams(np.concatenate([np.zeros(ORDER, np.uint8), data]), ORDER + 1)
        total, left = np.zeros(len(self.languages)), numbers[ORDER:]
        for size in range(ORDER + 1, 0, -1):
            if skipped < size <= min(ORDER, len(data)):  # a byte near the beginning has no longer context
                left = np.append(left, numbers[size - 1])
            if size <= ORDER:
                left = left & np.uint32((1 << 8 * size) - 1)
            found = self.places[size - 1].of(left)
            known = found >= 0
            total += _sum(self.bits[size - 1], found[known])
            left = left[~known]
            if size > 1:
                total += _sum(self.escape[size - 2], self.places[size - 2].of(left >> np.uint32(8)))
        return total + len(left) * (self.start[0] + 8.0)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The most likely language of a text and its probability, all being as likely before."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        bits = self.lengths(encoded(text))
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def train(labelled: DataFrame, text: str, lang: str) -> Trees:
    """Count the trees of all languages on about ``TEXTS`` labelled texts of each.

    The texts are drawn by a hash of their content. Only the ``NODES`` most frequent stretches of bytes are
    kept, and the shorter of equally frequent ones, so every context of a kept one is kept.
    Rows without a language or without a letter in their text take no part.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    share = usable.groupBy("lang").agg(F.least(F.lit(1.0), TEXTS / F.count("*")).alias("share"))
    drawn = usable.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for name, texts in table[table["text"].map(has_letter)].groupby("lang")["text"]:
                datas = [encoded(t) for t in texts]
                for size in range(1, ORDER + 2):
                    found, times = np.unique(np.concatenate([grams(d, size) for d in datas]), return_counts=True)
                    columns = {"lang": [name] * len(found), "size": np.full(len(found), size, np.int32), "gram": found.astype(np.int64), "n": times}
                    yield pa.RecordBatch.from_pydict(columns)

    counted = drawn.mapInArrow(count, "lang string, size int, gram long, n long").groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))
    return Trees(counted.orderBy(F.desc("n"), "size", "lang", "gram").limit(NODES).toPandas())


def identified(text: Column, trees: Trees) -> Column:
    """A struct with the language ``lang`` of a text and the probability ``score``.

    Null and texts without letters give ``und`` and 0.
    """

    @F.arrow_udf("lang string, score double")
    def answers(texts: pa.Array) -> pa.Array:
        found = [trees.identify(t.as_py()) for t in texts]
        names, scores = ([f[i] for f in found] for i in (0, 1))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return answers(text)
