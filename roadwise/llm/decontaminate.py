"""Finding benchmark items inside training documents with a ranked search.

The test items form an inverted index with BM25 weights, held in blocks that know their
greatest weight. Every passage of every document is a query. Block-max WAND returns all
items that score at least a share of the score they give themselves, and skips blocks that
cannot get there. An item counts as leaked where the passage also repeats its question
and its answer word for word, up to ``OVERLAP``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: BM25's saturation of repeated words and its weight of the length of an item.
K1, B = 1.2, 0.75
#: Least share of an item's own score that a passage must reach.
SCORE = 0.7
#: Words in a compared run, and the least share of an item's runs that a passage must hold.
SHINGLE, OVERLAP = 5, 0.8
#: Postings in a block of the index.
BLOCK = 32
#: Groups of items for which the weights of a whole document are bounded at once.
GROUPS = 64
#: Items of one index. More items are searched index by index.
ITEMS_PER_INDEX = 50_000

WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"(?<=[.!?])\s+")


def tokens(text: str | None) -> list[str]:
    """Words in lower case, without punctuation."""
    return WORD.findall((text or "").lower())


def runs(words: list[str]) -> set[tuple[str, ...]]:
    """The distinct runs of ``SHINGLE`` words; all words if there are fewer."""
    size = min(SHINGLE, len(words))
    return set(zip(*(words[i:] for i in range(size)), strict=False)) if words else set()


@dataclass
class Item:
    """A test item. Its last sentence is the answer and what comes before is the question."""

    key: object
    words: list[str]
    question: set
    answer: set

    @classmethod
    def of(cls, key, text: str | None) -> Item:
        *before, last = SENTENCE.split((text or "").strip()) or [""]
        return cls(key, tokens(text), runs(tokens(" ".join(before))), runs(tokens(last)))


class Index:
    """An inverted index whose weights are shares of each item's own score."""

    def __init__(self, items: list[Item]):
        self.items = [item for item in items if item.words]
        sizes = [len(item.words) for item in self.items]
        self.longest = max(sizes, default=1)
        mean = sum(sizes) / max(1, len(sizes))
        holds = Counter(word for item in self.items for word in set(item.words))
        n = len(self.items)
        postings = defaultdict(list)
        for number, item in enumerate(self.items):
            flat = K1 * (1 - B + B * len(item.words) / mean)
            weights = {
                word: log(1 + (n - holds[word] + 0.5) / (holds[word] + 0.5)) * count * (K1 + 1) / (count + flat)
                for word, count in Counter(item.words).items()
            }
            own = sum(weights.values())
            for word, weight in weights.items():
                postings[word].append((number, weight / own))
        self.numbers = {word: [p[0] for p in found] for word, found in postings.items()}
        self.weights = {word: [p[1] for p in found] for word, found in postings.items()}
        self.block_most = {word: [max(w[i : i + BLOCK]) for i in range(0, len(w), BLOCK)] for word, w in self.weights.items()}
        self.most = {word: max(found) for word, found in self.block_most.items()}
        self.word_number = {word: i for i, word in enumerate(self.most)}
        self.group_most = np.zeros((len(self.most), min(GROUPS, max(1, n))), np.float32)
        for i, word in enumerate(self.most):
            groups = np.array(self.numbers[word]) * self.group_most.shape[1] // n
            np.maximum.at(self.group_most[i], groups, self.weights[word])

    def search(self, words: set[str], least: float) -> list[tuple[int, float]]:
        """All items whose share of their own score is ``least`` or more, by block-max WAND."""
        least -= 1e-9
        lists = [[self.numbers[w][0], 0, w] for w in sorted(words) if w in self.numbers]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0])
            bound = 0.0
            for last, (_, _, word) in enumerate(lists):
                bound += self.most[word]
                if bound >= least:
                    break
            else:
                break
            pivot = lists[last][0]
            while last + 1 < len(lists) and lists[last + 1][0] == pivot:
                last += 1
            here, ends = 0.0, []
            for _, at, word in lists[: last + 1]:
                numbers = self.numbers[word]
                block = bisect_left(numbers, pivot, at) // BLOCK
                if block < len(self.block_most[word]):
                    here += self.block_most[word][block]
                    ends.append(numbers[min(len(numbers), (block + 1) * BLOCK) - 1] + 1)
            if here < least:  # no item before the next block can get there
                beyond = lists[last + 1][0] if last + 1 < len(lists) else len(self.items)
                goal = max(pivot + 1, min([*ends, beyond]))
            else:
                goal = pivot
                if lists[0][0] == pivot:
                    score = sum(self.weights[word][at] for _, at, word in lists[: last + 1])
                    if score >= least:
                        found.append((pivot, score))
                    goal = pivot + 1
            moved = []
            for place, (number, at, word) in enumerate(lists):
                if place <= last and number < goal:
                    at = bisect_left(self.numbers[word], goal, at)
                    if at == len(self.numbers[word]):
                        continue
                    number = self.numbers[word][at]
                moved.append([number, at, word])
            lists = moved
        return found

    def passages(self, words: list[str]) -> Iterator[list[str]]:
        """The passages of a text that may reach the threshold for some item.

        Passages are twice as long as the longest item and start every item's length, so
        each run of words as long as an item is whole in one of them. For a passage left out,
        the greatest weights of its words within any group of items stay below the threshold.
        """
        known = np.fromiter((self.word_number.get(w, -1) for w in words), np.int64, len(words))
        at = np.flatnonzero(known >= 0)
        if not len(at):
            return
        count = len(self.most)
        distinct = np.unique(at // self.longest * count + known[at])
        stretch, first = np.unique(distinct // count, return_index=True)
        sums = np.zeros((-(-len(words) // self.longest) + 1, self.group_most.shape[1]), np.float32)
        sums[stretch] = np.add.reduceat(self.group_most[distinct % count], first)
        for i in np.flatnonzero((sums[:-1] + sums[1:]).max(axis=1) >= SCORE - 1e-4):
            yield words[i * self.longest : (i + 2) * self.longest]

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """The items that a text leaks, with score, question and answer overlap."""
        best: dict[int, tuple[float, float, float]] = {}
        for passage in self.passages(tokens(text)):
            hits = self.search(set(passage), SCORE)
            held = runs(passage) if hits else set()
            for number, score in hits:
                item = self.items[number]
                parts = [_overlap(part, passage, held) for part in (item.question, item.answer)]
                if min(parts) >= OVERLAP:
                    best[number] = max(best.get(number, (0.0, 0.0, 0.0)), (score, *parts))
        return best


def _overlap(wanted: set, passage: list[str], held: set) -> float:
    """The share of the wanted runs that the passage holds; 1 if none is wanted."""
    if not wanted:
        return 1.0
    size = len(next(iter(wanted)))
    if size < SHINGLE:
        held = set(zip(*(passage[i:] for i in range(size)), strict=False))
    return len(wanted & held) / len(wanted)


def indexes(benchmark: DataFrame, key: str, text: str, items: int = ITEMS_PER_INDEX) -> Iterator[Index]:
    """Indexes over all test items, each of about ``items`` at most."""
    rows = benchmark.select(F.col(key).alias("key"), F.col(text).alias("text"))
    parts = -(-rows.count() // items)
    for part in range(parts):
        mine = rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(parts)) == part)
        yield Index([Item.of(*row) for row in mine.orderBy("key", "text").collect()])


def find_leaks(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """One row for each document and test item it leaks.

    Returns the document's key, ``item_id``, ``score`` (the share of the item's own BM25
    score) and the overlaps of question and answer. Items without a word are in no document.
    """
    kind = benchmark.schema[item].dataType.simpleString()
    found = None
    rows = docs.select(F.col(key), F.col(text).alias("text_"))
    for index in indexes(benchmark, item, item_text):
        leaks = _leaks_udf(index, kind)
        part = rows.select(F.col(key), F.explode(leaks("text_")).alias("leak"))
        found = part if found is None else found.union(part)
    if found is None:
        found = rows.where("false").select(key, F.expr(f"cast(null as {_leak_type(kind)})").alias("leak"))
    return found.select(key, "leak.*")


def without_leaks(docs: DataFrame, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """The documents that leak no test item, with their columns as they are."""
    kind = benchmark.schema[item].dataType.simpleString()
    for index in indexes(benchmark, item, item_text):
        docs = docs.where(F.size(_leaks_udf(index, kind)(F.col(text))) == 0)
    return docs


def _leak_type(kind: str) -> str:
    return f"struct<item_id: {kind}, score: double, question_overlap: double, answer_overlap: double>"


def _leaks_udf(index: Index, kind: str):
    names = ("item_id", "score", "question_overlap", "answer_overlap")

    @F.arrow_udf(f"array<{_leak_type(kind)}>")
    def leaks(texts: pa.Array) -> pa.Array:
        rows = [
            [dict(zip(names, (index.items[n].key, *what), strict=True)) for n, what in sorted(index.leaks(t).items())]
            for t in texts.to_pylist()
        ]
        return pa.array(rows, leak_type)

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    leak_type = to_arrow_type(_parse_datatype_string(f"array<{_leak_type(kind)}>"))
    return leaks
