"""Text quality rules, run as a short-circuit cascade.

A text is rejected by the first rule that fails it, so later rules never see it. A bounded
sample of the input tells what each rule costs and rejects; the rule with the most
rejections per second among the texts that are still there comes next. The order changes
the running time only, never the verdict.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwise.llm.common import BREAKS, words_of

#: Characters that stand for markup and tables rather than prose.
SYMBOLS = "#*$%&|<>"
#: Texts from which the order of the rules is estimated.
SAMPLE = 1000


class Measures:
    """What the rules know of a text, each figure computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return words_of(self.text)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters inside words."""
        return len(self.text) - sum(map(self.text.count, BREAKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """The lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(BREAKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside runs of three words that the text holds twice or more."""
        if self.n_words < 4:
            return 0
        known: dict[bytes, int] = {}
        ids = np.array([known.setdefault(w, len(known)) for w in self.words], np.int64)
        pairs = ids[:-1] * len(known) + ids[1:]
        if len(known) >= 1 << 21:  # three numbers would not fit 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        runs = pairs[:-1] * len(known) + ids[2:]
        order = np.sort(runs)
        again = order[1:][order[1:] == order[:-1]]
        if not len(again):
            return 0
        repeated = np.isin(runs, again)
        covered = np.zeros(len(ids), bool)
        for shift in range(3):
            covered[shift : shift + len(runs)] |= repeated
        return int(covered.sum())

    @cached_property
    def n_shouted(self) -> int:
        """Words whose ASCII letters are all capitals."""
        return sum(map(bytes.isupper, self.words))


@dataclass(frozen=True)
class Rule:
    """A named test that is true for texts to reject."""

    name: str
    rejects: Callable[[Measures], bool]


RULES = (
    Rule("fewer than 50 words", lambda m: m.n_words < 50),
    Rule("over half the words in repeated runs", lambda m: 2 * m.n_repeat_words > m.n_words),
    Rule("over one symbol for ten words", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("over half the lines repeated", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("over a third of the words in capitals", lambda m: 3 * m.n_shouted > m.n_words),
)


def best_order(seconds: np.ndarray, rejected: np.ndarray) -> list[int]:
    """Rule numbers by rejections per second among the texts that earlier rules let pass.

    Both arrays have a row for each sampled text and a column for each rule.
    """
    left, order = np.ones(len(seconds), bool), []
    while len(order) < seconds.shape[1]:
        rest = [r for r in range(seconds.shape[1]) if r not in order]
        gain = [rejected[left, r].sum() / (seconds[left, r].sum() + 1e-12) for r in rest]
        order.append(rest[int(np.argmax(gain))])
        left &= ~rejected[:, order[-1]]
    return order


def plan_cascade(docs: DataFrame, text: str, rules: Sequence[Rule] = RULES, sample: int = SAMPLE) -> list[Rule]:
    """The rules in the order that a sample of up to ``sample`` texts shows to be cheapest."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0).to_pylist():
                for rule in rules:
                    began = perf_counter()
                    verdict = rule.rejects(Measures(value))
                    rows.append((perf_counter() - began, verdict))
            seconds, rejected = zip(*rows, strict=True) if rows else ((), ())
            size = pa.array(range(0, len(rows) + 1, len(rules)), pa.int32())
            lists = [pa.ListArray.from_arrays(size, pa.array(x, t)) for x, t in ((seconds, pa.float64()), (rejected, pa.bool_()))]
            yield pa.RecordBatch.from_arrays(lists, names=["seconds", "rejected"])

    texts = docs.select(text).sample(0.2, seed=1).limit(sample)
    found = texts.mapInArrow(measure, "seconds array<double>, rejected array<boolean>").collect()
    if not found:
        return list(rules)
    return [rules[i] for i in best_order(np.array([r[0] for r in found]), np.array([r[1] for r in found]))]


def passes(text: Column, cascade: Sequence[Rule]) -> Column:
    """Whether a text passes all rules, asked in the given order. Null counts as empty."""

    @F.arrow_udf("boolean")
    def verdict(texts: pa.Array) -> pa.Array:
        return pa.array([not any(rule.rejects(m) for rule in cascade) for m in map(Measures, texts.to_pylist())])

    return verdict(text)


#: The figures of ``measured``, all whole numbers.
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(text: Column, cascade: Sequence[Rule]) -> Column:
    """A struct of the ``FIGURES`` of a text and ``passed``, the cascade's verdict."""
    fields = [*((name, pa.int64()) for name in FIGURES), ("passed", pa.bool_())]

    @F.arrow_udf(", ".join(f"{name} long" for name in FIGURES) + ", passed boolean")
    def figures(texts: pa.Array) -> pa.Array:
        rows = []
        for m in map(Measures, texts.to_pylist()):
            rows.append((not any(rule.rejects(m) for rule in cascade), *(getattr(m, name) for name in FIGURES)))
        passed, *counts = zip(*rows, strict=True) if rows else [()] * (len(FIGURES) + 1)
        arrays = [pa.array(x, kind) for x, (_, kind) in zip([*counts, passed], fields, strict=True)]
        return pa.StructArray.from_arrays(arrays, names=[name for name, _ in fields])

    return figures(text)
