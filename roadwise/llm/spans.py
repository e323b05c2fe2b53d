"""Marked stretches of a text and the columns that report them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Span(NamedTuple):
    """Characters ``start`` to ``end``, end exclusive."""

    start: int
    end: int
    kind: str


class Marked:
    """The characters of a text that some span covers."""

    def __init__(self, text: str, spans: Iterable[Span] = ()):
        self.covered = bytearray(len(text))
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        self.covered[span.start : span.end] = b"\1" * (span.end - span.start)

    def touches(self, span: Span) -> bool:
        return self.covered.find(1, span.start, span.end) >= 0


def written(spans: Sequence[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of each span by start, then in the order of ``kinds``."""
    ordered = sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end))
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in ordered)


def report(text: Column, find: Callable[[str], tuple[list[Span], list[Span]]], kinds: Sequence[str], more: Sequence[str] = ()) -> Column:
    """A struct that describes what ``find`` marks in a text; null counts as empty.

    ``find`` returns the spans that fixed patterns give, of ``kinds``, and those found
    besides, which may have the kinds ``more`` too. The struct has a count ``n_<kind>`` and
    the hash ``base_sha256`` of the former, and ``spans`` with all of both.
    """
    names = [*(f"n_{kind}" for kind in kinds), "base_sha256", "spans"]
    order = [*kinds, *more]

    @F.arrow_udf(", ".join([*(f"n_{kind} long" for kind in kinds), "base_sha256 string, spans string"]))
    def described(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in names]
        for value in texts.to_pylist():
            base, added = find(value or "")
            counts = [sum(s.kind == kind for s in base) for kind in kinds]
            digest = sha256(written(base, order).encode()).hexdigest()
            for column, x in zip(columns, [*counts, digest, written([*base, *added], order)], strict=True):
                column.append(x)
        types = [*[pa.int64()] * len(kinds), pa.string(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return described(text)
