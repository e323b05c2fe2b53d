"""Training texts for filling in a missing middle.

Two cuts part a text into prefix, middle and suffix, and marks let a model read the outer parts
before it writes the middle. Texts are rearranged many at a time: each part moves by a fixed number
of bytes, so the moves are written down as differences where parts begin, and their running
sum says for every byte where it goes. The same sums bring the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwise.llm.common import BREAKS

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The marks of each form in the order in which their parts follow, and which part each leads.
FORMS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}
#: Of a hundred texts, how many are rearranged, and of a hundred of those, how many start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
#: Bytes moved at once, which bounds the memory that very long texts take.
BLOCK = 1 << 20

_IS_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS.encode(), np.uint8))


def move(source: np.ndarray, target: np.ndarray, starts: np.ndarray, goals: np.ndarray, back: bool = False) -> None:
    """Copy parts that begin at ``starts`` in ``source`` to ``goals`` in ``target``.

    The parts cover everything and come in ascending order. With ``back``, bytes go from ``goals`` in
    ``source`` to ``starts`` in ``target`` instead.
    """
    size = len(target if back else source)
    steps = np.diff(goals - starts, prepend=0)
    shift = 0
    for begin in range(0, size, BLOCK):
        end = min(begin + BLOCK, size)
        here = slice(*np.searchsorted(starts, [begin, end]))
        shifts = np.zeros(end - begin, np.int64)
        np.add.at(shifts, starts[here] - begin, steps[here])
        shifts[0] += shift
        np.cumsum(shifts, out=shifts)
        shift = int(shifts[-1])
        places = np.add(shifts, np.arange(begin, end), out=shifts)
        if back:
            target[begin:end] = source[places]
        else:
            target[places] = source[begin:end]


def unit_ends(data: bytes) -> np.ndarray:
    """Where the units of a text end: words with the white space before them, then the rest.

    Starts with 0, so item ``i`` is the place after ``i`` units.
    """
    ends = [np.zeros(1, np.int64)]
    for begin in range(0, len(data), BLOCK):
        gaps = _IS_BREAK[np.frombuffer(data[begin : begin + BLOCK + 1], np.uint8)]
        if len(gaps) <= BLOCK:
            gaps = np.append(gaps, True)
        ends.append(np.flatnonzero(~gaps[:-1] & gaps[1:]) + begin + 1)
    found = np.concatenate(ends)
    return found if found[-1] == len(data) else np.append(found, len(data))


def plan(key: object, seed: int, data: bytes) -> tuple[int, str, int, int]:
    """Number of units, form and both cuts of a text, drawn from its key and the seed."""
    name = "" if key is None else str(key)
    digest = sha256(f"{seed}:{name}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    ends = unit_ends(data)
    first, second = sorted(int(ends[draw % len(ends)]) for draw in draws[:2])
    plain = not data or draws[2] % 100 >= REARRANGED or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE))
    form = "plain" if plain else "spm" if draws[3] % 100 < SUFFIX_FIRST else "psm"
    return len(ends) - 1, form, first, second


def rearranged(texts: Sequence[bytes], forms: Sequence[str], cuts: Sequence[tuple[int, int]]) -> list[bytes]:
    """The texts in their forms, with marks before the parts."""
    starts, goals, marks, edges = [], [], [], [0]
    place = at = 0
    for text, form, (first, second) in zip(texts, forms, cuts, strict=True):
        if form == "plain":
            starts.append(place)
            goals.append(at)
            at += len(text)
        else:
            begins, sizes, leads = (0, first, second), (first, second - first, len(text) - second), [0, 0, 0]
            for mark, part in FORMS[form]:
                marks.append((at, mark))
                leads[part] = at + len(mark)
                at = leads[part] + sizes[part]
            starts += [place + b for b in begins]
            goals += leads
        place += len(text)
        edges.append(at)
    result = np.empty(at, np.uint8)
    move(np.frombuffer(b"".join(texts), np.uint8), result, np.array(starts, np.int64), np.array(goals, np.int64))
    for where, mark in marks:
        result[where : where + len(mark)] = np.frombuffer(mark, np.uint8)
    return [result[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]


def restored(outputs: Sequence[bytes], forms: Sequence[str]) -> list[bytes]:
    """The original texts, from nothing but the rearranged ones and their forms."""
    starts, goals, edges = [], [], [0]
    place = at = 0
    for output, form in zip(outputs, forms, strict=True):
        begins, sizes = [0, 0, 0], [0, 0, 0]
        if form == "plain":
            sizes[0] = len(output)
        else:
            found, start = [], 0
            for mark, part in FORMS[form]:
                start = output.index(mark, start) + len(mark)
                found.append((part, start))
            stops = [start - len(PREFIX) for _, start in found[1:]] + [len(output)]
            for (part, start), stop in zip(found, stops, strict=True):
                begins[part], sizes[part] = start, stop - start
        for begin, size in zip(begins, sizes, strict=True):
            starts.append(at)
            goals.append(place + begin)
            at += size
        place += len(output)
        edges.append(at)
    result = np.empty(at, np.uint8)
    move(np.frombuffer(b"".join(outputs), np.uint8), result, np.array(starts, np.int64), np.array(goals, np.int64), back=True)
    return [result[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]


def _groups(sizes: Sequence[int]) -> Iterator[slice]:
    """Neighbouring texts that together have about ``BLOCK`` bytes."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= BLOCK or i + 1 == len(sizes):
            yield slice(start, i + 1)
            start, total = i + 1, 0


def _characters(data: bytes) -> int:
    return sum(int(np.count_nonzero((np.frombuffer(data[i : i + BLOCK], np.uint8) & 0xC0) != 0x80)) for i in range(0, len(data), BLOCK))


def with_middle_last(text: Column, key: Column, seed: int) -> Column:
    """A struct with a text in the form and with the cuts that ``seed`` and its key draw.

    ``n`` counts the units between which cuts may fall, ``form`` is ``plain``, ``psm`` or ``spm``, ``output``
    is the training text, and ``prefix_chars`` and ``middle_chars`` tell the cuts (null if
    plain). Null counts as an empty text or key, and an empty text stays plain, as does one that
    contains a mark.
    """
    kind = pa.struct({"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()})

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def transformed(texts: pa.Array, keys: pa.Array) -> pa.Array:
        datas = [(t.as_py() or "").encode() for t in texts]
        rows = []
        for group in _groups([len(d) for d in datas]):
            plans = [plan(k.as_py(), seed, d) for k, d in zip(keys[group], datas[group], strict=True)]
            outputs = rearranged(datas[group], [p[1] for p in plans], [p[2:] for p in plans])
            for data, (n, form, first, second), output in zip(datas[group], plans, outputs, strict=True):
                sizes = (None, None) if form == "plain" else (_characters(data[:first]), _characters(data[first:second]))
                rows.append((n, form, *sizes, output.decode()))
        columns = zip(*rows, strict=True) if rows else [()] * len(kind)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))

    return transformed(text, key)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``with_middle_last`` turned into ``output``."""

    @F.arrow_udf("string")
    def undone(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        datas, names, texts = [o.as_py().encode() for o in outputs], forms.to_pylist(), []
        for group in _groups([len(d) for d in datas]):
            texts += [t.decode() for t in restored(datas[group], names[group])]
        return pa.array(texts, pa.string())

    return undone(output, form)
