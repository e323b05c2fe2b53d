"""Suffix arrays in linear time by grouping, and the repeated windows that they show."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from os.path import commonprefix

import numpy as np

from roadwise.llm.rolling import BASE, Hashes, mixed, repeated


def suffix_array(codes: Sequence[int]) -> list[int]:
    """The starts of all suffixes in their order. The last code must be the only least one.

    First, suffixes are grouped by their longest Lyndon prefix. Groups are taken from the highest
    down. Each member points to the nearest earlier suffix of a lower group, whose
    prefix grows by the group's own; so those suffixes move up within their group, further
    the more members point to them. Then the order within the groups follows from one pass over the
    result: the suffix before each placed one, and those it points back to, come next in
    their groups.
    """
    count = len(codes)
    order = np.argsort(codes, kind="stable").tolist()
    place, start, size, back = [0] * count, [0] * count, [0] * count, [-1] * count
    head = 0
    for i, s in enumerate(order):
        if codes[s] != codes[order[head]]:
            head = i
        place[s], start[s] = i, head
        size[head] += 1

    end = count
    while end:
        head = start[order[end - 1]]
        pointed: Counter[int] = Counter()
        for s in sorted(order[head:end]) if end - head > 1 else order[head:end]:
            p = s - 1
            while p >= 0 and start[p] >= head:
                p = back[p]
            back[s] = p
            if p >= 0:
                pointed[p] += 1
        levels = defaultdict(list)
        for p, times in pointed.items():
            levels[times].append(p)
        for times in sorted(levels, reverse=True):
            moved: Counter[int] = Counter()
            for p in levels[times]:
                group = start[p]
                moved[group] += 1
                to = group + size[group] - moved[group]
                other, at = order[to], place[p]
                order[to], order[at], place[p], place[other] = p, other, to, at
            for group, number in moved.items():
                if number < size[group]:
                    size[group] -= number
                    new = group + size[group]
                    size[new] = number
                    for s in order[new : new + number]:
                        start[s] = new
        end = head

    result, filled, placed = [0] * count, list(range(count)), [False] * count
    result[0], placed[-1] = count - 1, True
    for i in range(count):
        s = result[i] - 1
        while s >= 0 and not placed[s]:
            group = start[s]
            result[filled[group]] = s
            filled[group] += 1
            placed[s] = True
            s = back[s]
    return result


def common_bytes(order: Sequence[int], codes: Sequence[int], words: Sequence[bytes], at: Sequence[int]) -> list[int]:
    """Bytes that each suffix shares with the one before it in order.

    ``words`` has the bytes of each code's word and ``at`` each word's place in the text.
    """
    shared, rank = [0] * len(order), [0] * len(order)
    for i, s in enumerate(order):
        rank[s] = i
    same = 0
    for s, i in enumerate(rank):
        if not i:
            same = 0
            continue
        other = order[i - 1]
        while codes[s + same] == codes[other + same]:
            same += 1
        pair = words[s + same], words[other + same]
        shared[i] = at[s + same] - at[s] + (len(commonprefix(pair)) if pair[0][:1] == pair[1][:1] else 0)
        same = max(0, same - 1)
    return shared


def recurring_windows(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """For each text, which stretches of ``length`` bytes occur anywhere else in the texts.

    The suffixes that start at words are sorted. A stretch whose first word begins after ``r``
    bytes occurs again if another suffix shares ``length - r`` bytes with that word's and has the
    same ``r`` bytes before it. Suffixes that share so much stand next to each other. Stretches
    in which no word begins are compared by hash.
    """
    words, at, ends, before = [], [], [], []
    place = 0
    for text in texts:
        parts = [part + b" " for part in text.split(b" ")]
        parts[-1] = parts[-1][:-1]
        sizes = [0, *map(len, parts)]
        words += [*parts, None]
        before += sizes
        starts = place + np.cumsum(sizes)
        at += starts.tolist()
        place += len(text)
        ends += [place] * len(sizes)
    known = {word: i for i, word in enumerate(sorted({w for w in words if w is not None}), len(texts))}
    marks = iter(range(len(texts) - 1, -1, -1))  # each text ends with a code of its own
    codes = [next(marks) if w is None else known[w] for w in words]
    order = suffix_array(codes)
    shared = np.array(common_bytes(order, codes, [w or b"" for w in words], at))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))

    hashes, found = Hashes(b"".join(texts)), np.zeros(place + 1, bool)
    at, ends, before = np.array(at), np.array(ends), np.array(before)
    live, r, inside = np.flatnonzero(before), 1, [np.zeros(0, np.int64)]
    while len(live):
        mine = live[at[live] - r + length <= ends[live]]
        start = at[mine] - r
        if r < length:
            alike = np.cumsum(shared < length - r)[rank[mine]].astype(np.uint64)
            again = repeated(mixed(hashes.of(start, at[mine]) + alike * np.uint64(BASE)))
            found[start[again]] = True
        else:
            inside.append(start)
        r += 1
        live = live[before[live] >= r]
    start = np.concatenate(inside)
    found[start[repeated(hashes.of(start, start + length))]] = True
    edges = np.cumsum([0, *map(len, texts)])
    return [found[a : max(a, b - length + 1)] for a, b in zip(edges, edges[1:], strict=False)]
