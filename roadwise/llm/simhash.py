"""Near-duplicate documents by SimHash, with all pairs of close fingerprints found.

Fingerprints within ``distance`` bits are found by the general pigeonhole principle: cut
the 64 bits into m parts and give part i a threshold t(i), so that the thresholds sum to
``distance - m + 1``. Two fingerprints within the distance are then within t(i) bits on
some part i; a part with threshold -1 needn't be looked at. Bits that tend to agree go to
the same part, and a dynamic program gives the thresholds that let the fewest keys and
candidate pairs through. What it estimates changes the cost only, never the links found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwise.llm.common import stored, whole_groups
from roadwise.llm.components import connected_components

BITS = 64
#: Fingerprints from which the plan of a search is estimated.
PLANNING_SAMPLE = 1000
#: The cost of comparing two fingerprints of a bucket, against that of sending one key.
COMPARISON = 0.01
#: A key shared by more fingerprints is searched by masked bits rather than pair by pair.
LARGEST_BUCKET = 20_000
#: Hashes whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    ASCII letters count as lower case. Each shingle is hashed with XXH64, seed 42, and
    repeats count. A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()  # bytes.lower leaves other letters alone
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(b" ".join(words), 42)]
    else:
        runs = zip(*(words[i:] for i in range(shingle)), strict=False)
        hashes = [digest(run, 42) for run in map(b" ".join, runs)]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        bits = np.unpackbits(np.array(hashes[at : at + COUNTED_AT_ONCE], ">u8").view(np.uint8)).reshape(-1, BITS)
        for block in range(0, len(bits), 255):  # so many ones fit a byte
            counts += bits[block : block + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, text: str, shingle: int, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of each text as a ``long`` column."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return docs.withColumn(name, hashed(F.col(text)))


@dataclass(frozen=True)
class Part:
    """Some bits of a fingerprint and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)

    def flips(self) -> list[int]:
        """The changes that lead to all keys within the threshold, none included."""
        return [sum(1 << b for b in some) for n in range(self.threshold + 1) for some in combinations(self.bits, n)]


def _long(x: int) -> Column:
    """An unsigned 64-bit number as the ``long`` of the same bits."""
    return F.lit(x - (1 << BITS) if x >> (BITS - 1) else x).cast("long")


def _correlated_groups(bits: np.ndarray, groups: int) -> list[tuple[int, ...]]:
    """Cut the bits into groups of even size, each grown from its most correlated pair."""
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    related = np.abs(spread.T @ spread) / np.outer(scale, scale)
    np.fill_diagonal(related, 0)
    free, found = list(range(BITS)), []
    for left in range(groups, 0, -1):
        size = len(free) // left
        inner = related[np.ix_(free, free)]
        group = [free[inner.max(axis=1).argmax()]]
        while len(group) < size:
            rest = [b for b in free if b not in group]
            group.append(rest[int(related[np.ix_(rest, group)].mean(axis=1).argmax())])
        free = [b for b in free if b not in group]
        found.append(tuple(sorted(group)))
    return found


def plan_search(sample: np.ndarray, total: int, distance: int) -> list[Part]:
    """Parts and thresholds for the cheapest search among ``total`` distinct fingerprints.

    ``sample`` holds some of them as unsigned numbers. The cost of a part is the number of
    keys that it looks up plus, at ``COMPARISON`` each, the candidate pairs expected to share one.
    """
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    bits = bits.astype(np.float64)
    pairs = max(1, len(sample) * (len(sample) - 1) // 2)
    best: tuple[float, list[Part]] | None = None
    for m in range(1, distance + 2):
        costs = []
        for group in _correlated_groups(bits, m):
            part = bits[:, group]
            apart = part @ (1 - part.T)
            apart = (apart + apart.T)[np.triu_indices(len(sample), 1)]
            near = np.bincount(np.round(apart).astype(int), minlength=len(group) + 1).cumsum()
            keys = np.cumsum([comb(len(group), t) for t in range(distance + 1)])
            by_chance = keys / 2.0 ** len(group)  # a sample misses rare pairs
            share = np.maximum(near[: distance + 1] / pairs, by_chance)
            costs.append((group, [0.0, *(keys * total + COMPARISON * share * total * total / 2)]))
        # least[s]: the lowest cost of the parts so far whose thresholds sum to s - parts
        least: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for group, by_threshold in costs:
            step: dict[int, tuple[float, list[Part]]] = {}
            for used, (cost, chosen) in least.items():
                for t, more in enumerate(by_threshold, -1):
                    found = (cost + more, [*chosen, Part(group, t)])
                    if used + t + 1 <= distance + 1 and found[0] < step.get(used + t + 1, (np.inf,))[0]:
                        step[used + t + 1] = found
            least = step
        found = least[distance + 1]
        if best is None or found[0] < best[0]:
            best = found
    return [part for part in best[1] if part.threshold >= 0]


def _links_within(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all of ``values`` which chains of close pairs connect."""
    plain = values.view(np.uint64)
    free = np.ones(len(values), bool)
    links = []
    for start in range(len(values)):
        if not free[start]:
            continue
        free[start] = False
        reached = [start]
        while reached:
            at = reached.pop()
            rest = np.flatnonzero(free)
            near = rest[np.bitwise_count(plain[rest] ^ plain[at]) <= distance]
            free[near] = False
            reached.extend(near.tolist())
            links.extend((int(values[at]), int(values[x])) for x in near)
    return links


def _bucket_links(distance: int):
    """Links among the fingerprints of each bucket; rows come sorted by bucket."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["part", "key"]):
            part, key, value = (rows[c].to_numpy() for c in ("part", "key", "fingerprint"))
            edges = np.flatnonzero((np.diff(part) != 0) | (np.diff(key) != 0)) + 1
            edges = np.concatenate([[0], edges, [len(key)]])
            found: list[tuple[int, int]] = []
            for i in np.flatnonzero(np.diff(edges) > 1):
                found += _links_within(value[edges[i] : edges[i + 1]], distance)
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    return find


def close_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect exactly what links of up to ``distance`` bits connect.

    ``fingerprints`` has one ``long`` column of distinct values. Instead of all close pairs,
    each bucket returns links that join the same fingerprints, fewer than it has members.
    """
    spark = fingerprints.sparkSession
    known = fingerprints.toDF("fingerprint")
    total = known.count()
    some = known.sample(min(1.0, 1.5 * PLANNING_SAMPLE / max(total, 1)), seed=1).limit(PLANNING_SAMPLE).collect()
    parts = plan_search(np.array([r[0] for r in some], np.int64).view(np.uint64), total, distance) if len(some) > 1 else [Part(tuple(range(BITS)), distance)]
    keys = None
    for i, part in enumerate(parts):
        base = F.col("fingerprint").bitwiseAND(_long(part.mask))
        flips = F.array(*map(_long, part.flips()))
        key = base if part.threshold == 0 else F.explode(F.transform(flips, lambda x, b=base: b.bitwiseXOR(x)))
        rows = known.select(F.lit(i).alias("part"), key.alias("key"), "fingerprint")
        keys = rows if keys is None else keys.union(rows)
    shared = stored(keys.groupBy("part", "key").count().where("count > 1"))
    small = keys.join(shared.where(F.col("count") <= LARGEST_BUCKET), ["part", "key"], "left_semi")
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = small.repartition(count, "part", "key").sortWithinPartitions("part", "key")
    links = sorted_.mapInArrow(_bucket_links(distance), "a long, b long")
    large = shared.where(F.col("count") > LARGEST_BUCKET)
    if not large.isEmpty():
        links = links.union(_masked_links(keys.join(large, ["part", "key"], "left_semi").select("fingerprint").distinct(), distance))
    return links


def _masked_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links among many fingerprints: equal once some ``distance`` bits are cleared.

    Each fingerprint gets a key for every choice of bits, and each key has at most
    ``2 ** distance`` members, whatever the input.
    """
    every = (1 << BITS) - 1
    masks = F.array(*(_long(every ^ sum(1 << b for b in some)) for some in combinations(range(BITS), distance)))
    keys = fingerprints.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
    groups = keys.groupBy("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    members = groups.agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    return members.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")


def near_duplicate_groups(marked: DataFrame, key: str, fingerprint: str, distance: int) -> DataFrame:
    """The group of each fingerprint: ``fingerprint`` and ``least``, the group's least key.

    Documents are in one group if a chain of fingerprints, each within ``distance`` bits
    of the next, leads from one to the other. Null keys count only where a group has no other.
    """
    marks = stored(marked.groupBy(F.col(fingerprint).alias("fingerprint")).agg(F.min(key).alias("least")))
    groups = connected_components(close_pairs(marks.select("fingerprint"), distance))
    linked = marks.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("component", F.coalesce("component", "fingerprint"))
    least = linked.groupBy("component").agg(F.min("least").alias("least"))
    return linked.select("fingerprint", "component").join(least, "component").select("fingerprint", "least")
