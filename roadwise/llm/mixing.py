"""Mixing overlapping sources to target weights by a minimum-cost flow.

Documents that belong to the same set of sources form a pattern. A flow network routes the
words of each pattern to the quotas of its sources. The first use of a pattern's words is
free, and each further use costs more than the one before, so documents repeat only where
a quota can't be met otherwise. Seeded order then decides which documents fill each flow.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from roadwise.llm.common import stored

#: Most times that a document, or a source's words, may be used.
REPEATS = 3
#: Relative weights of the sources in order of their names, used over and over.
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """The number of words between white space, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], repeats: int = REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight, with at most ``repeats`` times its size for each.

    What a full source leaves over goes to the others by weight, until none is above.
    """
    found, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > repeats * sizes[i]}
        for i in full or open_:
            found[i] = float(repeats * sizes[i]) if full else weights[i] * unit
            rest -= found[i]
        open_ -= full or open_
    return found


def route(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], repeats: int = REPEATS) -> dict[tuple[int, int], int]:
    """Words of each pattern that go to each source, as a maximum flow of least cost.

    ``patterns`` lists member sources and words. The r-th use of a pattern's words costs
    r - 1, and each path that is filled in turn is the cheapest one left.
    """
    start, end = 0, 1 + len(patterns) + len(quotas)
    edges: list[list[int]] = []  # to, left, cost; the edge back follows each edge
    leaving: list[list[int]] = [[] for _ in range(end + 1)]

    def add(a: int, b: int, room: int, cost: int) -> None:
        for x, y, left, price in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[x].append(len(edges))
            edges.append([y, left, price])

    routes = {}
    for p, (members, size) in enumerate(patterns):
        for use in range(repeats):
            add(start, 1 + p, size, use)
        for s in members:
            routes[p, s] = len(edges)
            add(1 + p, 1 + len(patterns) + s, repeats * size, 0)
    for s, quota in enumerate(quotas):
        add(1 + len(patterns) + s, end, quota, 0)
    while True:
        cost, by, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for e in leaving[a]:
                b, left, price = edges[e]
                if left and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], by[b] = cost[a] + price, e
                    queue.append(b)
        if end not in cost:
            return {key: edges[e + 1][1] for key, e in routes.items() if edges[e + 1][1]}
        path, at = [], end
        while at != start:
            path.append(by[at])
            at = edges[by[at] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow


@dataclass
class Plan:
    """Sizes and targets of the sources and the words that each pattern gives them."""

    names: list[str | None]
    sizes: list[int]
    targets: list[float]
    patterns: list[tuple[list[str | None], int]]
    flows: dict[tuple[int, int], int]


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> Plan:
    """Plan the mix of documents with columns ``sources`` (an array of names) and ``size``.

    The network holds one node for each source and each set of sources that occurs, so
    sources should be collections, not single sites. Weights follow the names by code
    point, null last.
    """
    rows = sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()
    by_name = lambda name: (name is None, name or "")
    rows = sorted(((sorted(r[0], key=by_name), r[1]) for r in rows), key=lambda r: list(map(by_name, r[0])))
    names = sorted({name for members, _ in rows for name in members}, key=by_name)
    place = {name: i for i, name in enumerate(names)}
    patterns = [([place[name] for name in members], size) for members, size in rows]
    sizes = [sum(size for members, size in patterns if s in members) for s in range(len(names))]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], repeats)
    flows = route(patterns, [round(x) for x in wanted], repeats)
    return Plan(names, sizes, wanted, rows, flows)


def _in_seeded_order(sized: DataFrame, key: str, seed: int) -> DataFrame:
    """Add ``start``, the words of the same pattern that come before, in an order by hash.

    The order is cut into about as many bins as a bin has documents, so that neither the
    bins of a pattern nor the documents of a bin are many.
    """
    largest = sized.groupBy("sources").count().agg(F.max("count")).first()[0] or 1
    hashed = sized.withColumn("order", F.xxhash64(F.col(key), F.lit(seed)))
    bins = F.shiftrightunsigned(F.shiftrightunsigned("order", 33) * isqrt(largest), 31)
    hashed = hashed.withColumn("bin", bins)
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda total: F.coalesce(total, F.lit(0))
    in_bin = zero(F.sum("size").over(before("sources", "bin").orderBy("order", key, "size")))
    sums = hashed.groupBy("sources", "bin").agg(F.sum("size").alias("words"))
    sums = sums.select("sources", "bin", zero(F.sum("words").over(before("sources").orderBy("bin"))).alias("base"))
    placed = hashed.withColumn("inside", in_bin).join(sums, ["sources", "bin"])
    return placed.withColumn("start", F.col("base") + F.col("inside")).drop("base", "inside", "bin")


def _cells(plan: Plan) -> list[dict]:
    """Each pattern's stretches of words, in proportion to what each source takes of it."""
    rows = []
    for p, (members, size) in enumerate(plan.patterns):
        flows = [(s, words) for (q, s), words in sorted(plan.flows.items()) if q == p]
        total, taken = sum(words for _, words in flows), 0
        for s, words in flows:
            begins = size * taken // total
            taken += words
            rows.append({"cell": len(rows), "sources": members, "begins": begins, "ends": size * taken // total, "words": words, "source": plan.names[s]})
    return rows


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Rows of a plan as a table whose size Spark knows."""
    kinds = to_arrow_schema(_parse_datatype_string(schema))
    return spark.createDataFrame(pa.Table.from_pylist(rows, kinds), schema)


def mix(sized: DataFrame, key: str, plan: Plan, seed: int = 1, repeats: int = REPEATS) -> DataFrame:
    """How often the mix uses each document: ``sized`` with ``source`` and ``copies``.

    ``sized`` is what ``plan`` was made for. ``source`` is the one that the document's words
    count for, null where ``copies`` is 0 because no source wants its pattern. Documents are
    used whole. They follow a seeded order until the next would exceed what their source is to get,
    and smaller ones fill the gap. Empty documents are never used.
    """
    spark = sized.sparkSession
    cells = _cells(plan)
    schema = "cell int, sources array<string>, begins long, ends long, words long, source string"
    inside = (F.col("start") >= F.col("begins")) & (F.col("start") < F.col("ends"))
    stretches = small_table(spark, cells, schema).withColumnRenamed("sources", "members")
    placed = _in_seeded_order(sized, key, seed)
    placed = placed.join(stretches, (F.col("sources") == F.col("members")) & inside, "left")
    placed = stored(placed.drop("members", "begins", "ends", "words", "order"))

    found = placed.where("cell is not null").groupBy("cell").agg(F.min("start"), F.sum("size")).collect()
    rounds = []
    for cell, first, size in found:
        whole = min(repeats, cells[cell]["words"] // size) if size else 0
        rest = cells[cell]["words"] - whole * size if whole < repeats else 0
        rounds.append({"cell": cell, "whole": whole, "limit": first + rest})
    placed = placed.join(small_table(spark, rounds, "cell int, whole int, limit long"), "cell", "left")
    fits = F.col("start") + F.col("size") <= F.col("limit")

    used = placed.where(fits).groupBy("cell").agg(F.max(F.col("start") + F.col("size"))).collect()
    reached = dict(map(tuple, used))
    first = {cell: start for cell, start, _ in found}
    gaps = {r["cell"]: r["limit"] - reached.get(r["cell"], first[r["cell"]]) for r in rounds}
    waiting = placed.where(~fits & (F.col("size") > 0)).groupBy("cell", F.floor(8 * F.log2("size")))
    extra = []
    for row in sorted(waiting.agg(F.min(F.struct("start", "size")).alias("next")).collect(), key=lambda r: (r["cell"], -r["next"]["size"])):
        if row["next"]["size"] <= gaps[row["cell"]]:
            gaps[row["cell"]] -= row["next"]["size"]
            extra.append({"cell": row["cell"], "start": row["next"]["start"], "more": 1})
    placed = placed.join(small_table(spark, extra, "cell int, start long, more int"), ["cell", "start"], "left")
    count = F.col("whole") + fits.cast("int") + F.coalesce("more", F.lit(0))
    copies = F.when(F.col("size") > 0, F.coalesce(count, F.lit(0))).otherwise(0)
    return placed.withColumn("copies", copies).drop("cell", "start", "whole", "limit", "more")
