"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are inner products of every anchor with all rows. Anchors are joined by a spanning tree of
short edges. A row's score at an anchor differs from that at the anchor's parent by at most the
length of the edge times the row's norm. So the scores at the parent bound those at the
anchor, and only rows whose bounds reach the wanted window are scored again.

Rows and anchors are dealt into blocks of bounded size, and every pair of blocks is one group. There,
the best rows found so far narrow the windows for those that follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows, and anchors, in a full block.
BLOCK = 1 << 18
#: Rows scored at once. A block with fewer isn't worth its start.
PART = 1 << 13
#: Anchors that share a tree.
TREE = 1024
#: Embeddings are compared in whole steps of one over this.
STEPS = 256


def vectors(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Embeddings in whole steps as a matrix; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    result = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    result[row, place] = np.floor(STEPS * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return result


class Tree(NamedTuple):
    """A least spanning tree of points. The first point is the root and its own parent."""

    points: np.ndarray
    order: list[int]  # parents come before their children
    parent: np.ndarray
    length: np.ndarray


def spanning_tree(points: np.ndarray) -> Tree:
    squares = (points**2).sum(axis=1)
    away = np.maximum(squares[:, None] + squares - 2 * points @ points.T, 0)
    near, parent, order = away[0].copy(), np.zeros(len(points), np.int64), [0]
    near[0] = np.inf
    for _ in range(len(points) - 1):
        at = int(np.argmin(near))
        order.append(at)
        near[at] = np.inf
        closer = (away[at] < near) & (near < np.inf)
        near[closer], parent[closer] = away[at][closer], at
    return Tree(points, order, parent, np.sqrt(((points - points[parent]) ** 2).sum(axis=1)))


def in_window(rows: np.ndarray, tree: Tree, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each point, the rows that score from ``low`` to ``high`` there, and their scores."""
    norms = np.sqrt((rows**2).sum(axis=1)) * (1 + 1e-9)
    waiting = np.bincount(tree.parent[tree.order[1:]], minlength=len(tree.points))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i in tree.order:
        if i == tree.order[0]:
            close = np.arange(len(rows))
        else:
            p = int(tree.parent[i])
            reach = tree.length[i] * norms + 1  # scores are whole, so 1 outweighs all rounding
            least, most = bounds[p][0] - reach, bounds[p][1] + reach
            waiting[p] -= 1
            if not waiting[p]:
                del bounds[p]
            close = np.flatnonzero((most >= low[i]) & (least <= high[i]))
        if 2 * len(close) >= len(rows):  # scoring all rows is faster than picking most of them
            least = most = rows @ tree.points[i]
            scores = least[close]
        else:
            scores = rows[close] @ tree.points[i]
            least[close] = most[close] = scores
        if waiting[i]:
            bounds[i] = least, most
        inside = (scores >= low[i]) & (scores <= high[i])
        yield i, close[inside], scores[inside]


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores in order, with their ids. Of equal scores, lower ids come first."""
    if len(scores) > count:
        enough = scores >= np.partition(scores, -count)[-count]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def _compare(rows: pa.Table, anchors: pa.Table, same: bool, count: int) -> pa.Table:
    """The ``count`` best rows of a block for each window of each anchor of another block."""
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    found: list[list] = [[] for _ in names]
    widths = [pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (rows, anchors)]
    points = vectors(anchors["vector"], max(widths))
    kinds = np.unique(np.concatenate([rows["label"].to_numpy(), anchors["label"].to_numpy()]), return_inverse=True)[1]
    ids, own, windows = rows["id"].to_numpy(), anchors["id"].to_numpy(), anchors["windows"].to_pylist()
    near = np.lexsort((points[:, :16] > 0).T) if len(points) and max(widths) else np.arange(len(points))
    for start in range(0, len(near) if len(rows) else 0, TREE):
        group = near[start : start + TREE]
        tree, wanted = spanning_tree(points[group]), [windows[g] for g in group]
        lists = [[(np.zeros(0), np.zeros(0, np.int64))] * len(w) for w in wanted]
        high = np.array([max((x["high"] for x in w), default=-np.inf) for w in wanted])
        for begin in range(0, len(rows), PART):
            part = rows.slice(begin, PART)
            low = np.array([min((x["low"] for x in w), default=np.inf) for w in wanted])
            for i, close, scores in in_window(vectors(part["vector"], max(widths)), tree, low, high):
                fit = ((kinds[close + begin] == kinds[len(rows) + group[i]]) == same) & (ids[close + begin] != own[group[i]])
                names_, scores = ids[close[fit] + begin], scores[fit]
                for k, x in enumerate(wanted[i]):
                    inside = (scores >= x["low"]) & (scores <= x["high"])
                    if inside.any():
                        old = lists[i][k]
                        lists[i][k] = best(np.append(old[0], scores[inside]), np.append(old[1], names_[inside]), count)
                        if len(lists[i][k][0]) == count:
                            x["low"] = lists[i][k][0][-1]
        for g, w, mine in zip(group, wanted, lists, strict=True):
            for x, (scores, names_) in zip(w, mine, strict=True):
                for column, value in zip(found, (own[g], x["id"], x["score"]), strict=False):
                    column += [value] * len(scores)
                found[3] += names_.tolist()
                found[4] += scores.tolist()
    types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
    return pa.table([pa.array(c, t) for c, t in zip(found, types, strict=True)], names=names)


def _search(rows: DataFrame, size: int, anchors: DataFrame, same: bool, count: int) -> DataFrame:
    """The ``count`` best rows for each of the ``windows`` of each anchor, with their ``rank``.

    Only rows of the anchor's label are searched if ``same``, else only rows of others. ``size`` is about
    the number of rows. There are many small blocks at first, which keeps all cores busy.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(1, min(size // PART, 2 * cores), -(-size // BLOCK))
    anchor_blocks = max(1, -(-anchors.count() // BLOCK))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def one_of(count: int) -> Column:
        return F.floor(F.rand(0) * count).cast("int")

    left = rows.withColumn("rows_in", one_of(row_blocks)).withColumn("anchors_in", every(anchor_blocks))
    right = anchors.withColumn("anchors_in", one_of(anchor_blocks)).withColumn("rows_in", every(row_blocks))
    pairs = left.groupBy("rows_in", "anchors_in").cogroup(right.groupBy("rows_in", "anchors_in"))
    schema = "anchor_id long, positive_id long, positive_score double, id long, score double"
    found = pairs.applyInArrow(partial(_compare, same=same, count=count), schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, key: str, vector: str, label: str, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score a bit less.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores. A
    negative scores ``low`` to ``high`` per cent of the positive's score; the ``negatives`` highest such
    rows are returned with their ``rank``. Of equal scores, lower keys come first. Keys are whole numbers.

    Rows with a null key or label, a null embedding or one with a null or non-finite component take no part.
    A repeated row counts as often as it occurs, but an anchor only once.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    columns = [F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")]
    size, known = rows.count(), usable.select(*columns)
    anchors = usable.where(is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one")).select("id", "one.*")
    whole = F.struct(F.lit(None).cast("long").alias("id"), F.lit(None).cast("double").alias("score"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    near = _search(known, size, anchors.withColumn("windows", F.array(whole)), True, positives)
    window = F.struct("id", "score", F.ceil(F.col("score") * low / 100).cast("double").alias("low"), F.floor(F.col("score") * high / 100).cast("double").alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    found = _search(known, size, anchors.join(windows, "id"), False, negatives)
    scores = [F.col(c).cast("long").alias(n) for c, n in (("positive_score", "positive_score"), ("score", "negative_score"))]
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), *scores)
