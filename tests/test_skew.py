"""A feed where one incident id holds a third of all lines: results stay exact and the
hot id is reduced map-side before any shuffle."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from roadwise.operators import cleaning as C
from roadwise.sources.tables import accident_feed


def _skewed_feed(spark, data_root):
    """The sf0.01 feed plus repeats of its first line, renumbered after the feed's end,
    so that one id holds a third of all lines."""
    feed = accident_feed(spark, os.path.join(data_root, "sf0.01"))
    n = feed.count()
    first, top = feed.agg(F.min("line_no"), F.max("line_no")).first()
    extra = n // 2
    copies = (
        feed.where(F.col("line_no") == first)
        .select(F.explode(F.sequence(F.lit(1), F.lit(extra))).alias("_k"), *feed.columns)
        .withColumn("line_no", F.col("_k") + F.lit(top))
        .select(*feed.columns)
    )
    return feed, feed.unionByName(copies), extra


def test_hot_id_keeps_results_exact(spark, data_root):
    feed, skewed, extra = _skewed_feed(spark, data_root)
    assert C.clean(skewed).exceptAll(C.clean(feed)).count() == 0
    assert C.clean(feed).exceptAll(C.clean(skewed)).count() == 0
    rejects = C.rejected_lines(C.classify_feed(skewed))
    assert rejects.count() == C.rejected_lines(C.classify_feed(feed)).count() + extra
    hot = C.duplicate_id_report(skewed).orderBy(F.col("copies").desc()).first()
    assert hot.copies >= extra


def test_first_line_step_aggregates_before_the_shuffle(spark, data_root, monkeypatch):
    _, skewed, _ = _skewed_feed(spark, data_root)
    plans, written = [], C.written

    def plan_of(df):
        return df._jdf.queryExecution().executedPlan().toString()

    def seen(df, purpose):
        plans.append(plan_of(df))
        return written(df, purpose)

    monkeypatch.setattr(C, "written", seen)
    result = plan_of(C.classify_feed(skewed))
    assert len(plans) == 1 and "partial_min(line_no" in plans[0]
    assert "Window" not in plans[0] + result
