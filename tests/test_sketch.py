"""Approximate top posts: the error bound and the recall guarantee."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from socialpulse.config import WEEK
from socialpulse.operators import posts as po
from socialpulse.operators import sketches
from socialpulse.sources import tables


def _check(approx, exact_counts, eps):
    exact = {}
    totals = {}
    for r in exact_counts.collect():
        exact.setdefault(r["window_start"], {})[r["post_id"]] = r["comments"]
    for w, counts in exact.items():
        totals[w] = sum(counts.values())
    got = {}
    for r in approx.collect():
        got.setdefault(r["window_start"], {})[r["post_id"]] = r["comments_estimate"]
    assert set(got) <= set(exact)
    for w, counts in exact.items():
        est = got.get(w, {})
        assert len(est) <= 10
        bound = eps * totals[w]
        for p, e in est.items():
            assert counts.get(p, 0) <= e <= counts.get(p, 0) + bound
        c10 = sorted(counts.values(), reverse=True)[9] if len(counts) >= 10 else 0
        for p, c in counts.items():
            if c > c10 + bound:
                assert p in est


def test_bound_on_tables(spark, data_dir):
    comments = tables.comments(spark, os.path.join(data_dir, "sf0.01"))
    _check(sketches.approx_top_posts(comments, WEEK), po.post_counts(comments, WEEK), 0.001)


def test_bound_with_tiny_summaries(spark):
    """Few counters and many distinct posts force cuts in every task."""
    base = datetime.datetime(2010, 2, 4, 1, 0)
    rows = []
    for i in range(4000):
        post = i % 7 if i % 3 else 1000 + i  # a few heavy posts, many singletons
        rows.append((i, base + datetime.timedelta(minutes=i % 5000), post))
    comments = spark.createDataFrame(rows, "seq long, ts timestamp, post_commented long").repartition(6)
    eps = 0.01
    approx = sketches.approx_top_posts(comments, WEEK, epsilon=eps)
    _check(approx, po.post_counts(comments, WEEK), eps)
    assert approx.where(F.col("post_id") < 7).count() >= 6
