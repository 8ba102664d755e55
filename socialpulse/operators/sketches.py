"""Approximate top posts per window with a guaranteed error bound and small state.

Misra-Gries frequent-items summaries are mergeable: each task keeps at most
`capacity` counters per window while it reads its rows (whole Arrow batches
are counted with pandas, then the summary is cut back to `capacity` counters
by subtracting the (capacity+1)-th largest count). Every cut of d removes at
least (capacity+1)*d from the total, so the summed cuts D of all tasks are at
most N/(capacity+1) for a window with N rows, and each counter undercounts
its item by at most D. The task summaries are merged with an ordinary
aggregate; estimate = merged counter + D, so c <= estimate <= c + N/(capacity+1).
Ranking by the estimate then returns every item whose true count exceeds the
10th largest by more than the bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.config import TOP_K, WEEK
from socialpulse.functions.columns import window_start
from socialpulse.operators.posts import direct_comments

SUMMARY_SCHEMA = "window_us long, item long, count long, cut long"


def _cut(counts: pd.Series, capacity: int) -> tuple[pd.Series, int]:
    if len(counts) <= capacity:
        return counts, 0
    d = int(counts.nlargest(capacity + 1).iloc[-1])
    kept = counts - d
    return kept[kept > 0], d


def summarize_partition(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary per window of one task's rows (window_us, item)."""
    counters: dict[int, pd.Series] = {}
    cuts: dict[int, int] = {}
    for pdf in batches:
        if pdf.empty:
            continue
        for window_us, group in pdf.groupby("window_us"):
            batch_counts = group["item"].value_counts()
            current = counters.get(window_us)
            merged = batch_counts if current is None else current.add(batch_counts, fill_value=0)
            merged, d = _cut(merged.astype("int64"), capacity)
            counters[window_us] = merged
            cuts[window_us] = cuts.get(window_us, 0) + d
    for window_us, counts in counters.items():
        out = pd.DataFrame({"window_us": window_us, "item": counts.index.astype("int64"),
                            "count": counts.values.astype("int64"), "cut": 0})
        # One extra row per window carries the task's total cut.
        out = pd.concat([out, pd.DataFrame({"window_us": [window_us], "item": [None],
                                            "count": [0], "cut": [cuts[window_us]]})])
        yield out.astype({"window_us": "int64", "count": "int64", "cut": "int64"})


def approx_top_posts(comments: DataFrame, size: str = WEEK, k: int = TOP_K,
                     epsilon: float = 0.001) -> DataFrame:
    """(window_start, post_id, comments_estimate): at most k posts per window.

    Estimates e satisfy c <= e <= c + epsilon * N for a window with N direct
    comments.
    """
    capacity = int(1 / epsilon)
    rows = direct_comments(comments).select(
        F.unix_micros(window_start("ts", size)).alias("window_us"),
        F.col("post_commented").alias("item"),
    )
    summaries = rows.mapInPandas(
        lambda it: summarize_partition(it, capacity), SUMMARY_SCHEMA
    )
    # One aggregate serves both the counters and the per-window cut totals
    # (the item-null rows). The branches split on an aggregate output, which
    # cannot be pushed below the aggregate, and each also tests the other
    # branch's column (never negative); so both read the same aggregate and
    # Spark runs the Python summaries once and reuses their shuffle.
    merged = summaries.groupBy("window_us", "item").agg(
        F.sum("count").alias("count"),
        F.sum("cut").alias("cut"),
        F.max(F.col("item").isNull()).alias("cut_row"),
    )
    total_cut = merged.where(F.col("cut_row") & (F.col("count") >= 0)).select(
        "window_us", F.col("cut").alias("total_cut"))
    counters = merged.where(~F.col("cut_row") & (F.col("cut") >= 0))
    order = Window.partitionBy("window_us").orderBy(F.col("count").desc(), F.col("item").cast("string"))
    top = counters.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k)
    return top.join(total_cut, "window_us").select(
        F.timestamp_micros("window_us").alias("window_start"),
        F.col("item").alias("post_id"),
        (F.col("count") + F.col("total_cut")).alias("comments_estimate"),
    )
