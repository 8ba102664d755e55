"""Top-k per window, and the event time stamped on each window's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.config import TOP_K


def top_k_per_window(
    scores: DataFrame,
    id_col: str,
    score_col: str,
    k: int = TOP_K,
    first_col: str = "first_ts",
    keys: tuple[str, ...] = ("window_start",),
) -> DataFrame:
    """Rank ids within each window and keep k rows.

    `scores` has one row per (window_start, id) with a score and the id's
    first event time. Ranking is by score descending, ties broken by the id
    compared as a decimal string ('10' before '9'); the cut is at k rows even
    inside a tie. first_ts is the minimum over all ids of the window, taken
    before the cut.

    The filter on row_number lets Spark trim each partition to k rows per
    window before the shuffle (WindowGroupLimit), so a window with millions of
    ids never gathers them in one task. first_ts is a separate small
    per-window aggregate joined after the cut, which keeps that trim.

    Both branches read every column of `scores` (the per-window minimum also
    looks at the score, which is always positive), so they stay the same plan
    after column pruning and Spark computes `scores` once and reuses its
    shuffle for the second branch instead of scanning the input again.

    `keys` identify a window (add "window_size" to rank several sizes at once).
    """
    order = Window.partitionBy(*keys).orderBy(
        F.col(score_col).desc(), F.col(id_col).cast("string")
    )
    base = scores.select(*keys, id_col, score_col, first_col)
    ranked = base.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    firsts = base.groupBy(*keys).agg(
        F.min(F.when(F.col(score_col) > 0, F.col(first_col))).alias("window_first_ts")
    )
    return ranked.join(firsts, list(keys)).select(
        *keys,
        F.least("window_first_ts", F.col(first_col)).alias("first_ts"),
        "rank",
        id_col,
        score_col,
    )


def ranking_entries(ranking: DataFrame, id_col: str, score_col: str) -> Column:
    """Ranked rows of one window, in rank order, as an array of structs."""
    return F.array_sort(F.collect_list(F.struct("rank", F.col(id_col).alias("id"),
                                                F.col(score_col).alias("n"))))
