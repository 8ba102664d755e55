"""Direct comments per post, and the most commented posts per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.config import TOP_K
from socialpulse.functions.columns import window_start
from socialpulse.operators.ranking import top_k_per_window

POSTRANK_COLUMNS = ["window_start", "first_ts", "rank", "post_id", "comments"]


def direct_comments(comments: DataFrame) -> DataFrame:
    """Comments made directly on a post (post_commented set), rows unchanged.

    Replies set only comment_replied; a row with both set counts as direct.
    The post need not exist.
    """
    return comments.where(F.col("post_commented").isNotNull())


def post_counts(comments: DataFrame, size: str) -> DataFrame:
    """(window_start, post_id, comments, first_ts) per window and post.

    A hash aggregate with map-side partial aggregation: a hot post costs one
    partial row per map task, not one task holding all its comments.
    """
    return direct_comments(comments).groupBy(
        window_start("ts", size).alias("window_start"),
        F.col("post_commented").alias("post_id"),
    ).agg(
        F.count(F.lit(1)).alias("comments"),
        F.min("ts").alias("first_ts"),
    )


def rollup_post_counts(counts: DataFrame, size: str) -> DataFrame:
    """Merge per-window post counts into larger windows of `size`."""
    return counts.groupBy(
        window_start("window_start", size).alias("window_start"), "post_id"
    ).agg(
        F.sum("comments").alias("comments"),
        F.min("first_ts").alias("first_ts"),
    )


def postrank_from_counts(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k_per_window(counts, "post_id", "comments", k).select(
        "window_start", "first_ts", "rank", "post_id", F.col("comments").cast("long")
    )


def postrank(comments: DataFrame, size: str, k: int = TOP_K) -> DataFrame:
    """Top k most directly commented posts per tumbling window of `size`."""
    return postrank_from_counts(post_counts(comments, size), k)
