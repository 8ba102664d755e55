"""Measure each post's whole discussion, replies at any depth included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.operators.threads import thread_roots


def post_authors(posts: DataFrame) -> DataFrame:
    """(post_id, author_id, posted_at) from each post's first delivery."""
    return posts.groupBy("post_id").agg(
        F.min_by("user_id", "seq").alias("author_id"), F.min_by("ts", "seq").alias("posted_at"))


def post_discussions(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments, people and latest activity per post that was delivered or discussed.

    Each comment counts once, as first delivered. People are counted in two steps,
    per (post, user) and then per post, so a hot post is never gathered in one task.
    """
    first = comments.groupBy("comment_id").agg(
        F.min_by("user_id", "seq").alias("user_id"), F.min_by("ts", "seq").alias("ts"))
    rooted = thread_roots(comments).where(F.col("root_post").isNotNull()).join(first, "comment_id")
    people = rooted.groupBy(F.col("root_post").alias("post_id"), "user_id").agg(
        F.count_if(F.col("depth") == 0).alias("direct"),
        F.count_if(F.col("depth") > 0).alias("replies"),
        F.max("ts").alias("last"),
    )
    discussed = people.groupBy("post_id").agg(
        F.sum("direct").alias("direct"),
        F.sum("replies").alias("replies"),
        F.count(F.lit(1)).alias("participants"),
        F.max("last").alias("last_comment_ts"),
    )
    none = F.lit(0).cast("long")
    return post_authors(posts).join(discussed, "post_id", "full_outer").select(
        "post_id",
        "author_id",
        "posted_at",
        F.coalesce("direct", none).alias("direct_comments"),
        F.coalesce("replies", none).alias("replies"),
        F.coalesce("participants", none).alias("participants"),
        "last_comment_ts",
    )
