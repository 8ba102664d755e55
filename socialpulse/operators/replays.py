"""Replayed deliveries: an id delivered again later with a new seq.

Rows with equal seq are copies of one delivery, not replays. A later delivery
of an id is an exact replay when its content (author, text, display name)
equals the id's first delivery, and a changed replay otherwise.

Plan: one aggregate per id keeps the first delivery's seq and two independent
64-bit hashes of its content (fixed-width values, so Spark keeps a hash
aggregate with map-side partial aggregation), then the rows join back on the
id and a per-day aggregate counts them. Content is compared through the
128 bits of hash, so a changed replay is miscounted only on a double
collision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.config import DAY
from socialpulse.functions.columns import window_start


def _hashes(content: list[str]) -> tuple[Column, Column]:
    # Spark's hashes skip null inputs, so each column also contributes a null
    # flag; otherwise (x, null) and (null, x) would hash alike.
    cols = [F.col(c) for c in content] + [F.col(c).isNull() for c in content]
    return F.xxhash64(*cols), F.xxhash64(F.lit("replay"), *cols)


def replay_counts(rows: DataFrame, id_col: str, content: list[str], size: str = DAY) -> DataFrame:
    """(window_start, replays_exact, replays_changed) per window of the replay's ts."""
    h1, h2 = _hashes(content)
    tagged = rows.select(id_col, "seq", "ts", h1.alias("h1"), h2.alias("h2"))
    firsts = tagged.groupBy(id_col).agg(
        F.min("seq").alias("first_seq"),
        F.min_by("h1", "seq").alias("first_h1"),
        F.min_by("h2", "seq").alias("first_h2"),
    )
    later = tagged.join(firsts, id_col).where(F.col("seq") != F.col("first_seq"))
    same = (F.col("h1") == F.col("first_h1")) & (F.col("h2") == F.col("first_h2"))
    return later.groupBy(window_start("ts", size).alias("window_start")).agg(
        F.count_if(same).alias("replays_exact"),
        F.count_if(~same).alias("replays_changed"),
    )


def replay_audit(posts: DataFrame, comments: DataFrame, size: str = DAY) -> DataFrame:
    """Replays of posts and comments per window: source, exact and changed counts."""
    post_part = replay_counts(posts, "post_id", ["user_id", "post", "user_name"], size)
    comment_part = replay_counts(
        comments, "comment_id",
        ["user_id", "comment", "user_name", "comment_replied", "post_commented"], size)
    return post_part.withColumn("source", F.lit("posts")).unionByName(
        comment_part.withColumn("source", F.lit("comments"))
    ).select("window_start", "source", "replays_exact", "replays_changed")
