"""Resolve every comment to the post at the root of its reply thread.

A comment with post_commented set is a root (depth 0), even when it also
names a parent comment. Otherwise it follows comment_replied: its root and
depth are those of the parent, plus one. Chains that reach a missing comment,
a comment without a root, or a loop resolve to null.

Plan: pointer jumping. Each pending reply holds a pointer and the number of
hops it covers; every round joins pending replies with the comments they point
at and either resolves them or doubles the jump, so a chain of length L needs
about log2(L) rounds of one shuffle join each. Only comments that some reply
names can be pointed at, so only those are carried from round to round. A round
that resolves nothing leaves only loops (or chains into loops), which resolve to
null. Each round's output is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROOTED, PENDING, DEAD = 0, 1, 2


def comment_nodes(comments: DataFrame) -> DataFrame:
    """One row per distinct comment_id, from its row with the smallest seq."""
    return comments.groupBy("comment_id").agg(
        F.min_by("post_commented", "seq").alias("post_commented"),
        F.min_by("comment_replied", "seq").alias("comment_replied"),
    )


def thread_roots(comments: DataFrame) -> DataFrame:
    """(comment_id, root_post, depth) for every distinct comment."""
    is_root = F.col("post_commented").isNotNull()
    start = comment_nodes(comments).select(
        "comment_id",
        F.when(is_root, ROOTED).when(F.col("comment_replied").isNull(), DEAD).otherwise(PENDING).alias("status"),
        F.col("post_commented").alias("root_post"),
        F.when(is_root, 0).otherwise(1).alias("hops"),
        F.when(~is_root, F.col("comment_replied")).alias("ptr"),
    ).checkpoint()
    settled = start.where(F.col("status") != PENDING)
    pending = start.where(F.col("status") == PENDING)
    named = pending.select(F.col("ptr").alias("comment_id")).distinct().withColumn("named", F.lit(True))
    pending = pending.join(named, "comment_id", "left").checkpoint()
    done = [settled]
    targets = [settled.join(named, "comment_id").checkpoint()]
    remaining = pending.count()
    while remaining:
        pointed_at = pending.where("named")
        for part in targets:
            pointed_at = pointed_at.unionByName(part)
        target = pointed_at.select(*[F.col(c).alias(f"t_{c}") for c in start.columns])
        advanced = pending.join(target, F.col("ptr") == F.col("t_comment_id"), "left").select(
            "comment_id",
            F.coalesce("t_status", F.lit(DEAD)).alias("status"),
            F.when(F.col("t_status") == ROOTED, F.col("t_root_post")).alias("root_post"),
            (F.col("hops") + F.coalesce("t_hops", F.lit(0))).alias("hops"),
            F.when(F.col("t_status") == PENDING, F.col("t_ptr")).alias("ptr"),
            "named",
        ).checkpoint()
        resolved = advanced.where(F.col("status") != PENDING)
        done.append(resolved.drop("named"))
        targets.append(resolved.where("named"))
        pending = advanced.where(F.col("status") == PENDING)
        still = pending.count()
        if still == remaining:
            break
        remaining = still
    result = pending.drop("named")
    for part in done:
        result = result.unionByName(part)
    return result.select(
        "comment_id",
        F.when(F.col("status") == ROOTED, F.col("root_post")).alias("root_post"),
        F.when(F.col("status") == ROOTED, F.col("hops")).cast("int").alias("depth"),
    )
