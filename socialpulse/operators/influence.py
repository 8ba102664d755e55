"""Influence scores over the follow network.

A user's influence is a small equal share for everybody plus most of the influence
of each follower, divided by how many users that follower follows. Users who follow
nobody spread theirs over all users.

The spread of users who follow nobody only scales all scores alike, so it is left out
while solving and the result is divided by its sum. What remains is a sum of terms,
one per round: round k's term is what reaches a user over k follows. Terms are never
negative, and a round turns larger terms into larger ones. So once a block of rounds
gives no user more than q times what the block before gave (q < 1), all later rounds
together give at most q / (1 - q) times the last block, to every single user. Where
influence goes round in circles q may stay large; then the sum of all terms, which
shrinks by the damping in every round, bounds what is left for anybody. Rounds stop
when either bound is small enough.

Each round is one join of the scores with the follows, kept partitioned by follower,
and one aggregate. A very popular user costs a partial row per task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
#: Largest relative error of any score.
TOLERANCE = 0.0005
#: Rounds in a block; its end also cuts the lineage.
ROUNDS = 6


def follow_shares(friendships: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(source, target, share): what a follower hands on to each user they follow.

    Every user also has a row to themselves with a null share, which carries their
    score from round to round.
    """
    follows = friendships.select(F.col("following_user").alias("source"), F.col("followed_user").alias("target"))
    distinct = follows.where("source <> target").distinct()
    followed = distinct.groupBy("source").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    users = follows.select("source").union(follows.select("target")).distinct()
    own = users.select("source", F.col("source").alias("target"), F.lit(None).cast("double").alias("share"))
    return distinct.join(followed, "source").select("source", "target", "share").unionByName(own)


def user_influence(friendships: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(user_id, influence) for every user on either side of a follow; values sum to 1.

    Repeated follows count once, self-loops only name a user.
    """
    shares = follow_shares(friendships, damping).checkpoint()
    shares = shares.repartition("source").persist(StorageLevel.MEMORY_AND_DISK)
    own = F.col("share").isNull()
    one = F.lit(1.0)
    one, none = F.lit(1.0), F.lit(0.0)
    state = shares.where(own).select("source", one.alias("total"), one.alias("term"), none.alias("block"))
    before = F.lit(None).cast("double")
    try:
        while True:
            state = state.select("source", "total", "term", none.alias("block"), before.alias("before"))
            for _ in range(ROUNDS):
                term = F.coalesce(F.sum(F.col("share") * F.col("term")), none)
                kept = {c: F.sum(F.when(own, F.col(c))) for c in ("total", "block", "before")}
                state = state.join(shares, "source").groupBy(F.col("target").alias("source")).agg(
                    (kept["total"] + term).alias("total"),
                    term.alias("term"),
                    (kept["block"] + term).alias("block"),
                    kept["before"].alias("before"),
                )
            state = state.checkpoint()
            before = F.col("block")
            found = state.agg(
                F.max(F.when(F.col("block") > 0, F.col("block") / F.col("before"))).alias("q"),
                F.max(F.col("block") / F.col("total")).alias("last"),
                F.sum("term").alias("left"),
            ).first()
            q, last, left = found["q"], found["last"] or 0.0, found["left"] or 0.0
            # Everybody's total is at least 1. Dividing by the sum, which lacks as much
            # as its parts, does not enlarge the error.
            if left * damping / (1 - damping) <= tolerance or (q and q < 1 and last * q / (1 - q) <= tolerance):
                break
        whole = state.agg(F.sum("total").alias("whole"))
        return state.join(F.broadcast(whole)).select(
            F.col("source").alias("user_id"), (F.col("total") / F.col("whole")).alias("influence"))
    finally:
        shares.unpersist()
