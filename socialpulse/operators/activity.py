"""User activity scores: friendships started + posts + comments.

The hourly score of user u in hour H counts u's kept friendships as the
following user, u's posts and u's comments (replies included) with ts in H;
every row counts. first_ts is the earlier of the ts of u's first-arriving
kept friendship in H (smallest seq) and the minimum ts of u's posts and
comments in H.

Both co-groups of the original design (friendships with content, then the
total) are a single union followed by one aggregate per (hour, user), with
map-side partial aggregation, so a very active user is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.config import AS_CODED, HOUR, SUM, TOP_K, WEEK
from socialpulse.functions.columns import size_micros, window_start
from socialpulse.operators.ranking import top_k_per_window

SCORE_COLUMNS = ["window_start", "user_id", "score", "first_ts"]
USERRANK_COLUMNS = ["window_start", "first_ts", "rank", "user_id", "score"]

_FRIENDSHIP, _POST, _COMMENT = 0, 1, 2


def activity_events(kept: DataFrame | None, posts: DataFrame | None,
                    comments: DataFrame | None) -> DataFrame:
    """One narrow row per activity: (user_id, ts, friendship_seq, kind)."""
    parts = []
    if kept is not None:
        parts.append(kept.select(
            F.col("following_user").alias("user_id"), "ts",
            F.col("seq").alias("friendship_seq"), F.lit(_FRIENDSHIP).alias("kind")))
    for table, kind in ((posts, _POST), (comments, _COMMENT)):
        if table is not None:
            parts.append(table.select(
                "user_id", "ts", F.lit(None).cast("long").alias("friendship_seq"),
                F.lit(kind).alias("kind")))
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    return events


def hourly_facts(kept: DataFrame | None, posts: DataFrame | None,
                 comments: DataFrame | None, size: str = HOUR) -> DataFrame:
    """Per (window, user): the three activity counts and their first times.

    Columns: window_start, user_id, friendships, posts, comments,
    friendship_first_seq, friendship_first_ts, content_first_ts. These are
    mergeable, so they also serve incremental and roll-up jobs.
    """
    is_f = F.col("kind") == _FRIENDSHIP
    return activity_events(kept, posts, comments).groupBy(
        window_start("ts", size).alias("window_start"), "user_id"
    ).agg(
        F.count_if(is_f).alias("friendships"),
        F.count_if(F.col("kind") == _POST).alias("posts"),
        F.count_if(F.col("kind") == _COMMENT).alias("comments"),
        F.min("friendship_seq").alias("friendship_first_seq"),
        F.min_by("ts", "friendship_seq").alias("friendship_first_ts"),
        F.min(F.when(~is_f, F.col("ts"))).alias("content_first_ts"),
    )


def scores_from_facts(facts: DataFrame) -> DataFrame:
    return facts.select(
        "window_start",
        "user_id",
        (F.col("friendships") + F.col("posts") + F.col("comments")).alias("score"),
        F.least("friendship_first_ts", "content_first_ts").alias("first_ts"),
    )


def hourly_scores(kept: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """(window_start, user_id, score, first_ts) per hour and active user."""
    return scores_from_facts(hourly_facts(kept, posts, comments))


def content_counts(posts: DataFrame, comments: DataFrame, size: str = HOUR) -> DataFrame:
    """Posts plus comments per (window, user), with their minimum ts."""
    return activity_events(None, posts, comments).groupBy(
        window_start("ts", size).alias("window_start"), "user_id"
    ).agg(F.count(F.lit(1)).alias("content"), F.min("ts").alias("first_ts"))


def breakdown_from_facts(facts: DataFrame) -> DataFrame:
    return facts.select("window_start", "user_id", "friendships", "posts", "comments")


def rollup_scores(hourly: DataFrame, size: str, mode: str = SUM) -> DataFrame:
    """Daily or weekly scores from all hourly scores (not hourly top lists).

    mode "sum": the sum of the hourly scores. mode "as_coded": the published
    numbers, where the earliest active hour counts in full and each later
    active hour adds 1 (hourly 4 then 3 give 5). first_ts is the minimum of
    the hourly first_ts.
    """
    if mode == SUM:
        value = F.sum("score")
    elif mode == AS_CODED:
        value = F.min_by("score", "hour_start") + F.count(F.lit(1)) - 1
    else:
        raise ValueError(f"unknown roll-up mode {mode!r}")
    return hourly.withColumnRenamed("window_start", "hour_start").groupBy(
        window_start("hour_start", size).alias("window_start"), "user_id"
    ).agg(value.cast("long").alias("score"), F.min("first_ts").alias("first_ts"))


def userrank(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k_per_window(scores, "user_id", "score", k).select(*USERRANK_COLUMNS)


def daily_summary(kept: DataFrame, posts: DataFrame, comments: DataFrame,
                  size: str = "1 day") -> DataFrame:
    """Per window: kept friendships, posts, comments, direct comments, active users.

    Two aggregates: per (window, user) first, so distinct users are counted
    without gathering a window's users in one place, then per window.
    """
    events = activity_events(kept, posts, None).select(
        "user_id", "ts", "kind", F.lit(False).alias("direct"))
    events = events.unionByName(comments.select(
        "user_id", "ts", F.lit(_COMMENT).alias("kind"),
        F.col("post_commented").isNotNull().alias("direct")))
    per_user = events.groupBy(window_start("ts", size).alias("window_start"), "user_id").agg(
        F.count_if(F.col("kind") == _FRIENDSHIP).alias("f"),
        F.count_if(F.col("kind") == _POST).alias("p"),
        F.count_if(F.col("kind") == _COMMENT).alias("c"),
        F.count_if(F.col("direct")).alias("d"),
    )
    return per_user.groupBy("window_start").agg(
        F.sum("f").alias("kept_friendships"),
        F.sum("p").alias("posts"),
        F.sum("c").alias("comments"),
        F.sum("d").alias("direct_comments"),
        F.count(F.lit(1)).alias("active_users"),
    )


def retention(kept: DataFrame, posts: DataFrame, comments: DataFrame, size: str = WEEK) -> DataFrame:
    """Per cohort (users by their first active window) and later window: users active again.

    Columns: cohort_week, weeks_since, cohort_users, active_users. Only windows in
    which some user of the cohort is active have a row.
    """
    active = activity_events(kept, posts, comments).select(
        "user_id", window_start("ts", size).alias("week")).distinct()
    # A user has at most one row for each window of the time span.
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    counts = active.select("week", cohort.alias("cohort_week")).groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("active_users"))
    since = (F.unix_micros("week") - F.unix_micros("cohort_week")) / size_micros(size)
    first = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users")))
    return counts.select(
        "cohort_week",
        since.cast("int").alias("weeks_since"),
        first.over(Window.partitionBy("cohort_week")).alias("cohort_users"),
        "active_users",
    )
