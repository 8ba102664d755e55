"""Ready-to-run jobs: each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` holds the input tables as `<name>.parquet` (friendships, posts,
comments, friendship_lines, post_lines, comment_lines, topic_messages).
Jobs that publish or keep state write under the session's shared folder
(see socialpulse.config.job_dir) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.config import AS_CODED, DAY, HOUR, SUM, WEEK, job_dir, shared_dir
from socialpulse.functions.columns import window_start
from socialpulse.operators import activity, dedup, discussions, influence, lateness, names, selection, sketches, threads
from socialpulse.operators import friendships as fr
from socialpulse.operators import posts as po
from socialpulse.plans import incremental, publish
from socialpulse.sources import logs, tables, topics


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_reciprocal(tables.friendships(spark, tables_dir))


# --- reciprocal filter ----------------------------------------------------


def dedup_reciprocal_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friendship rows kept by the reciprocal-edge filter."""
    return _kept(spark, tables_dir)


def dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every friendship row, whether the filter keeps it, and why."""
    return dedup.dedup_audit(tables.friendships(spark, tables_dir)).select(
        "seq", "following_user", "followed_user", "kept", "reason"
    )


def reciprocity_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: rows in, rows kept, reverse and self-loop rows dropped."""
    audit = dedup.dedup_audit(tables.friendships(spark, tables_dir))
    return audit.groupBy(window_start("ts", DAY).alias("window_start")).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if("kept").alias("kept_rows"),
        F.count_if(F.col("reason") == "reverse").alias("reverse_dropped"),
        F.count_if(F.col("reason") == "self_loop_repeat").alias("self_loop_dropped"),
    )


# --- friendship histograms ------------------------------------------------


def friendships_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day histogram of kept friendships per 60-minute window."""
    return fr.histogram(_kept(spark, tables_dir), "60 minutes")


def friendships_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day histogram of kept friendships per day."""
    return fr.histogram(_kept(spark, tables_dir), DAY)


def friendships_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly hour-of-day histogram, the sum of the daily histograms."""
    return fr.weekly_histogram(_kept(spark, tables_dir), SUM)


def friendships_week_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly histogram with the published roll-up (earliest day adds 1)."""
    return fr.weekly_histogram(_kept(spark, tables_dir), AS_CODED)


def friendships_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hour-of-day histogram of kept friendships over all rows."""
    return fr.all_time_histogram(_kept(spark, tables_dir))


def friendship_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One activity point for the following user of each kept friendship."""
    return fr.friendship_interactions(_kept(spark, tables_dir))


def user_friendship_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept friendships started per user and hour, with the first arrival's time."""
    return fr.user_friendship_counts(_kept(spark, tables_dir), HOUR)


# --- posts ----------------------------------------------------------------


def direct_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments made directly on a post, rows unchanged."""
    return po.direct_comments(tables.comments(spark, tables_dir))


def post_comment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct comments per post for every hourly, daily and weekly window.

    The hourly counts are the single pass over the comments; days and weeks
    are rolled up from them.
    """
    hourly = po.post_counts(tables.comments(spark, tables_dir), HOUR)
    parts = [hourly.withColumn("window_size", F.lit(HOUR))]
    for size in (DAY, WEEK):
        parts.append(po.rollup_post_counts(hourly, size).withColumn("window_size", F.lit(size)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("window_size", "window_start", "post_id", "comments", "first_ts")


def postrank_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 most directly commented posts per hour."""
    return po.postrank(tables.comments(spark, tables_dir), HOUR)


def postrank_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 most directly commented posts per day."""
    return po.postrank(tables.comments(spark, tables_dir), DAY)


def postrank_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 most directly commented posts per week (weeks start Thursday)."""
    return po.postrank(tables.comments(spark, tables_dir), WEEK)


# --- user activity --------------------------------------------------------


def _hourly_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_facts(
        _kept(spark, tables_dir),
        tables.posts(spark, tables_dir),
        tables.comments(spark, tables_dir),
    )


def user_content_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts plus comments per user and hour, with the earliest time."""
    return activity.content_counts(
        tables.posts(spark, tables_dir), tables.comments(spark, tables_dir)
    )


def user_scores_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly activity score per user: friendships started + posts + comments."""
    return activity.scores_from_facts(_hourly_facts(spark, tables_dir))


def user_activity_breakdown_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and hour: friendships started, posts and comments side by side."""
    return activity.breakdown_from_facts(_hourly_facts(spark, tables_dir))


def user_scores_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity score per user, the sum of the hourly scores."""
    return activity.rollup_scores(user_scores_hour(spark, tables_dir), DAY, SUM)


def user_scores_day_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily score with the published roll-up (later hours add 1 each)."""
    return activity.rollup_scores(user_scores_hour(spark, tables_dir), DAY, AS_CODED)


def user_scores_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly activity score per user, the sum of the hourly scores."""
    return activity.rollup_scores(user_scores_hour(spark, tables_dir), WEEK, SUM)


def user_scores_week_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly score with the published roll-up (later hours add 1 each)."""
    return activity.rollup_scores(user_scores_hour(spark, tables_dir), WEEK, AS_CODED)


def userrank_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 most active users per hour."""
    return activity.userrank(user_scores_hour(spark, tables_dir))


def userrank_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 most active users per day."""
    return activity.userrank(user_scores_day(spark, tables_dir))


def userrank_day_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 users per day by the published daily scores."""
    return activity.userrank(user_scores_day_as_coded(spark, tables_dir))


def userrank_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 most active users per week."""
    return activity.userrank(user_scores_week(spark, tables_dir))


def userrank_week_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 users per week by the published weekly scores."""
    return activity.userrank(user_scores_week_as_coded(spark, tables_dir))


def daily_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: kept friendships, posts, comments, direct comments, active users."""
    return activity.daily_summary(
        _kept(spark, tables_dir),
        tables.posts(spark, tables_dir),
        tables.comments(spark, tables_dir),
    )


# --- raw logs and the message bus -----------------------------------------


def _lines(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, logs.LINE_TABLES[source])


def ingest_to_tables(spark: SparkSession, tables_dir: str, out_dir: str,
                     on_error: str = "quarantine") -> dict[str, str]:
    """Parse the three raw logs into typed tables with quarantines under `out_dir`."""
    written = {}
    for source in logs.FORMATS:
        path = f"{out_dir}/{source}"
        logs.write_ingest(_lines(spark, tables_dir, source), source, path, on_error, "overwrite")
        written[source] = path
    return written


def _ingest_one(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    path = f"{job_dir(spark, 'ingest', tables_dir)}/{source}"
    logs.write_ingest(_lines(spark, tables_dir, source), source, path, mode="overwrite")
    return logs.read_ingested(spark, path, source, "good")


def ingest_friendship_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed friendship rows of the raw log (written, with a quarantine)."""
    return _ingest_one(spark, tables_dir, "friendships")


def ingest_post_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed post rows of the raw log (written, with a quarantine)."""
    return _ingest_one(spark, tables_dir, "posts")


def ingest_comment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed comment rows of the raw log (written, with a quarantine)."""
    return _ingest_one(spark, tables_dir, "comments")


def scan_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of the three raw logs, labelled with their log."""
    out = None
    for source in logs.FORMATS:
        part = logs.label_lines(_lines(spark, tables_dir, source), source)
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line of the three logs, with the failed check."""
    written = ingest_to_tables(spark, tables_dir, job_dir(spark, "quarantine", tables_dir))
    out = None
    for source, path in written.items():
        part = logs.read_ingested(spark, path, source, "bad")
        out = part if out is None else out.unionByName(part)
    return out


def ingest_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good, bad and blank lines per raw log."""
    parsed = {s: logs.parse_lines(_lines(spark, tables_dir, s), fmt)
              for s, fmt in logs.FORMATS.items()}
    return logs.error_summary(parsed)


def ingest_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the distinct good messages of the three topics (written)."""
    path = job_dir(spark, "topics", tables_dir)
    topics.write_topic_tables(tables.read_table(spark, tables_dir, "topic_messages"), path)
    return topics.read_topic_tables(spark, path)


# --- lateness under a zero-slack watermark ----------------------------------


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and distinct seq: would the zero-slack watermark drop it?"""
    sources = {
        "comments": tables.comments(spark, tables_dir).select("seq", "ts"),
        "posts": tables.posts(spark, tables_dir).select("seq", "ts"),
        "friendships": _kept(spark, tables_dir).select("seq", "ts"),
    }
    out = None
    for name, rows in sources.items():
        part = lateness.late_row_audit(rows, name)
        out = part if out is None else out.unionByName(part)
    return out


def _postrank_late_dropped(spark: SparkSession, tables_dir: str, size: str) -> DataFrame:
    comments = tables.comments(spark, tables_dir)
    flagged = lateness.with_late_flag(po.direct_comments(comments), size,
                                      watermark_rows=comments.select("seq", "ts"), name="late")
    return po.postrank(flagged.where(~F.col("late")), size)


def postrank_hour_late_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly top posts leaving out comments a zero-slack watermark drops."""
    return _postrank_late_dropped(spark, tables_dir, HOUR)


def postrank_day_late_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top posts leaving out comments that arrive after their day closed."""
    return _postrank_late_dropped(spark, tables_dir, DAY)


def friendships_hour_late_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly histogram leaving out friendships that arrive after their hour closed."""
    kept = _kept(spark, tables_dir)
    flagged = lateness.with_late_flag(kept, HOUR, name="late")
    return fr.histogram(flagged.where(~F.col("late")), "60 minutes")


# --- reply threads, pair state, incremental filtering ----------------------


def comment_thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The root post and depth of every comment's reply thread."""
    shared_dir(spark)
    return threads.thread_roots(tables.comments(spark, tables_dir))


def dedup_pair_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair state of the reciprocal filter, written so later batches can use it."""
    path = f"{job_dir(spark, 'dedup_pair_state', tables_dir)}/state"
    dedup.pair_state(tables.friendships(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incremental_dedup_merge(spark: SparkSession, tables_dir: str,
                            split_seq: int | None = None) -> DataFrame:
    """Filter the rows after `split_seq` against the pair state of the rows up to it.

    Run 1 stores the state of rows with seq <= split_seq (default: the lower
    median of the distinct seq values); run 2 filters the later rows with
    that state plus the batch itself and stores the merged state as a new
    version. State versions are kept per run, so rerunning run 2 reads the
    same input state and writes the same output and state.
    """
    shared_dir(spark)
    rows = tables.friendships(spark, tables_dir)
    if split_seq is None:
        split_seq = selection.lower_median_distinct(rows, "seq") or 0  # 0: no rows at all
    root = job_dir(spark, "incremental_dedup_merge", tables_dir)
    state_1 = f"{root}/state/version=1"
    dedup.pair_state(rows.where(F.col("seq") <= split_seq)).write.mode("overwrite").parquet(state_1)
    kept, state_2 = dedup.filter_against_state(
        rows.where(F.col("seq") > split_seq), spark.read.parquet(state_1)
    )
    state_2.write.mode("overwrite").parquet(f"{root}/state/version=2")
    kept.write.mode("overwrite").parquet(f"{root}/kept/version=2")
    return spark.read.parquet(f"{root}/kept/version=2")


# --- sketches and stamps -----------------------------------------------------


def approx_postrank_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate weekly top 10 posts with a guaranteed error bound."""
    return sketches.approx_top_posts(tables.comments(spark, tables_dir), WEEK)


def window_first_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event time stamped on each window of the nine result series (written)."""
    path = f"{job_dir(spark, 'window_first_event', tables_dir)}/firsts"
    with _shared_facts(spark, tables_dir) as facts:
        publish.window_firsts(facts).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def _shared_facts(spark: SparkSession, tables_dir: str, friendships_only: bool = False) -> Iterator[publish.HourlyFacts]:
    """Facts of the event tables, built once for all that is read from them."""
    kept = _kept(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    others = () if friendships_only else (tables.posts(spark, tables_dir), tables.comments(spark, tables_dir))
    facts = publish.facts_from_events(kept, *(others or (None, None))).persist()
    try:
        yield facts
    finally:
        facts.unpersist()
        kept.unpersist()


# --- publishing ----------------------------------------------------------------


def _publish_tables(spark: SparkSession, tables_dir: str, friendships: DataFrame | None, posts: DataFrame | None,
                    comments: DataFrame | None, name: str, series: tuple[str, ...],
                    mode: str = SUM) -> DataFrame:
    """Build facts once, publish `series` to `<job_dir>/points`, return the points."""
    kept = None
    if friendships is not None:
        kept = dedup.dedup_reciprocal(friendships).persist(StorageLevel.MEMORY_AND_DISK)
    facts = publish.facts_from_events(kept, posts, comments).persist()
    path = f"{job_dir(spark, name, tables_dir)}/points"
    publish.write_points(publish.points_from_facts(facts, mode, series), path, "overwrite")
    facts.unpersist()
    if kept is not None:
        kept.unpersist()
    return publish.read_points(spark, path)


def _needs(series: tuple[str, ...]) -> tuple[bool, bool, bool]:
    """Which of friendships, posts, comments the series read."""
    users = any(s.startswith("userrank") for s in series)
    return (users or any(s.startswith("friendships") for s in series), users,
            users or any(s.startswith("postrank") for s in series))


def publish_series(spark: SparkSession, tables_dir: str, name: str, series: tuple[str, ...],
                   mode: str = SUM) -> DataFrame:
    need_f, need_p, need_c = _needs(series)
    return _publish_tables(
        spark,
        tables_dir,
        tables.friendships(spark, tables_dir) if need_f else None,
        tables.posts(spark, tables_dir) if need_p else None,
        tables.comments(spark, tables_dir) if need_c else None,
        name, series, mode,
    )


_POST_SERIES = ("postrank_hour", "postrank_day", "postrank_week")
_USER_SERIES = ("userrank_hour", "userrank_day", "userrank_week")


def export_friendship_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friendship histogram points (three series), written by series."""
    return publish_series(spark, tables_dir, "export_friendship_points", publish.FRIENDSHIP_SERIES)


def export_post_rank_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ranking points (three series), written by series."""
    return publish_series(spark, tables_dir, "export_post_rank_points", _POST_SERIES)


def export_user_rank_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ranking points (three series), written by series."""
    return publish_series(spark, tables_dir, "export_user_rank_points", _USER_SERIES)


def export_rank_summary_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six ranking companion series holding whole rankings as text."""
    return publish_series(spark, tables_dir, "export_rank_summary_points",
                          tuple(f"{s}_rank" for s in publish.RANKING_SERIES))


def publish_all_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fifteen series, with intended (summed) roll-ups."""
    return publish_series(spark, tables_dir, "publish_all_series", publish.ALL_SERIES, SUM)


def publish_all_series_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fifteen series with the published roll-up arithmetic."""
    return publish_series(spark, tables_dir, "publish_all_series_as_coded", publish.ALL_SERIES,
                          AS_CODED)


def publish_friendship_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole friendship job: three histogram series, written by series."""
    return publish_series(spark, tables_dir, "publish_friendship_series", publish.FRIENDSHIP_SERIES)


def publish_postrank_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole post job: three ranking series and their companions."""
    return publish_series(spark, tables_dir, "publish_postrank_series",
                          _POST_SERIES + tuple(f"{s}_rank" for s in _POST_SERIES))


def publish_userrank_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole user job: three ranking series and their companions."""
    return publish_series(spark, tables_dir, "publish_userrank_series",
                          _USER_SERIES + tuple(f"{s}_rank" for s in _USER_SERIES))


def publish_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw logs -> typed tables and quarantines -> all fifteen series.

    Line numbers give the arrival order (seq) of the parsed rows.
    """
    root = job_dir(spark, "publish_from_logs", tables_dir)
    written = ingest_to_tables(spark, tables_dir, f"{root}/ingest")
    typed = {s: logs.as_event_table(logs.read_ingested(spark, p, s, "good"), s)
             for s, p in written.items()}
    return _publish_tables(spark, tables_dir, typed["friendships"], typed["posts"], typed["comments"],
                           "publish_from_logs", publish.ALL_SERIES)


def _report(spark: SparkSession, tables_dir: str, name: str, series: tuple[str, ...],
            to_lines: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Write the text report of `series`, then read it."""
    path = f"{job_dir(spark, name, tables_dir)}/lines"
    with _shared_facts(spark, tables_dir, series == publish.FRIENDSHIP_SERIES) as facts:
        results = publish.results_from_facts(facts)
        lines = reduce(DataFrame.unionByName, [to_lines(results[s], s) for s in series])
        publish.write_lines(lines, path, "overwrite")
    return publish.read_lines(spark, path)


def report_friendship_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text report lines of the three friendship histograms (written as text)."""
    return _report(spark, tables_dir, "report_friendship_lines", publish.FRIENDSHIP_SERIES, publish.histogram_lines)


def report_rank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text report lines of the six rankings (written as text)."""
    return _report(spark, tables_dir, "report_rank_lines", publish.RANKING_SERIES, publish.ranking_lines)


def upsert_series_points(spark: SparkSession, tables_dir: str,
                         backfill_cutoff: str = "2010-02-20 12:00:00") -> DataFrame:
    """Publish rows before `backfill_cutoff` (UTC), then all rows, upserting both.

    The point store keeps one version per run; run 2 merges into run 1's
    version, so rerunning run 2 writes the same store.
    """
    store = f"{job_dir(spark, 'upsert_series_points', tables_dir)}/store"
    cutoff = F.lit(f"{backfill_cutoff}Z").cast("timestamp")
    out = None
    for version, limit in ((1, cutoff), (2, None)):
        def read(name: str) -> DataFrame:
            df = tables.read_table(spark, tables_dir, name)
            return df if limit is None else df.where(F.col("ts") < limit)

        kept = dedup.dedup_reciprocal(read("friendships")).persist(StorageLevel.MEMORY_AND_DISK)
        facts = publish.facts_from_events(kept, read("posts"), read("comments")).persist()
        new_points = publish.points_from_facts(facts)
        out = publish.upsert_points(spark, store, new_points, version)
        facts.unpersist()
        kept.unpersist()
    return out


def resume_publish_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 1 stops at each table's median seq; run 2 resumes from saved progress."""
    shared_dir(spark)
    root = job_dir(spark, "resume_publish_after_stop", tables_dir)
    limits = {name: selection.lower_median_distinct(tables.read_table(spark, tables_dir, name), "seq")
              for name in incremental.EVENT_TABLES}
    incremental.run_increment(spark, tables_dir, root, 1, limits)
    return incremental.run_increment(spark, tables_dir, root, 2)


def userrank_hour_late_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly top users, leaving out events that reach the merged hour after it closed.

    The merged hour closes when all three inputs' zero-slack watermarks have
    passed it (the slowest input decides), with arrival order given by seq
    across the three inputs.
    """
    kept = _kept(spark, tables_dir)
    posts = tables.posts(spark, tables_dir)
    comments = tables.comments(spark, tables_dir)
    cutoffs = lateness.merged_window_cutoffs(
        {"friendships": kept, "posts": posts, "comments": comments}, HOUR)
    facts = activity.hourly_facts(
        lateness.drop_late(kept, HOUR, cutoffs),
        lateness.drop_late(posts.select("seq", "ts", "user_id"), HOUR, cutoffs),
        lateness.drop_late(comments.select("seq", "ts", "user_id"), HOUR, cutoffs),
    )
    return activity.userrank(activity.scores_from_facts(facts))


def follower_counts_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New followers per followed user and day, with the user's share of the day's follows."""
    return fr.follower_counts(_kept(spark, tables_dir), DAY)


def post_replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: post and comment deliveries repeating an earlier id, exact or changed."""
    from socialpulse.operators import replays

    return replays.replay_audit(tables.posts(spark, tables_dir), tables.comments(spark, tables_dir))


# --- people and discussions ------------------------------------------------------


def user_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's influence in the follow network; all values sum to 1."""
    shared_dir(spark)
    return influence.user_influence(tables.friendships(spark, tables_dir))


def post_discussions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct comments, replies, people and latest activity of every post's discussion."""
    shared_dir(spark)
    return discussions.post_discussions(tables.posts(spark, tables_dir), tables.comments(spark, tables_dir))


def user_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical display name per user, the most frequent spelling."""
    return names.display_names(tables.posts(spark, tables_dir), tables.comments(spark, tables_dir))


def user_retention_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each first active week who are active again in later weeks."""
    return activity.retention(
        _kept(spark, tables_dir), tables.posts(spark, tables_dir), tables.comments(spark, tables_dir))


def readable_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six rankings with people's names and previous ranks (rankings are written first)."""
    path = f"{job_dir(spark, 'readable_rankings', tables_dir)}/rankings"
    with _shared_facts(spark, tables_dir) as facts:
        publish.readable_rankings(publish.results_from_facts(facts)).write.mode("overwrite").parquet(path)
    ranked = publish.with_previous_rank(spark.read.parquet(path))
    posts, comments = tables.posts(spark, tables_dir), tables.comments(spark, tables_dir)
    is_post = F.col("series").startswith("postrank")
    ids = ranked.where(is_post).select(F.col("id").alias("post_id")).distinct()
    authors = discussions.post_authors(posts.join(ids, "post_id", "left_semi")).select(
        F.lit(True).alias("of_post"), F.col("post_id").alias("id"), "author_id")
    placed = ranked.withColumn("of_post", is_post).join(authors, ["of_post", "id"], "left").withColumn(
        "user_id", F.when(is_post, F.col("author_id")).otherwise(F.col("id")))
    # Only people who are ranked need a name.
    people = placed.select("user_id").distinct()
    named = names.display_names(*(t.select("user_id", "user_name").join(people, "user_id", "left_semi")
                                  for t in (posts, comments)))
    return placed.join(named, "user_id", "left").select(
        "series", "window_start", "rank", "id", "score", "user_id",
        F.col("display_name").alias("user_name"), "previous_rank")


def series_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that turn a store of as-coded points into the intended ones."""
    root = job_dir(spark, "series_corrections", tables_dir)
    with _shared_facts(spark, tables_dir) as facts:
        for mode in (AS_CODED, SUM):
            publish.write_points(publish.points_from_facts(facts, mode), f"{root}/{mode}", "overwrite")
    return publish.corrections(*(publish.read_points(spark, f"{root}/{mode}") for mode in (AS_CODED, SUM)))
