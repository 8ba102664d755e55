"""Reciprocal-edge filter for friendship events.

Rule, per unordered user pair in arrival order (ascending ``seq``): the first
row is kept; a later row is kept exactly when it is not a self-loop and points
the same way as the first row. Reversed edges are therefore dropped however
often they recur, same-direction repeats survive, and a self-loop survives
once. Rows with equal ``seq`` are identical copies. No state expires.

Plan shape. The rule only needs each pair's first direction, so instead of a
window over every pair (one task per pair, and a hot pair would land in one
task) the pair state is a hash aggregate with map-side partial aggregation,
and rows are kept by a left-semi join on (following_user, followed_user) =
(first_following, first_followed). Both join inputs are plain shuffles, so
adaptive execution can split a hot pair. Self-loops keep one row per pair,
which comes straight from the aggregate.

The same functions filter a new batch against stored pair state from earlier
batches (``filter_against_state``) and merge the batch into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FRIENDSHIP_COLUMNS = ["seq", "ts", "following_user", "followed_user", "local_hour"]

PAIR_STATE_COLUMNS = [
    "user_lo",
    "user_hi",
    "first_following",
    "first_followed",
    "first_seq",
    "first_ts",
    "kept_rows",
    "dropped_rows",
]


def _lo() -> Column:
    return F.least("following_user", "followed_user")


def _hi() -> Column:
    return F.greatest("following_user", "followed_user")


def pair_summary(friendships: DataFrame) -> DataFrame:
    """One row per unordered pair: its first row and its row counts by direction."""
    return (
        friendships.groupBy(_lo().alias("user_lo"), _hi().alias("user_hi"))
        .agg(
            F.min("seq").alias("first_seq"),
            F.min_by("following_user", "seq").alias("first_following"),
            F.min_by("followed_user", "seq").alias("first_followed"),
            F.min_by("ts", "seq").alias("first_ts"),
            F.min_by("local_hour", "seq").alias("first_local_hour"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("following_user") == _lo()).alias("rows_from_lo"),
        )
    )


def _kept_in_direction(following_lo: Column, is_loop: Column) -> Column:
    """Rows of a pair that point from `following_lo`'s side (non-loop pairs)."""
    return F.when(is_loop, F.lit(0)).when(
        following_lo, F.col("rows_from_lo")
    ).otherwise(F.col("rows") - F.col("rows_from_lo"))


def _whole_summary() -> Column:
    """True on every summary row, but reads every aggregate column.

    The kept rows and the self-loop rows are two branches over one pair
    summary; when both read all of its columns they stay the same plan after
    column pruning, so Spark aggregates once and reuses the shuffle instead
    of scanning the friendships again.
    """
    return (F.col("first_seq").isNotNull() & F.col("first_ts").isNotNull()
            & F.col("first_local_hour").isNotNull() & (F.col("rows") >= 0)
            & (F.col("rows_from_lo") >= 0))


def _first_rows_of_loops(summary: DataFrame) -> DataFrame:
    loops = summary.where((F.col("first_following") == F.col("first_followed")) & _whole_summary())
    return loops.select(
        F.col("first_seq").alias("seq"),
        F.col("first_ts").alias("ts"),
        F.col("user_lo").alias("following_user"),
        F.col("user_lo").alias("followed_user"),
        F.col("first_local_hour").alias("local_hour"),
    )


def _rows_matching_direction(friendships: DataFrame, directions: DataFrame) -> DataFrame:
    """Non-loop rows whose direction equals the pair's first direction."""
    first_dirs = directions.where(F.col("first_following") != F.col("first_followed")).select(
        F.col("first_following").alias("following_user"),
        F.col("first_followed").alias("followed_user"),
    )
    return friendships.where(F.col("following_user") != F.col("followed_user")).join(
        first_dirs, ["following_user", "followed_user"], "left_semi"
    ).select(*FRIENDSHIP_COLUMNS)


def dedup_reciprocal(friendships: DataFrame) -> DataFrame:
    """The kept friendship rows, all columns unchanged, as a multiset."""
    rows = friendships.select(*FRIENDSHIP_COLUMNS)
    summary = pair_summary(rows)
    kept = _rows_matching_direction(rows, summary.where(_whole_summary()))
    return kept.unionByName(_first_rows_of_loops(summary))


def dedup_audit(friendships: DataFrame) -> DataFrame:
    """Every input row with `kept` and a `reason`.

    reason: 'first' (first row of its pair), 'same_direction' (later kept row),
    'reverse' (dropped: the pair's first row points the other way) or
    'self_loop_repeat' (dropped later self-loop). Of identical copies of a
    pair's first row exactly one is 'first'. Also returns `ts`.
    """
    rows = friendships.select(*FRIENDSHIP_COLUMNS)
    firsts = pair_summary(rows).select(
        F.col("first_following").alias("following_user"),
        F.col("first_followed").alias("followed_user"),
        "first_seq",
    )
    # A row matches its pair's first direction exactly when the pair's first
    # row has the same (following, followed); otherwise it is a reverse edge.
    joined = rows.join(firsts, ["following_user", "followed_user"], "left_outer")
    is_loop = F.col("following_user") == F.col("followed_user")
    later_reason = (
        F.when(F.col("first_seq").isNull(), F.lit("reverse"))
        .when(is_loop, F.lit("self_loop_repeat"))
        .otherwise(F.lit("same_direction"))
    )
    later = joined.where(F.col("first_seq").isNull() | (F.col("seq") != F.col("first_seq")))
    later = later.withColumn("reason", later_reason)
    # Copies of a pair's first row: one is 'first', the rest are repeats.
    # This subset holds about one row per pair, and it is already clustered by
    # the join keys, so the window adds no shuffle.
    copies = joined.where(F.col("seq") == F.col("first_seq"))
    copy_no = F.row_number().over(
        Window.partitionBy("following_user", "followed_user", "seq").orderBy("seq")
    )
    copies = copies.withColumn(
        "reason",
        F.when(copy_no == 1, F.lit("first"))
        .when(is_loop, F.lit("self_loop_repeat"))
        .otherwise(F.lit("same_direction")),
    )
    audited = later.unionByName(copies)
    return audited.select(
        "seq",
        "ts",
        "following_user",
        "followed_user",
        "local_hour",
        F.col("reason").isin("first", "same_direction").alias("kept"),
        "reason",
    )


def pair_state(friendships: DataFrame) -> DataFrame:
    """The lasting state of the filter: one row per unordered pair.

    first_following / first_followed / first_seq / first_ts describe the
    pair's first-arriving row; kept_rows and dropped_rows count its rows.
    """
    summary = pair_summary(friendships)
    is_loop = F.col("user_lo") == F.col("user_hi")
    kept = F.when(is_loop, F.lit(1)).otherwise(
        _kept_in_direction(F.col("first_following") == F.col("user_lo"), is_loop)
    )
    return summary.select(
        "user_lo",
        "user_hi",
        "first_following",
        "first_followed",
        "first_seq",
        "first_ts",
        kept.cast("long").alias("kept_rows"),
        (F.col("rows") - kept).cast("long").alias("dropped_rows"),
    )


def filter_against_state(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Filter a new batch of friendship rows against stored pair state.

    `state` has PAIR_STATE_COLUMNS and describes every row of earlier batches,
    all of which arrived before this batch. Returns (kept rows of the batch,
    merged pair state). Pairs already in the state keep their first direction;
    a self-loop already in the state drops all its new rows.
    """
    rows = batch.select(*FRIENDSHIP_COLUMNS)
    summary = pair_summary(rows)
    old = state.select(
        "user_lo",
        "user_hi",
        F.col("first_following").alias("old_following"),
        F.col("first_followed").alias("old_followed"),
        F.col("first_seq").alias("old_seq"),
        F.col("first_ts").alias("old_ts"),
        F.col("kept_rows").alias("old_kept"),
        F.col("dropped_rows").alias("old_dropped"),
    )
    merged = summary.join(old, ["user_lo", "user_hi"], "full_outer")
    known = F.col("old_seq").isNotNull()
    fresh = F.col("first_seq").isNotNull()
    is_loop = F.col("user_lo") == F.col("user_hi")
    direction_following = F.when(known, F.col("old_following")).otherwise(F.col("first_following"))
    direction_followed = F.when(known, F.col("old_followed")).otherwise(F.col("first_followed"))
    batch_kept = F.when(~fresh, F.lit(0)).when(is_loop, F.when(known, 0).otherwise(1)).otherwise(
        _kept_in_direction(direction_following == F.col("user_lo"), is_loop)
    )
    merged = merged.select(
        "*",
        direction_following.alias("dir_following"),
        direction_followed.alias("dir_followed"),
        batch_kept.cast("long").alias("batch_kept"),
    )

    new_state = merged.select(
        "user_lo",
        "user_hi",
        F.col("dir_following").alias("first_following"),
        F.col("dir_followed").alias("first_followed"),
        F.when(known, F.col("old_seq")).otherwise(F.col("first_seq")).alias("first_seq"),
        F.when(known, F.col("old_ts")).otherwise(F.col("first_ts")).alias("first_ts"),
        (F.coalesce("old_kept", F.lit(0)) + F.col("batch_kept")).alias("kept_rows"),
        (
            F.coalesce("old_dropped", F.lit(0))
            + F.coalesce(F.col("rows"), F.lit(0))
            - F.col("batch_kept")
        ).alias("dropped_rows"),
    )
    directions = merged.where(fresh).select(
        F.col("dir_following").alias("first_following"),
        F.col("dir_followed").alias("first_followed"),
    )
    kept = _rows_matching_direction(rows, directions)
    new_loops = merged.where(fresh & ~known)
    kept = kept.unionByName(_first_rows_of_loops(new_loops))
    return kept, new_state
