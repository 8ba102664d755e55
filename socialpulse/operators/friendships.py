"""Hour-of-day histograms of new (kept) friendships.

Each histogram row is (window_start, first_ts, hour_label, friendships). The
hour of day is the sender's local hour (`local_hour`, taken from the original
UTC offset at ingest), while window membership uses the UTC instant. Slots
without friendships have no row. first_ts is the ts of the window's
first-arriving kept row (smallest seq), the same on every row of a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.config import AS_CODED, DAY, SUM, WEEK
from socialpulse.functions.columns import hour_label, window_start

HISTOGRAM_COLUMNS = ["window_start", "first_ts", "hour_label", "friendships"]


def slot_counts(kept: DataFrame, size: str) -> DataFrame:
    """(window_start, local_hour, friendships, first_seq, first_ts) per slot.

    first_seq / first_ts describe the slot's first-arriving row. These slot
    rows are the mergeable facts every histogram is built from.
    """
    return kept.groupBy(
        window_start("ts", size).alias("window_start"), F.col("local_hour")
    ).agg(
        F.count(F.lit(1)).alias("friendships"),
        F.min("seq").alias("first_seq"),
        F.min_by("ts", "seq").alias("first_ts"),
    )


def histogram_from_slots(slots: DataFrame, keys: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """Stamp each window's slots with the window's first-arriving time.

    The window spans at most 24 slot rows, so the per-window window function
    runs over tiny groups. `keys` identify a window.
    """
    per_window = Window.partitionBy(*keys)
    return slots.select(
        *keys,
        F.min_by("first_ts", "first_seq").over(per_window).alias("first_ts"),
        hour_label("local_hour").alias("hour_label"),
        F.col("friendships").cast("long").alias("friendships"),
    )


def histogram(kept: DataFrame, size: str) -> DataFrame:
    """Histogram per tumbling window of `size` ("60 minutes", "1 day", ...)."""
    return histogram_from_slots(slot_counts(kept, size))


def rollup_slots(slots: DataFrame, size: str, mode: str = SUM) -> DataFrame:
    """Merge smaller windows' slot rows into windows of `size`.

    mode "sum" adds the counts. mode "as_coded" reproduces the published
    weekly numbers: the earliest smaller window of a slot adds 1 instead of
    its count (counts 3 then 2 give 3). first_ts is that of the earliest
    smaller window that has any row: among the slots of the window, those
    whose earliest part is the window's earliest part, the first to arrive.

    One aggregate per (window, slot), then a window function over the at most
    24 slot rows of each window; the slots are read once.
    """
    if mode == SUM:
        value = F.sum("friendships")
    elif mode == AS_CODED:
        value = F.sum("friendships") - F.min_by("friendships", "part_start") + 1
    else:
        raise ValueError(f"unknown roll-up mode {mode!r}")
    merged = slots.withColumnRenamed("window_start", "part_start").groupBy(
        window_start("part_start", size).alias("window_start"), "local_hour"
    ).agg(
        value.alias("friendships"),
        F.min("part_start").alias("first_part"),
        F.min_by("first_seq", "part_start").alias("first_part_seq"),
        F.min_by("first_ts", "part_start").alias("first_part_ts"),
    )
    per_window = Window.partitionBy("window_start")
    in_first_part = F.col("first_part") == F.min("first_part").over(per_window)
    first_ts = F.min_by(
        F.when(in_first_part, F.col("first_part_ts")), F.when(in_first_part, F.col("first_part_seq"))
    ).over(per_window)
    return merged.select(
        "window_start",
        first_ts.alias("first_ts"),
        hour_label("local_hour").alias("hour_label"),
        F.col("friendships").cast("long").alias("friendships"),
    )


def window_firsts(kept: DataFrame, size: str) -> DataFrame:
    """(window_start, first_ts): ts of each window's first-arriving kept row."""
    return kept.groupBy(window_start("ts", size).alias("window_start")).agg(
        F.min_by("ts", "seq").alias("first_ts"))


def week_firsts(kept: DataFrame) -> DataFrame:
    """(window_start, first_ts) of weeks: the first_ts of each week's earliest day."""
    return window_firsts(kept, DAY).withColumnRenamed("window_start", "part_start").groupBy(
        window_start("part_start", WEEK).alias("window_start")
    ).agg(F.min_by("first_ts", "part_start").alias("first_ts"))


def weekly_histogram(kept: DataFrame, mode: str = SUM) -> DataFrame:
    """Weekly histogram built from the daily histograms."""
    return rollup_slots(slot_counts(kept, DAY), WEEK, mode)


def all_time_histogram(kept: DataFrame) -> DataFrame:
    """One histogram over the whole data set, without windows."""
    return kept.groupBy("local_hour").agg(F.count(F.lit(1)).alias("friendships")).select(
        hour_label("local_hour").alias("hour_label"), "friendships"
    )


def user_friendship_counts(kept: DataFrame, size: str = "1 hour") -> DataFrame:
    """Kept friendships started per (window, following user) and the first arrival's ts."""
    return kept.groupBy(
        window_start("ts", size).alias("window_start"),
        F.col("following_user").alias("user_id"),
    ).agg(
        F.count(F.lit(1)).alias("friendships"),
        F.min_by("ts", "seq").alias("first_ts"),
    )


def friendship_interactions(kept: DataFrame) -> DataFrame:
    """One activity point for the following user of each kept friendship."""
    return kept.select(
        F.col("following_user").alias("user_id"),
        F.lit(1).alias("points"),
        "ts",
        "seq",
    )


def follower_counts(kept: DataFrame, size: str = DAY) -> DataFrame:
    """New followers per (window, followed user), with the user's share of the window.

    (window_start, user_id, new_followers, share): share is new_followers over
    all kept friendships of the window. One partial aggregate per (window,
    user), then the per-window totals joined back. They are broadcast: one row
    per window of the time span, whatever the number of users.
    """
    per_user = kept.groupBy(
        window_start("ts", size).alias("window_start"), F.col("followed_user").alias("user_id")
    ).agg(F.count(F.lit(1)).alias("new_followers"))
    totals = per_user.groupBy("window_start").agg(F.sum("new_followers").alias("window_total"))
    return per_user.join(F.broadcast(totals), "window_start").select(
        "window_start",
        "user_id",
        "new_followers",
        (F.col("new_followers") / F.col("window_total")).alias("share"),
    )
