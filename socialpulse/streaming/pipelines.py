"""Streaming forms of the jobs: same operators, event-time watermarks, state.

Input streams deliver rows in arrival order across micro-batches. Results are
emitted once per closed window (append mode): a window closes when the
watermark, the largest event time seen minus `delay`, passes its end. With
three inputs the slowest one decides (Spark's default minimum policy).

Shapes used throughout:

* The reciprocal filter keeps one state entry per unordered pair, in groups of
  pairs (`applyInPandasWithState`, no timeout: the rule has no expiry), and the
  watermark is set after it, as Spark requires for a stateful operator
  followed by an aggregation.
* Daily and weekly windows are chained on the `window` column of the smaller
  windows' output, never on a re-watermarked start time.
* Ranking and per-window stamps need all ids of a window; append mode emits
  all rows of a window in one micro-batch, so they run in `foreachBatch` and
  write one folder per batch id, which a replayed batch overwrites.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from socialpulse.config import AS_CODED, DAY, HOUR, SUM, TOP_K, WEEK
from socialpulse.functions.columns import hour_label
from socialpulse.operators import activity
from socialpulse.operators import friendships as fr
from socialpulse.operators import posts as po
from socialpulse.operators.dedup import FRIENDSHIP_COLUMNS

DEFAULT_DELAY = "0 seconds"
#: More partitions than any micro-batch has.
MANY_PARTITIONS = 1 << 20
PAIR = ["user_lo", "user_hi"]
#: Groups of user pairs in the reciprocal filter's state; a checkpoint depends on it.
PAIR_GROUPS = 512

_FRIENDSHIP_SCHEMA = (
    "seq long, ts timestamp, following_user long, followed_user long, local_hour int"
)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create `path` if missing, so a downstream stream can start before its upstream writes."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """A Parquet file stream: new files under `path` (globs allowed) in arrival order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


# --- reciprocal filter --------------------------------------------------------


def _earliest(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """For each entry, the position of the first entry with the same pair."""
    order = np.lexsort((hi, lo))
    starts = np.ones(len(order), bool)
    starts[1:] = (np.diff(lo[order]) != 0) | (np.diff(hi[order]) != 0)
    found = np.empty(len(order), np.int64)
    found[order] = order[starts][np.cumsum(starts) - 1]
    return found


def _filter_pairs(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply the reciprocal rule to a micro-batch's rows of one group of pairs.

    The state has one entry per pair of the group, its first row's direction.
    Rows arrive in chunks; those of pairs in state are filtered chunk by chunk.
    Only rows of pairs first seen in this batch are held until the earliest one
    of each is known, and of a self-loop at most one row per chunk.
    """
    following, followed = (np.frombuffer(ids, np.int64) for ids in (state.get if state.exists else (b"", b"")))
    lo, hi = np.minimum(following, followed), np.maximum(following, followed)
    held = []
    for chunk in batches:
        chunk_lo, chunk_hi = chunk["user_lo"].to_numpy(), chunk["user_hi"].to_numpy()
        first = _earliest(np.concatenate([lo, chunk_lo]), np.concatenate([hi, chunk_hi]))[len(lo):]
        known = first < len(lo)
        if known.any():
            same_way = np.zeros(len(chunk), bool)
            same_way[known] = following[first[known]] == chunk["following_user"].to_numpy()[known]
            yield chunk.loc[same_way & (chunk_lo != chunk_hi), FRIENDSHIP_COLUMNS]
        if not known.all():
            held.append(_without_loop_repeats(chunk[~known]))
    if not held:
        return
    rows = _without_loop_repeats(pd.concat(held)) if len(held) > 1 else held[0]
    new_lo, new_hi = rows["user_lo"].to_numpy(), rows["user_hi"].to_numpy()
    is_loop = new_lo == new_hi
    # A self-loop's user, also where one side of the row is missing.
    user = np.where(is_loop, new_lo, rows["following_user"].to_numpy()).astype(np.int64)
    first = _earliest(new_lo, new_hi)
    new = first == np.arange(len(rows))
    other = np.where(user == new_lo, new_hi, new_lo)
    state.update((np.concatenate([following, user[new]]).tobytes(), np.concatenate([followed, other[new]]).tobytes()))
    yield rows.loc[is_loop | (user[first] == user), FRIENDSHIP_COLUMNS]


def _without_loop_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows in arrival order, with only the earliest one of each self-loop."""
    rows = rows.iloc[np.argsort(rows["seq"].to_numpy(), kind="stable")]
    loops = (rows["user_lo"] == rows["user_hi"]).to_numpy()
    if not loops.any():
        return rows
    repeated = np.zeros(len(rows), bool)
    repeated[loops] = rows.loc[loops, "user_lo"].duplicated().to_numpy()
    return rows[~repeated]


def dedup_stream(friendships: DataFrame) -> DataFrame:
    """Kept friendship rows of a stream, with one lasting state entry per pair.

    Pairs are dealt into PAIR_GROUPS groups by hash, and the state of a group is read
    and written as a whole: a call into Python for every pair would take far longer
    than the filter itself.
    """
    keyed = friendships.select(*FRIENDSHIP_COLUMNS).withColumns({
        "user_lo": F.least("following_user", "followed_user"),
        "user_hi": F.greatest("following_user", "followed_user"),
    }).where(F.col("user_lo").isNotNull())
    grouped = keyed.withColumn("pair_group", F.pmod(F.xxhash64(*PAIR), F.lit(PAIR_GROUPS)))
    return grouped.groupBy("pair_group").applyInPandasWithState(
        _filter_pairs,
        _FRIENDSHIP_SCHEMA,
        "first_following binary, first_followed binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


# --- windowed aggregates (append mode) -----------------------------------------


def friendship_slots_stream(kept: DataFrame, size: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Closed (window, local_hour) slots of kept friendships."""
    return kept.withWatermark("ts", delay).groupBy(F.window("ts", size), "local_hour").agg(
        F.count(F.lit(1)).alias("friendships"),
        F.min("seq").alias("first_seq"),
        F.min_by("ts", "seq").alias("first_ts"),
    )


def friendship_week_stream(day_slots: DataFrame) -> DataFrame:
    """Closed weekly slots chained from closed daily slots.

    Carries both roll-up values ("sum" and "as_coded") and, per slot, the
    first arrival of its earliest day, ordered by (day start, first seq).
    """
    day_start = F.col("window.start")
    return day_slots.groupBy(F.window("window", WEEK), "local_hour").agg(
        F.sum("friendships").alias("friendships"),
        (F.sum("friendships") - F.min_by("friendships", day_start) + 1).alias("friendships_as_coded"),
        F.min(F.struct(day_start.alias("day_start"), F.col("first_seq"))).alias("first_key"),
        F.min_by("first_ts", F.struct(day_start, F.col("first_seq"))).alias("first_ts"),
    )


def post_counts_stream(comments: DataFrame, size: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Closed (window, post) direct-comment counts with the earliest time."""
    return po.direct_comments(comments.withWatermark("ts", delay)).groupBy(
        F.window("ts", size), F.col("post_commented").alias("post_id")
    ).agg(F.count(F.lit(1)).alias("comments"), F.min("ts").alias("first_ts"))


def user_hour_stream(kept: DataFrame, posts: DataFrame, comments: DataFrame,
                     delay: str = DEFAULT_DELAY) -> DataFrame:
    """Closed hourly activity scores, merging three watermarked streams."""
    events = activity.activity_events(
        kept.withWatermark("ts", delay),
        posts.withWatermark("ts", delay),
        comments.withWatermark("ts", delay),
    )
    is_f = F.col("kind") == 0
    return events.groupBy(F.window("ts", HOUR), "user_id").agg(
        F.count(F.lit(1)).alias("score"),
        F.least(
            F.min_by("ts", "friendship_seq"),
            F.min(F.when(~is_f, F.col("ts"))),
        ).alias("first_ts"),
    )


def user_rollup_stream(hourly: DataFrame, size: str, mode: str = SUM) -> DataFrame:
    """Closed daily or weekly scores chained from closed hourly scores."""
    if mode == SUM:
        value = F.sum("score")
    elif mode == AS_CODED:
        value = F.min_by("score", F.col("window.start")) + F.count(F.lit(1)) - 1
    else:
        raise ValueError(f"unknown roll-up mode {mode!r}")
    return hourly.groupBy(F.window("window", size), "user_id").agg(
        value.cast("long").alias("score"), F.min("first_ts").alias("first_ts")
    )


# --- per-batch finishing steps ----------------------------------------------------


def flat_window(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", F.col("window.start")).drop("window")


def finish_histogram(batch: DataFrame) -> DataFrame:
    """Histogram rows of the windows closed in one batch."""
    return fr.histogram_from_slots(flat_window(batch))


def finish_week_histogram(batch: DataFrame, mode: str = SUM) -> DataFrame:
    value = "friendships" if mode == SUM else "friendships_as_coded"
    per_week = Window.partitionBy("window_start")
    return flat_window(batch).select(
        "window_start",
        F.min_by("first_ts", "first_key").over(per_week).alias("first_ts"),
        hour_label("local_hour").alias("hour_label"),
        F.col(value).cast("long").alias("friendships"),
    )


def finish_postrank(batch: DataFrame, k: int = TOP_K) -> DataFrame:
    return po.postrank_from_counts(flat_window(batch), k)


def finish_userrank(batch: DataFrame, k: int = TOP_K) -> DataFrame:
    return activity.userrank(flat_window(batch), k)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start queries with `partitions` state/shuffle partitions (None: the session's).

    A streaming query copies the session settings when it starts and keeps
    its state partitioning in its checkpoint, so the setting only needs to
    hold while the query starts.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_each_batch(stream: DataFrame, finish: Callable[[DataFrame], DataFrame], out_dir: str,
                     checkpoint: str, query_name: str | None = None,
                     partitions: int | None = None) -> StreamingQuery:
    """Finish every micro-batch and write it to `<out_dir>/batch=<id>`.

    A batch replayed after a failure overwrites its own folder, so output is
    neither lost nor repeated across restarts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Finishing reads a batch more than once; its state is only computed once.
        # A coalesce to more partitions than there are moves nothing. It hides the
        # batch's sort order, which Spark cannot map when cached rows are read twice.
        batch = batch.coalesce(MANY_PARTITIONS).persist()
        try:
            finish(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    with state_partitions(stream.sparkSession, partitions):
        return writer.foreachBatch(handle).start()


def write_files(stream: DataFrame, out_dir: str, checkpoint: str,
                partition_by: list[str] | None = None,
                partitions: int | None = None) -> StreamingQuery:
    """Append a stream to Parquet files (exactly once through the sink's log)."""
    writer = stream.writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_partitions(stream.sparkSession, partitions):
        return writer.start(out_dir)


def drain(queries: list[StreamingQuery]) -> None:
    """Process everything available on each query, then stop them."""
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()
