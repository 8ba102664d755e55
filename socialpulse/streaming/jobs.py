"""Start the streaming jobs on file-stream sources.

Each `start_*` function takes source paths (folders or globs that new
Parquet files land in), an output folder and a checkpoint folder, starts one
or more streaming queries and returns them. Restarting with the same
checkpoint resumes where the previous run stopped: file sources, state
stores and sinks are all checkpointed, and per-batch writers overwrite their
own batch folder when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from socialpulse import schemas
from socialpulse.config import DAY, HOUR, SUM, WEEK
from socialpulse.functions.columns import window_start
from socialpulse.operators import posts as po
from socialpulse.plans import publish
from socialpulse.sources import logs, textfiles, topics
from socialpulse.streaming import pipelines as P
from socialpulse.streaming import topic_publishing


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the per-batch writers wrote under `out_dir`, without the batch column."""
    df = spark.read.parquet(out_dir)
    return df.drop("batch")


def _friendships(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    return P.read_stream(spark, source, schemas.FRIENDSHIPS, files_per_batch)


def start_dedup(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                files_per_batch: int | None = 1, state_partitions: int | None = None) -> StreamingQuery:
    """Reciprocal-edge filter over the whole life of a friendship stream."""
    kept = P.dedup_stream(_friendships(spark, source, files_per_batch))
    return P.write_files(kept, out_dir, checkpoint,
                              partitions=state_partitions)


def start_friendship_histograms(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                size: str = DAY, delay: str = P.DEFAULT_DELAY,
                                files_per_batch: int | None = 1, state_partitions: int | None = None) -> StreamingQuery:
    """Hour-of-day histograms per closed window of `size` (60 minutes or 1 day)."""
    kept = P.dedup_stream(_friendships(spark, source, files_per_batch))
    slots = P.friendship_slots_stream(kept, size, delay)
    return P.write_each_batch(slots, P.finish_histogram, out_dir, checkpoint,
                              partitions=state_partitions)


def start_friendship_weeks(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           delay: str = P.DEFAULT_DELAY, mode: str = SUM,
                           files_per_batch: int | None = 1, state_partitions: int | None = None) -> StreamingQuery:
    """Weekly histograms fed from closed daily histograms."""
    kept = P.dedup_stream(_friendships(spark, source, files_per_batch))
    weeks = P.friendship_week_stream(P.friendship_slots_stream(kept, DAY, delay))
    return P.write_each_batch(weeks, lambda b: P.finish_week_histogram(b, mode), out_dir, checkpoint,
                              partitions=state_partitions)


def start_postrank(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                   sizes: tuple[str, ...] = (HOUR, DAY, WEEK), delay: str = P.DEFAULT_DELAY,
                   files_per_batch: int | None = 1, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Top posts per closed window, one query per size, under `<out_dir>/window_size=<size>`."""
    queries = []
    for size in sizes:
        comments = P.read_stream(spark, source, schemas.COMMENTS, files_per_batch)
        counts = P.post_counts_stream(comments, size, delay)
        tag = size.replace(" ", "_")
        queries.append(P.write_each_batch(counts, P.finish_postrank, f"{out_dir}/size={tag}",
                                          f"{checkpoint}/size={tag}", partitions=state_partitions))
    return queries


def _user_hours(spark: SparkSession, sources: dict[str, str], delay: str,
                files_per_batch: int | None, kept: DataFrame | None = None) -> DataFrame:
    if kept is None:
        kept = P.dedup_stream(_friendships(spark, sources["friendships"], files_per_batch))
    posts = P.read_stream(spark, sources["posts"], schemas.POSTS, files_per_batch)
    comments = P.read_stream(spark, sources["comments"], schemas.COMMENTS, files_per_batch)
    return P.user_hour_stream(kept, posts, comments, delay)


def start_kept_friendships(spark: SparkSession, source: str, kept_dir: str, checkpoint: str,
                           files_per_batch: int | None = 1,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Run the reciprocal filter once and publish the kept rows as a table.

    Downstream queries read `kept_dir` as a stream (only committed batches),
    so the per-pair state exists once however many results use the kept
    friendships.
    """
    P.ensure_dir(spark, kept_dir)
    return start_dedup(spark, source, kept_dir, checkpoint, files_per_batch, state_partitions)


def kept_stream(spark: SparkSession, kept_dir: str) -> DataFrame:
    """The kept friendships written by start_kept_friendships, as a stream."""
    return P.read_stream(spark, kept_dir, schemas.FRIENDSHIPS, None)


def start_user_scores(spark: SparkSession, sources: dict[str, str], out_dir: str, checkpoint: str,
                      delay: str = P.DEFAULT_DELAY, files_per_batch: int | None = 1, state_partitions: int | None = None) -> StreamingQuery:
    """Hourly activity scores per user, written as closed hours arrive."""
    hours = _user_hours(spark, sources, delay, files_per_batch)
    return P.write_files(P.flat_window(hours).select("window_start", "user_id", "score", "first_ts"),
                         out_dir, checkpoint,
                              partitions=state_partitions)


def start_userrank(spark: SparkSession, sources: dict[str, str], out_dir: str, checkpoint: str,
                   sizes: tuple[str, ...] = (HOUR, DAY, WEEK), mode: str = SUM,
                   delay: str = P.DEFAULT_DELAY, files_per_batch: int | None = 1,
                   state_partitions: int | None = None) -> list[StreamingQuery]:
    """Top users per closed hour, day and week (days and weeks built from hours).

    The reciprocal filter runs once (kept rows under `<checkpoint>/kept`) and
    feeds one ranking query per size. The first returned query is the filter.
    """
    kept_dir = f"{checkpoint}/kept"
    queries = [start_kept_friendships(spark, sources["friendships"], kept_dir,
                                      f"{checkpoint}/filter", files_per_batch, state_partitions)]
    for size in sizes:
        scores = _user_hours(spark, sources, delay, files_per_batch, kept_stream(spark, kept_dir))
        if size != HOUR:
            scores = P.user_rollup_stream(scores, size, mode)
        tag = size.replace(" ", "_")
        queries.append(P.write_each_batch(scores, P.finish_userrank, f"{out_dir}/size={tag}",
                                          f"{checkpoint}/size={tag}", partitions=state_partitions))
    return queries


def start_late_events(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      size: str = HOUR, delay: str = P.DEFAULT_DELAY, files_per_batch: int | None = 1,
                      state_partitions: int | None = None) -> list[StreamingQuery]:
    """Direct comments per closed window; rows arriving after their window closed are dropped.

    A second query counts all arrivals per window before any aggregation with
    state, one folder per batch. The difference is what was dropped, whatever
    the number of batches and restarts; `read_late_events` returns both.
    """
    def direct() -> DataFrame:
        return po.direct_comments(P.read_stream(spark, source, schemas.COMMENTS, files_per_batch))

    counts = direct().withWatermark("ts", delay).groupBy(F.window("ts", size)).agg(
        F.count(F.lit(1)).alias("comments"), F.min("ts").alias("first_ts"))

    def arrivals(batch: DataFrame) -> DataFrame:
        return batch.groupBy(window_start("ts", size).alias("window_start")).agg(
            F.count(F.lit(1)).alias("arrived"))

    return [
        P.write_files(P.flat_window(counts), f"{out_dir}/counted", f"{checkpoint}/counted",
                      partitions=state_partitions),
        P.write_each_batch(direct().select("ts"), arrivals, f"{out_dir}/arrived", f"{checkpoint}/arrived",
                           partitions=state_partitions),
    ]


def read_late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, comments, first_ts, dropped) of every closed window.

    A window whose comments all came too late has 0 comments and no first_ts.
    """
    counted = spark.read.schema("comments long, first_ts timestamp, window_start timestamp").parquet(
        f"{out_dir}/counted")
    arrived = spark.read.schema("window_start timestamp, arrived long").parquet(f"{out_dir}/arrived")
    totals = arrived.groupBy("window_start").agg(F.sum("arrived").alias("arrived"))
    # Windows close in order, so all up to the newest counted one are closed.
    newest = counted.agg(F.max("window_start").alias("newest"))
    closed = totals.join(F.broadcast(newest), F.col("window_start") <= F.col("newest"))
    comments = F.coalesce("comments", F.lit(0))
    return closed.join(counted, "window_start", "left").select(
        "window_start", comments.alias("comments"), "first_ts", (F.col("arrived") - comments).alias("dropped"))


def start_ingest_logs(spark: SparkSession, sources: dict[str, str], out_dir: str, checkpoint: str,
                      files_per_batch: int | None = 1, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Parse new lines of each raw log; typed rows and quarantined lines, per log.

    Output per log: `<out_dir>/<log>/outcome=good` and `outcome=bad`, as the
    batch ingest writes them.
    """
    queries = []
    for source, path in sources.items():
        fmt = logs.FORMATS[source]
        lines = P.read_stream(spark, path, schemas.LINES, files_per_batch)
        parsed = logs.parse_lines(lines, fmt)
        bad = F.col("reason").isNotNull()
        out = parsed.select(
            "line_no",
            *[F.when(~bad, F.col(c)).alias(c) for c in fmt.columns],
            F.when(bad, F.col("value")).alias("value"),
            "reason",
            F.when(bad, F.lit("bad")).otherwise(F.lit("good")).alias("outcome"),
        )
        queries.append(P.write_files(out, f"{out_dir}/{source}", f"{checkpoint}/{source}",
                                     partition_by=["outcome"], partitions=state_partitions))
    return queries


def start_ingest_text_files(spark: SparkSession, folders: dict[str, str], out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Follow folders of text logs, numbering lines on as files arrive in order.

    Files that arrive together are taken in the order of their paths; a file counts
    once it is complete, so move finished files into the folder. Output as
    `textfiles.ingest_text_files` writes it.
    """
    queries = []
    for source, folder in folders.items():
        reader = spark.readStream.options(**textfiles.READ_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)

        def handle(batch: DataFrame, batch_id: int, source: str = source) -> None:
            textfiles.ingest_batch(batch, source, out_dir, batch_id)

        lines = reader.text(folder).select(*textfiles.FILE_COLUMNS)
        writer = lines.writeStream.option("checkpointLocation", f"{checkpoint}/{source}")
        queries.append(writer.foreachBatch(handle).start())
    return queries


def _messages(spark: SparkSession, source: str | DataFrame, files_per_batch: int | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return P.read_stream(spark, source, schemas.TOPIC_MESSAGES, files_per_batch)


def start_publish_topics(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                         mode: str = SUM, files_per_batch: int | None = 1) -> StreamingQuery:
    """Keep all fifteen series published from the three topics.

    source is a folder of message files or a stream with a bus consumer's columns.
    Nothing is left out as late, and the order in which partitions are read does not
    matter. `topic_publishing.read_points` gives the points; typed tables and the
    quarantine are under `<out_dir>/messages`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        topic_publishing.publish_batch(batch, out_dir, batch_id, mode)
        batch.unpersist()

    messages = _messages(spark, source, files_per_batch)
    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).start()


def start_ingest_topics(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = 1) -> StreamingQuery:
    """Consume the three topics into typed tables and a quarantine.

    source is a folder of message files or a stream with a bus consumer's
    columns. Every message is written once, however late it or a copy of it
    arrives and whichever order the partitions are read in.
    """
    messages = _messages(spark, source, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        topics.write_topic_tables(batch, out_dir, batch_id)
        batch.unpersist()

    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).start()


def start_publish_all(spark: SparkSession, sources: dict[str, str], out_dir: str, checkpoint: str,
                      delay: str = P.DEFAULT_DELAY, files_per_batch: int | None = 1,
                      state_partitions: int | None = None) -> list[StreamingQuery]:
    """All fifteen series from three streams; points under `<out_dir>/query=<name>`.

    The reciprocal filter runs once and writes the kept friendships under
    `<checkpoint>/kept`; the three histogram queries and the three user
    ranking queries read that table as a stream. Each micro-batch writes the
    points of the windows it closed (and their `_rank` companions), replay-
    safe per batch id. The first returned query is the filter.
    """
    def points_of(series: str, finish):
        def to_points(batch: DataFrame) -> DataFrame:
            result = finish(batch)
            names = (series,) + ((f"{series}_rank",) if series in publish.RANKING_SERIES else ())
            return publish.points({series: result}, names)
        return to_points

    kept_dir = f"{checkpoint}/kept"
    queries = [start_kept_friendships(spark, sources["friendships"], kept_dir,
                                      f"{checkpoint}/filter", files_per_batch, state_partitions)]

    def per_batch(stream: DataFrame, series: str, finish) -> StreamingQuery:
        return P.write_each_batch(stream, points_of(series, finish), f"{out_dir}/query={series}",
                                  f"{checkpoint}/{series}", partitions=state_partitions)

    for series, size in (("friendships_all", "60 minutes"), ("friendships_day", DAY)):
        slots = P.friendship_slots_stream(kept_stream(spark, kept_dir), size, delay)
        queries.append(per_batch(slots, series, P.finish_histogram))
    weeks = P.friendship_week_stream(P.friendship_slots_stream(kept_stream(spark, kept_dir), DAY, delay))
    queries.append(per_batch(weeks, "friendships_week", P.finish_week_histogram))
    for series, size in (("postrank_hour", HOUR), ("postrank_day", DAY), ("postrank_week", WEEK)):
        comments = P.read_stream(spark, sources["comments"], schemas.COMMENTS, files_per_batch)
        queries.append(per_batch(P.post_counts_stream(comments, size, delay), series, P.finish_postrank))
    for series, size in (("userrank_hour", HOUR), ("userrank_day", DAY), ("userrank_week", WEEK)):
        scores = _user_hours(spark, sources, delay, files_per_batch, kept_stream(spark, kept_dir))
        if size != HOUR:
            scores = P.user_rollup_stream(scores, size, SUM)
        queries.append(per_batch(scores, series, P.finish_userrank))
    return queries


def read_points(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*schemas.POINT_COLUMNS)
