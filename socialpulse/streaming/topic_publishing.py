"""Keep all published series up to date from the message bus, in any reading order.

Partitions of a topic are read at different speeds, so a message can arrive after
later ones. Arrival order is therefore the broker's: ascending timestamp, partition,
offset. An earlier message that comes late may turn round which direction of a user
pair was first, and with it which friendships count.

Each micro-batch

* adds its new messages to typed tables and a quarantine;
* adds the first row of each of its user pairs to a log, whose least entry decides;
* finds the days that it touches: those of its own rows, and of all rows of pairs
  whose first row changed;
* computes the hourly facts of these days anew from the typed rows, and from them
  the points of the days and of their weeks.

Days and periods are replaced as whole partitions. All steps depend only on the
batch and on earlier ones, so a batch that is repeated after a stop gives the same.
"""

from __future__ import annotations

import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from socialpulse.config import DAY, WEEK
from socialpulse.functions.columns import floor_to
from socialpulse.operators import dedup
from socialpulse.plans import publish
from socialpulse.schemas import POINT_COLUMNS, POINTS
from socialpulse.sources import topics

ONE_DAY = datetime.timedelta(days=1)
PAIR = ["user_lo", "user_hi"]


def arrival() -> Column:
    """Timestamp, partition and offset as one number that sorts like them.

    Holds partitions below 100,000 and offsets below 10^16.
    """
    parts = ((F.unix_micros("timestamp"), 21), (F.col("partition"), 16), (F.col("offset"), 0))
    numbers = [c.cast("decimal(38,0)") * F.lit(Decimal(10**zeros)) for c, zeros in parts]
    return reduce(Column.__add__, numbers).cast("decimal(38,0)")


def _events(spark: SparkSession, out_dir: str, topic: str, batch_id: int) -> DataFrame:
    """Typed rows of a topic from all batches up to this one, in the event table's columns."""
    return spark.read.parquet(f"{out_dir}/messages/{topic}").where(F.col("batch") <= batch_id).withColumn(
        "seq", arrival())


def _first_rows(pairs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The first row of each wanted pair, from the log of every batch's first rows."""
    return pairs.join(wanted.select(*PAIR).distinct(), PAIR, "left_semi").groupBy(*PAIR).agg(
        F.min("first_seq").alias("first_seq"),
        F.min_by("first_following", "first_seq").alias("first_following"),
        F.min_by("first_followed", "first_seq").alias("first_followed"),
    )


def _with_pair(friendships: DataFrame) -> DataFrame:
    return friendships.withColumns({
        "user_lo": F.least("following_user", "followed_user"),
        "user_hi": F.greatest("following_user", "followed_user"),
    })


def kept_friendships(friendships: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows that the reciprocal filter keeps, given the log of their pairs' first rows."""
    firsts = _first_rows(pairs, _with_pair(friendships)).drop(*PAIR)
    same_way = (F.col("following_user") == F.col("first_following")) & (
        F.col("followed_user") == F.col("first_followed"))
    loop_repeat = (F.col("following_user") == F.col("followed_user")) & (F.col("seq") != F.col("first_seq"))
    return friendships.join(firsts, same_way).where(~loop_repeat).select(*dedup.FRIENDSHIP_COLUMNS)


def _touched_days(events: dict[str, DataFrame], pairs: DataFrame, batch_id: int) -> list[datetime.datetime]:
    """Days of the batch's rows, and of all friendships that it may add or take back."""
    new = pairs.where(F.col("batch") == batch_id)
    old = _first_rows(pairs.where(F.col("batch") < batch_id), new).select(
        *PAIR, F.col("first_seq").alias("old_seq"), F.col("first_following").alias("old_following"))
    turned = (F.col("first_following") != F.col("old_following")) | (F.col("user_lo") == F.col("user_hi"))
    changed = new.join(old, PAIR).where((F.col("first_seq") < F.col("old_seq")) & turned)
    rows = [df.where(F.col("batch") == batch_id).select("ts") for df in events.values()]
    rows.append(_with_pair(events["friendships"]).join(changed, PAIR, "left_semi").select("ts"))
    days = reduce(DataFrame.union, rows).select(F.unix_seconds(floor_to("ts", DAY)).alias("day")).distinct()
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    # One row for each day of the time span at most.
    return sorted(epoch + datetime.timedelta(seconds=row["day"]) for row in days.collect())


def _during(column: str, days: list[datetime.datetime]) -> Column:
    """Whether a time falls on one of some days, as few ranges that reach the scan."""
    ranges: list[list[datetime.datetime]] = []
    for day in sorted(set(days)):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + ONE_DAY
        else:
            ranges.append([day, day + ONE_DAY])
    inside = [(F.col(column) >= F.lit(a)) & (F.col(column) < F.lit(b)) for a, b in ranges]
    return reduce(Column.__or__, inside, F.lit(False))


def _replace(rows: DataFrame, parts: DataFrame, keys: list[str], path: str) -> None:
    """Replace the given partitions of a table by rows.

    A partition without rows would keep its old files, so each also gets one row
    without values, which readers leave out.
    """
    # Few files for each partition, and yet a large one is spread over tasks.
    everything = rows.unionByName(parts, allowMissingColumns=True).hint("rebalance", *keys)
    everything.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _label(time: Column) -> Column:
    return F.date_format(F.timestamp_micros(F.unix_micros(time)), "yyyy-MM-dd")


def _week_of(day: datetime.datetime) -> datetime.datetime:
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return day - (day - epoch) % (7 * ONE_DAY)


def _write_facts(facts: publish.HourlyFacts, days: list[datetime.datetime], out_dir: str) -> None:
    spark = facts.user_facts.sparkSession
    parts = spark.createDataFrame([(f"{day:%Y-%m-%d}",) for day in days], "day string")
    for name in vars(facts):
        rows = getattr(facts, name)
        _replace(rows.withColumn("day", _label(F.col("window_start"))), parts, ["day"], f"{out_dir}/facts/{name}")


def _write_points(facts: publish.HourlyFacts, days: list[datetime.datetime], mode: str, out_dir: str) -> None:
    """Publish the days and weeks that some days touch, from the facts of whole weeks."""
    spark = facts.user_facts.sparkSession
    weeks = sorted({_week_of(day) for day in days})
    wanted = [f"{week + i * ONE_DAY:%Y-%m-%d}" for week in weeks for i in range(7)]
    stored = []
    for name in vars(facts):
        layout = StructType([*getattr(facts, name).schema.fields, StructField("day", StringType())])
        table = spark.read.schema(layout).parquet(f"{out_dir}/facts/{name}")
        stored.append(table.where(F.col("day").isin(wanted) & F.col("window_start").isNotNull()).drop("day"))
    touched = [
        (series, f"{start:%Y-%m-%d}")
        for series in publish.ALL_SERIES
        for start in (weeks if "week" in series else days)
    ]
    parts = spark.createDataFrame(touched, "series string, period string")
    found = publish.points_from_facts(publish.HourlyFacts(*stored), mode, with_window=True)
    start = F.when(F.col("series").contains("week"), floor_to("window_start", WEEK)).otherwise(
        floor_to("window_start", DAY))
    found = found.withColumn("period", _label(start)).join(F.broadcast(parts), ["series", "period"], "left_semi")
    _replace(found.select(*POINT_COLUMNS, "period"), parts, ["series", "period"], f"{out_dir}/points")


def publish_batch(messages: DataFrame, out_dir: str, batch_id: int, mode: str) -> None:
    """Take in one batch of messages and replace every point that it changes."""
    spark = messages.sparkSession
    topics.write_topic_tables(messages, f"{out_dir}/messages", batch_id)
    events = {topic: _events(spark, out_dir, topic, batch_id) for topic in topics.TOPICS}
    firsts = dedup.pair_summary(events["friendships"].where(F.col("batch") == batch_id)).select(
        *PAIR, "first_seq", "first_following", "first_followed")
    firsts.write.mode("overwrite").parquet(f"{out_dir}/pairs/batch={batch_id}")
    pairs = spark.read.parquet(f"{out_dir}/pairs").where(F.col("batch") <= batch_id)
    days = _touched_days(events, pairs, batch_id)
    if not days:
        return
    rows = {topic: df.where(_during("ts", days)) for topic, df in events.items()}
    kept = kept_friendships(rows["friendships"], pairs).persist()
    facts = publish.facts_from_events(kept, rows["posts"], rows["comments"])
    try:
        _write_facts(facts, days, out_dir)
        _write_points(facts, days, mode, out_dir)
    finally:
        kept.unpersist()


def read_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """The points as of the last complete batch."""
    points = spark.read.schema(POINTS).parquet(f"{out_dir}/points")
    return points.where(F.col("field").isNotNull()).select(*POINT_COLUMNS)
