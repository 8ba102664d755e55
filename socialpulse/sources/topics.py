"""Read the three event topics from a message-bus dump (or a live bus stream).

Rows have the bus consumer's shape: key, value (bytes), topic, partition,
offset, timestamp, timestampType. (topic, partition, offset) names a message;
a message read twice counts once. Each value is one UTF-8 log line, parsed by
the rules of the matching log (see socialpulse.sources.logs).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.sources import logs

MESSAGE_KEY = ["topic", "partition", "offset"]

TOPIC_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "ts",
    "local_hour",
    "user_id",
    "target_id",
    "body",
    "user_name",
    "comment_replied",
    "post_commented",
]

# For each topic: the parsed column that fills each unified output column.
_UNIFIED = {
    "friendships": {"ts": "ts", "local_hour": "local_hour", "user_id": "following_user",
                    "target_id": "followed_user"},
    "posts": {"ts": "ts", "user_id": "user_id", "target_id": "post_id", "body": "post",
              "user_name": "user_name"},
    "comments": {"ts": "ts", "user_id": "user_id", "target_id": "comment_id", "body": "comment",
                 "user_name": "user_name", "comment_replied": "comment_replied",
                 "post_commented": "post_commented"},
}
TOPICS = tuple(_UNIFIED)
_TYPES = {"ts": "timestamp", "local_hour": "int", "user_id": "bigint", "target_id": "bigint",
          "body": "string", "user_name": "string", "comment_replied": "bigint",
          "post_commented": "bigint"}


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical."""
    return messages.dropDuplicates(MESSAGE_KEY)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message with unified typed columns and `reason` (null when good)."""
    text = F.col("value").cast("string")
    parsed = {src: logs.parse_columns(text, fmt) for src, fmt in logs.FORMATS.items()}
    topic = F.col("topic")

    def pick(out_col: str) -> Column:
        expr = F.lit(None).cast(_TYPES[out_col])
        for src, mapping in _UNIFIED.items():
            if out_col in mapping:
                expr = F.when(topic == src, parsed[src][0][mapping[out_col]]).otherwise(expr)
        return expr.cast(_TYPES[out_col])

    reason = F.lit("unknown_topic")
    for src in _UNIFIED:
        reason = F.when(topic == src, parsed[src][1]).otherwise(reason)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .otherwise(reason)
    )
    return messages.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        *[pick(c).alias(c) for c in TOPIC_COLUMNS[3:]],
        text.alias("value"),
        reason.alias("reason"),
    )


def ingest_topic_messages(messages: DataFrame) -> DataFrame:
    """Typed rows of the good messages, one per distinct message."""
    parsed = parse_messages(distinct_messages(messages))
    return parsed.where(F.col("reason").isNull()).select(*TOPIC_COLUMNS)


def write_topic_tables(messages: DataFrame, out_dir: str, batch_id: int = 0) -> None:
    """Write one batch of messages: a typed table per topic, and a quarantine.

    Each table keeps a folder per batch (`<out_dir>/posts/batch=3`), so a batch
    that is repeated after a stop replaces its own rows. Messages that an earlier
    batch has written are left out however long ago that was: their keys are
    kept in `<out_dir>/seen`, of which only the offsets that this batch touches
    are read. That table is written last.
    """
    spark = messages.sparkSession
    fresh = distinct_messages(messages)
    if batch_id:
        ranges = messages.groupBy("topic").agg(F.min("offset").alias("a"), F.max("offset").alias("b"))
        touched = F.lit(False)
        for row in ranges.collect():  # one for each topic
            touched = touched | ((F.col("topic") == row["topic"]) & F.col("offset").between(row["a"], row["b"]))
        seen = spark.read.parquet(f"{out_dir}/seen").where((F.col("batch") < batch_id) & touched)
        fresh = fresh.join(seen.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
    parsed = parse_messages(fresh).persist()
    for topic, own in _UNIFIED.items():
        rows = parsed.where((F.col("topic") == topic) & F.col("reason").isNull())
        columns = [F.col(unified).alias(name) for unified, name in own.items()]
        rows.select("partition", "offset", "timestamp", *columns).write.mode("overwrite").parquet(
            f"{out_dir}/{topic}/batch={batch_id}")
    bad = parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "value", "reason")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
    parsed.select(*MESSAGE_KEY).write.mode("overwrite").parquet(f"{out_dir}/seen/batch={batch_id}")
    parsed.unpersist()


def unified(typed: DataFrame, topic: str, keep: dict[str, Column]) -> DataFrame:
    """A typed table of one log with the columns that all logs share, after those to keep."""
    own = {shared: F.col(name) for shared, name in _UNIFIED[topic].items()}
    return typed.select(
        *[c.alias(name) for name, c in keep.items()],
        *[own.get(c, F.lit(None)).cast(_TYPES[c]).alias(c) for c in TOPIC_COLUMNS[3:]],
    )


def read_topic_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """The three typed tables as one, with unified columns."""
    key = {"partition": F.col("partition"), "offset": F.col("offset")}
    return reduce(DataFrame.unionByName, [
        unified(spark.read.parquet(f"{out_dir}/{topic}"), topic, {"topic": F.lit(topic), **key})
        for topic in _UNIFIED
    ])
