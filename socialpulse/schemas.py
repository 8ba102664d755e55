"""Explicit schemas of the typed event tables, the raw logs and the outputs."""

from pyspark.sql import types as T

FRIENDSHIPS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("following_user", T.LongType()),
        T.StructField("followed_user", T.LongType()),
        T.StructField("local_hour", T.IntegerType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("post", T.StringType()),
        T.StructField("user_name", T.StringType()),
    ]
)

COMMENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("comment_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("comment_replied", T.LongType()),
        T.StructField("post_commented", T.LongType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

TABLES = {
    "friendships": FRIENDSHIPS,
    "posts": POSTS,
    "comments": COMMENTS,
    "friendship_lines": LINES,
    "post_lines": LINES,
    "comment_lines": LINES,
    "topic_messages": TOPIC_MESSAGES,
}

# One time-series point: a series name, a time, and one field with a numeric
# or a text value.
POINTS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("time_ms", T.LongType()),
        T.StructField("field", T.StringType()),
        T.StructField("value_long", T.LongType()),
        T.StructField("value_str", T.StringType()),
    ]
)

POINT_COLUMNS = [f.name for f in POINTS.fields]
