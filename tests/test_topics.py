"""Message-bus dump parsing. Messages are made up for the test."""

from __future__ import annotations

import datetime

from socialpulse.sources import topics

SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
          "timestamp timestamp, timestampType int")
T = datetime.datetime(2010, 2, 5, 12, 0)


def test_parse_dedupe_and_reject(spark):
    msgs = [
        (b"1", b"2010-02-05T11:00:00.000Z|1|2", "friendships", 0, 10, T, 0),
        (b"1", b"2010-02-05T11:00:00.000Z|1|2", "friendships", 0, 10, T, 0),  # read twice
        (None, b"2010-02-05T11:00:00.000Z|7|3|hi|Ann", "posts", 1, 4, T, 0),
        (None, b"2010-02-05T11:00:00.000Z|8|3|re|Ann|7|", "comments", 0, 5, T, 0),
        (None, None, "comments", 0, 6, T, 0),  # tombstone
        (None, b"\xff\xfe|bad", "comments", 0, 7, T, 0),
        (None, b"2010-02-05T11:00:00.000Z|1|2", "other", 0, 1, T, 0),
        (None, b"junk", "posts", 0, 9, T, 0),
    ]
    df = spark.createDataFrame(msgs, SCHEMA)
    got = {(r["topic"], r["offset"]): r for r in topics.ingest_topic_messages(df).collect()}
    assert set(got) == {("friendships", 10), ("posts", 4), ("comments", 5)}
    f = got[("friendships", 10)]
    assert (f["user_id"], f["target_id"], f["local_hour"], f["body"]) == (1, 2, 11, None)
    p = got[("posts", 4)]
    assert (p["user_id"], p["target_id"], p["body"], p["local_hour"]) == (3, 7, "hi", None)
    c = got[("comments", 5)]
    assert (c["target_id"], c["comment_replied"], c["post_commented"]) == (8, 7, None)
    reasons = {r["offset"]: r["reason"] for r in topics.parse_messages(df).collect()}
    assert reasons[6] == "null_value" and reasons[7] == "not_utf8"
    assert reasons[1] == "unknown_topic" and reasons[9] == "too_few_fields"


def test_stream_keeps_every_message_once(spark, tmp_path):
    """Partition 0, then partition 1, over the same days; one copy comes ten days late."""
    from socialpulse.streaming import jobs, pipelines

    def message(partition, offset, day):
        value = f"2010-02-{day:02}T11:00:00.000Z|{offset}|2".encode()
        return (b"1", value, "friendships", partition, offset, datetime.datetime(2010, 2, day, 12), 0)

    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    for part in (0, 1):
        rows = [message(part, i, i + 1) for i in range(20)] + [message(0, 3, 14)] * part
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{source}/chunk={part}")
        pipelines.drain([jobs.start_ingest_topics(spark, f"{source}/chunk=*", out, checkpoint)])
    found = topics.read_topic_tables(spark, out)
    assert sorted((r["partition"], r["offset"]) for r in found.collect()) == [(p, i) for p in (0, 1) for i in range(20)]
    # a batch that runs again replaces its own rows
    last = spark.read.parquet(f"{source}/chunk=1").drop("chunk")
    topics.write_topic_tables(last, out, 1)
    assert topics.read_topic_tables(spark, out).count() == 40
    assert set(spark.read.parquet(f"{out}/friendships").columns) == {
        "partition", "offset", "timestamp", "ts", "local_hour", "following_user", "followed_user", "batch"}
