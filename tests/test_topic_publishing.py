"""Series published from bus messages equal a batch run, whatever the reading order."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from socialpulse.operators import dedup
from socialpulse.plans import publish
from socialpulse.schemas import TOPIC_MESSAGES
from socialpulse.sources import topics
from socialpulse.streaming import jobs as S
from socialpulse.streaming import topic_publishing
from socialpulse.streaming.pipelines import drain
from tests.helpers import same_rows


def batch_points(messages, folder):
    """Points of one batch run over the tables that all messages make."""
    topics.write_topic_tables(messages, folder)
    tables = {t: messages.sparkSession.read.parquet(f"{folder}/{t}").withColumn("seq", topic_publishing.arrival())
              for t in topics.TOPICS}
    kept = dedup.dedup_reciprocal(tables["friendships"])
    return publish.points_from_facts(publish.facts_from_events(kept, tables["posts"], tables["comments"]))


def stream_points(spark, batches, folder):
    """Feed one batch of messages after the other, with a restart before each."""
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.parquet(f"{folder}/in/step={i}")
        drain([S.start_publish_topics(spark, f"{folder}/in/step=*", f"{folder}/out", f"{folder}/ck")])
    return topic_publishing.read_points(spark, f"{folder}/out")


@pytest.mark.parametrize("order", ["by partition", "backwards"])
def test_points_do_not_depend_on_the_reading_order(spark, data_dir, tmp_path, order):
    messages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "topic_messages.parquet"))
    start = messages.agg(F.min("timestamp")).first()[0]
    messages = messages.where(F.col("timestamp") < start + datetime.timedelta(days=6))
    wanted = batch_points(messages, f"{tmp_path}/batch").toPandas()
    newest_first = F.ntile(3).over(Window.orderBy(F.desc("timestamp"))) - 1
    step = F.col("partition") % 3 if order == "by partition" else newest_first
    steps = messages.withColumn("step", step).cache()
    batches = [steps.where(F.col("step") == i).drop("step") for i in range(3)]
    got = stream_points(spark, batches, str(tmp_path)).toPandas()
    assert len(wanted) and same_rows(got, wanted)


def message(offset, second, text):
    at = datetime.datetime(2010, 3, 1, 0, 0, second)
    return (None, text.encode(), "friendships", 0, offset, at, 0)


def test_an_earlier_message_takes_a_decision_back(spark, tmp_path):
    """User 2 follows 1 first, but that message is read last: 1's follow no longer counts."""
    late = message(0, 1, "2010-02-04T09:00:00.000Z|2|1")
    early = [message(1, 2, "2010-02-06T10:00:00.000Z|1|2"), message(2, 3, "2010-02-05T11:00:00.000Z|7|7"),
             message(2, 3, "2010-02-05T11:00:00.000Z|7|7")]
    frames = [spark.createDataFrame(rows, TOPIC_MESSAGES) for rows in (early, [late], [late])]
    first = stream_points(spark, frames[:1], f"{tmp_path}/a").where("series = 'friendships_day'")
    assert sorted((r.field, r.value_long) for r in first.collect()) == [("count_h10", 1), ("count_h11", 1)]
    last = stream_points(spark, frames, f"{tmp_path}/b").where("series = 'friendships_day'")
    assert sorted((r.field, r.value_long) for r in last.collect()) == [("count_h09", 1), ("count_h11", 1)]
