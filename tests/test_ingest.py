"""Line-level parsing rules of the raw logs. All lines are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from socialpulse.sources import logs

GOOD_TS = "2010-02-05T11:00:00.000"


def _parse(spark, values, source="friendships"):
    lines = spark.createDataFrame(list(enumerate(values, 1)), "line_no long, value string")
    return {r["line_no"]: r for r in logs.parse_lines(lines, logs.FORMATS[source]).collect()}


@pytest.mark.parametrize("value,good", [
    (f"{GOOD_TS}Z|1|2", True),
    (f"{GOOD_TS}+0000|1|2", True),
    (f"{GOOD_TS}+02|1|2", True),
    (f"{GOOD_TS}+0530|1|2", True),
    (f"{GOOD_TS}-08|1|2", True),
    (f"{GOOD_TS}+02:00|1|2", False),
    (f"{GOOD_TS}|1|2", False),
    ("2010-02-05T11:00:00Z|1|2", False),
    ("2010-02-05T11:00:00.1Z|1|2", False),
    ("2010-02-30T11:00:00.000Z|1|2", False),
    ("2010-02-05T24:00:00.000Z|1|2", False),
    (f"{GOOD_TS}Z|+5|2", True),
    (f"{GOOD_TS}Z| 5|2", False),
    (f"{GOOD_TS}Z|5.0|2", False),
    (f"{GOOD_TS}Z||2", False),
    (f"{GOOD_TS}Z|1", False),
    (f"{GOOD_TS}Z|1|2|extra|fields", True),
    (f"{GOOD_TS}Z|1|2\r", False),
    (f"{GOOD_TS}Z|99999999999999999999|2", False),
    ("", False),
    ("#junk", False),
])
def test_friendship_line_rules(spark, value, good):
    row = _parse(spark, [value])[1]
    assert (row["reason"] is None) == good, row["reason"]


def test_offset_and_local_hour(spark):
    rows = _parse(spark, ["2010-02-05T13:30:00.000+0200|5|6", "2010-02-05T01:15:00.000-0530|5|6"])
    assert rows[1]["local_hour"] == 13 and rows[1]["ts"].hour == 11 and rows[1]["ts"].minute == 30
    assert rows[2]["local_hour"] == 1 and rows[2]["ts"].hour == 6 and rows[2]["ts"].minute == 45


def test_comment_parents_and_text(spark):
    rows = _parse(spark, [
        f'{GOOD_TS}Z|501|9|"open quote|Bo||10',
        f"{GOOD_TS}Z|502|9|text|Bo|501|",
        f"{GOOD_TS}Z|503|9|text|Bo||",
        f"{GOOD_TS}Z|504|9|text|Bo|\r|",
        f"{GOOD_TS}Z|505|9| spaced |Bo|501|7",
    ], "comments")
    assert rows[1]["reason"] is None and rows[1]["comment"] == '"open quote'
    assert rows[1]["post_commented"] == 10 and rows[1]["comment_replied"] is None
    assert rows[2]["comment_replied"] == 501 and rows[2]["post_commented"] is None
    assert rows[3]["reason"] is None
    assert rows[4]["reason"] == "bad_comment_replied"
    assert rows[5]["comment"] == " spaced " and rows[5]["post_commented"] == 7


def test_fail_mode_stops_at_bad_line(spark):
    lines = spark.createDataFrame([(1, f"{GOOD_TS}Z|1|2"), (2, "junk")], "line_no long, value string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        logs.ingest_log(lines, "friendships", on_error="fail").collect()


def test_write_ingest_splits_good_and_bad(spark, tmp_path):
    lines = spark.createDataFrame([(1, f"{GOOD_TS}Z|1|2"), (2, "junk"), (3, f"{GOOD_TS}Z|1|2")],
                                  "line_no long, value string")
    out = str(tmp_path / "friendships")
    logs.write_ingest(lines, "friendships", out)
    good = logs.read_ingested(spark, out, "friendships", "good")
    bad = logs.read_ingested(spark, out, "friendships", "bad")
    assert sorted(r["line_no"] for r in good.collect()) == [1, 3]
    assert [(r["line_no"], r["value"]) for r in bad.collect()] == [(2, "junk")]


def test_quarantine_and_typed_rows_partition_the_lines(spark, data_dir):
    import os

    from socialpulse.plans import jobs

    folder = os.path.join(data_dir, "sf0.01")
    bad = {(r["source"], r["line_no"]) for r in jobs.quarantine_log_lines(spark, folder).collect()}
    good = set()
    for source, job in (("friendships", jobs.ingest_friendship_log), ("posts", jobs.ingest_post_log),
                        ("comments", jobs.ingest_comment_log)):
        good |= {(source, r["line_no"]) for r in job(spark, folder).collect()}
    every = {(r["source"], r["line_no"]) for r in jobs.scan_event_lines(spark, folder).collect()}
    assert good.isdisjoint(bad) and good | bad == every and len(bad) > 0
