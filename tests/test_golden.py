"""Hand-made events covering the reciprocal filter, local hours, tie-breaks,
Thursday-aligned weeks and both roll-up modes, with expected results worked
out by hand. The input lines are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from socialpulse.config import AS_CODED, DAY, HOUR, SUM, WEEK
from socialpulse.operators import activity, dedup, friendships as fr, posts as po
from socialpulse.plans import publish
from socialpulse.sources import logs

from tests.helpers import utc

FRIENDSHIP_LINES = """\
2010-02-03T09:05:00.000+0000|1|2
2010-02-03T09:10:00.000+0000|2|1
2010-02-03T09:20:00.000+0000|1|2
2010-02-03T23:59:59.999+0000|3|3
2010-02-04T00:00:00.000+0000|3|3
2010-02-04T00:00:00.000+0000|4|5
2010-02-04T10:00:00.000+0000|9|1
2010-02-04T10:15:00.000+0000|9|2
2010-02-04T10:30:00.000+0000|10|1
2010-02-05T10:00:00.000+0000|10|2
2010-02-05T10:45:00.000+0000|10|3
2010-02-05T11:00:00.000Z|1|9
2010-02-05T13:30:00.000+0200|5|6"""

COMMENT_LINES = """\
2010-02-04T10:01:00.000+0000|501|9|first|Ada||9
2010-02-04T10:02:00.000+0000|502|10|"open quote|Bo||10
2010-02-04T10:03:00.000+0000|503|10|reply|Bo|501|
2010-02-04T11:00:00.000+0000|504|9||Ada||9
2010-02-04T11:10:00.000+0000|505|9|both set|Ada|502|9
2010-02-04T11:20:00.000+0000|506|9|neither set|Ada||
2010-02-05T10:05:00.000+0000|507|2|next day|Cy||10"""

POST_LINES = """\
2010-02-04T09:50:00.000+0000|9|7|hello|Di
2010-02-04T10:00:30.000+0000|10|9|again|Ada"""


def _events(spark, text: str, source: str):
    lines = spark.createDataFrame(
        [(i + 1, v) for i, v in enumerate(text.splitlines())], "line_no long, value string")
    return logs.as_event_table(logs.ingest_log(lines, source), source)


@pytest.fixture(scope="module")
def tables(spark):
    return (_events(spark, FRIENDSHIP_LINES, "friendships"),
            _events(spark, POST_LINES, "posts"),
            _events(spark, COMMENT_LINES, "comments"))


def _hist(df) -> dict:
    out = {}
    for r in df.collect():
        out.setdefault(r["window_start"], {})[r["hour_label"][-3:]] = r["friendships"]
    return out


def _ranking(df, id_col, value_col) -> dict:
    out = {}
    for r in df.orderBy("window_start", "rank").collect():
        out.setdefault(r["window_start"], []).append((r[id_col], r[value_col]))
    return out


def test_reciprocal_filter_keeps_expected_lines(tables):
    kept = sorted(r["seq"] for r in dedup.dedup_reciprocal(tables[0]).collect())
    assert kept == [1, 3, 4, 6, 7, 8, 9, 10, 11, 13]


def test_direct_comments(tables):
    ids = sorted(r["comment_id"] for r in po.direct_comments(tables[2]).collect())
    assert ids == [501, 502, 504, 505, 507]


def test_friendship_histograms(tables):
    kept = dedup.dedup_reciprocal(tables[0])
    d = utc
    assert _hist(fr.histogram(kept, "60 minutes")) == {
        d("2010-02-03 09:00"): {"h09": 2}, d("2010-02-03 23:00"): {"h23": 1},
        d("2010-02-04 00:00"): {"h00": 1}, d("2010-02-04 10:00"): {"h10": 3},
        d("2010-02-05 10:00"): {"h10": 2}, d("2010-02-05 11:00"): {"h13": 1}}
    assert _hist(fr.histogram(kept, DAY)) == {
        d("2010-02-03 00:00"): {"h09": 2, "h23": 1}, d("2010-02-04 00:00"): {"h00": 1, "h10": 3},
        d("2010-02-05 00:00"): {"h10": 2, "h13": 1}}
    assert _hist(fr.weekly_histogram(kept, SUM)) == {
        d("2010-01-28 00:00"): {"h09": 2, "h23": 1},
        d("2010-02-04 00:00"): {"h00": 1, "h10": 5, "h13": 1}}
    assert _hist(fr.weekly_histogram(kept, AS_CODED)) == {
        d("2010-01-28 00:00"): {"h09": 1, "h23": 1},
        d("2010-02-04 00:00"): {"h00": 1, "h10": 3, "h13": 1}}
    all_time = {r["hour_label"][-3:]: r["friendships"] for r in fr.all_time_histogram(kept).collect()}
    assert all_time == {"h00": 1, "h09": 2, "h10": 5, "h13": 1, "h23": 1}


def test_histogram_first_ts_is_first_arrival(tables):
    kept = dedup.dedup_reciprocal(tables[0])
    firsts = {r["window_start"]: r["first_ts"] for r in fr.histogram(kept, DAY).collect()}
    assert firsts[utc("2010-02-03 00:00")] == utc("2010-02-03 09:05")
    weeks = {r["window_start"]: r["first_ts"] for r in fr.weekly_histogram(kept).collect()}
    assert weeks[utc("2010-02-04 00:00")] == utc("2010-02-04 00:00")


def test_postrank(tables):
    d = utc
    comments = tables[2]
    assert _ranking(po.postrank(comments, HOUR), "post_id", "comments") == {
        d("2010-02-04 10:00"): [(10, 1), (9, 1)], d("2010-02-04 11:00"): [(9, 2)],
        d("2010-02-05 10:00"): [(10, 1)]}
    assert _ranking(po.postrank(comments, DAY), "post_id", "comments") == {
        d("2010-02-04 00:00"): [(9, 3), (10, 1)], d("2010-02-05 00:00"): [(10, 1)]}
    assert _ranking(po.postrank(comments, WEEK), "post_id", "comments") == {
        d("2010-02-04 00:00"): [(9, 3), (10, 2)]}


def test_top_1_keeps_first_ts_of_whole_window(tables):
    top1 = po.postrank(tables[2], HOUR, k=1).where(F.col("window_start") == utc("2010-02-04 10:00"))
    (row,) = top1.collect()
    assert (row["post_id"], row["first_ts"]) == (10, utc("2010-02-04 10:01"))


def test_userrank_all_modes(tables):
    d = utc
    kept = dedup.dedup_reciprocal(tables[0])
    hourly = activity.hourly_scores(kept, tables[1], tables[2])
    assert _ranking(activity.userrank(hourly), "user_id", "score") == {
        d("2010-02-03 09:00"): [(1, 2)], d("2010-02-03 23:00"): [(3, 1)],
        d("2010-02-04 00:00"): [(4, 1)], d("2010-02-04 09:00"): [(7, 1)],
        d("2010-02-04 10:00"): [(9, 4), (10, 3)], d("2010-02-04 11:00"): [(9, 3)],
        d("2010-02-05 10:00"): [(10, 2), (2, 1)], d("2010-02-05 11:00"): [(5, 1)]}
    day = {d("2010-02-03 00:00"): [(1, 2), (3, 1)],
           d("2010-02-04 00:00"): [(9, 7), (10, 3), (4, 1), (7, 1)],
           d("2010-02-05 00:00"): [(10, 2), (2, 1), (5, 1)]}
    assert _ranking(activity.userrank(activity.rollup_scores(hourly, DAY, SUM)), "user_id", "score") == day
    day[d("2010-02-04 00:00")] = [(9, 5), (10, 3), (4, 1), (7, 1)]
    assert _ranking(activity.userrank(activity.rollup_scores(hourly, DAY, AS_CODED)),
                    "user_id", "score") == day
    week = {d("2010-01-28 00:00"): [(1, 2), (3, 1)],
            d("2010-02-04 00:00"): [(9, 7), (10, 5), (2, 1), (4, 1), (5, 1), (7, 1)]}
    assert _ranking(activity.userrank(activity.rollup_scores(hourly, WEEK, SUM)),
                    "user_id", "score") == week
    week[d("2010-02-04 00:00")] = [(9, 5), (10, 4), (2, 1), (4, 1), (5, 1), (7, 1)]
    assert _ranking(activity.userrank(activity.rollup_scores(hourly, WEEK, AS_CODED)),
                    "user_id", "score") == week


def test_exports_and_reports(tables):
    facts = publish.facts_from_events(dedup.dedup_reciprocal(tables[0]), tables[1], tables[2])
    results = publish.results_from_facts(facts)
    pts = publish.points_from_facts(facts).where(F.col("time_ms").isin(1265187900000, 1265277660000))
    got = {(r["series"], r["time_ms"], r["field"]): (r["value_long"], r["value_str"])
           for r in pts.collect()}
    assert got[("friendships_day", 1265187900000, "count_h09")] == (2, None)
    assert got[("friendships_day", 1265187900000, "count_h23")] == (1, None)
    assert got[("postrank_day", 1265277660000, "9")] == (3, None)
    assert got[("postrank_day", 1265277660000, "10")] == (1, None)
    assert got[("postrank_day_rank", 1265277660000, "rank")] == (None, "{9=3, 10=1}")
    day_lines = publish.histogram_lines(results["friendships_day"], "friendships_day")
    assert "1265187900000 , count_h09 , 2 , count_h23 , 1" in {r["line"] for r in day_lines.collect()}
    rank_lines = publish.ranking_lines(results["postrank_day"], "postrank_day")
    assert "1265277660000 , 9 , 3 , 10 , 1" in {r["line"] for r in rank_lines.collect()}
