"""Every job with reference SQL returns the same multiset as DuckDB does."""

from __future__ import annotations

import os

import duckdb
import pytest

from socialpulse.plans import jobs
from socialpulse.plans import reference_sql as sql
from tests.helpers import same_rows

TABLES = ["friendships", "posts", "comments", "friendship_lines", "post_lines",
          "comment_lines", "topic_messages"]

NAMES = [
    "dedup_reciprocal_friendships", "dedup_audit", "reciprocity_daily_stats", "dedup_pair_state",
    "incremental_dedup_merge", "friendships_hour", "friendships_day", "friendships_week",
    "friendships_week_as_coded", "friendships_all_time", "friendship_interactions",
    "user_friendship_counts", "direct_comments", "post_comment_counts", "postrank_hour",
    "postrank_day", "postrank_week", "user_content_counts", "user_scores_hour",
    "user_activity_breakdown_hour", "user_scores_day", "user_scores_day_as_coded",
    "user_scores_week", "user_scores_week_as_coded", "userrank_hour", "userrank_day",
    "userrank_day_as_coded", "userrank_week", "userrank_week_as_coded", "daily_activity_summary",
    "ingest_friendship_log", "ingest_post_log", "ingest_comment_log", "scan_event_lines",
    "ingest_error_summary", "late_row_audit", "postrank_hour_late_dropped",
    "postrank_day_late_dropped", "friendships_hour_late_dropped", "comment_thread_roots",
    "window_first_event", "export_friendship_points", "export_post_rank_points",
    "export_user_rank_points", "export_rank_summary_points", "publish_all_series",
    "publish_all_series_as_coded", "publish_friendship_series", "publish_postrank_series",
    "publish_userrank_series", "publish_from_logs", "report_friendship_lines",
    "report_rank_lines", "resume_publish_after_stop", "follower_counts_day", "post_replay_audit",
    "post_discussions", "user_display_names", "user_retention_week", "readable_rankings", "series_corrections",
]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, name):
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = _duck(folder).sql(getattr(sql, f"{name.upper()}_SQL")).df()
    assert same_rows(got, want), f"{name}: spark {len(got)} rows, reference {len(want)} rows"
