"""Jobs that write their results also work on event tables without rows."""

from __future__ import annotations

import pytest

from socialpulse import schemas
from socialpulse.plans import jobs


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", [
    "publish_friendship_series", "resume_publish_after_stop", "incremental_dedup_merge", "upsert_series_points",
    "publish_from_logs", "series_corrections", "readable_rankings", "post_discussions", "user_influence",
])
def test_job_returns_no_rows(spark, empty_tables, name):
    assert getattr(jobs, name)(spark, empty_tables).count() == 0
