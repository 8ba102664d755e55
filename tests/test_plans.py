"""Physical plan shape: pushdown, pruning, early top-k, no Python in batch jobs."""

from __future__ import annotations

import os

import pytest

from socialpulse.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_postrank_prunes_and_limits_early(spark, sf):
    plan = _plan(jobs.postrank_day(spark, sf))
    assert "ReadSchema: struct<ts:timestamp,post_commented:bigint>" in plan
    assert "IsNotNull(post_commented)" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", [
    "dedup_reciprocal_friendships", "friendships_week", "postrank_week", "userrank_day",
    "userrank_week_as_coded", "late_row_audit", "daily_activity_summary", "ingest_comment_log",
])
def test_batch_jobs_stay_in_the_jvm(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan, f"{name} runs Python: {python_node}"


def test_text_columns_not_read_for_scores(spark, sf):
    plan = _plan(jobs.user_scores_hour(spark, sf))
    assert "ReadSchema: struct<ts:timestamp,user_id:bigint>" in plan
    assert "comment:string" not in plan and "post:string" not in plan


def _final_plan(df) -> str:
    """The plan adaptive execution ran (without the initial plan it also prints)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["postrank_day", "userrank_week", "dedup_reciprocal_friendships"])
def test_shared_aggregates_are_computed_once(spark, sf, name):
    plan = _final_plan(getattr(jobs, name)(spark, sf))
    assert "ReusedExchange" in plan


def test_sketch_runs_python_once(spark, sf):
    plan = _final_plan(jobs.approx_postrank_week(spark, sf))
    assert plan.count("MapInPandas") == 1
