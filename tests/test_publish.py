"""Publishing: reruns replace output, the upsert store, resumable runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from socialpulse.operators import dedup
from socialpulse.plans import jobs, publish
from socialpulse.schemas import POINTS

from tests.helpers import same_rows


def test_rerun_replaces_points(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    first = jobs.publish_postrank_series(spark, sf).toPandas()
    again = jobs.publish_postrank_series(spark, sf).toPandas()
    assert len(first) > 0 and same_rows(first, again)
    assert again.groupby(["series", "time_ms", "field"]).size().max() == 1


def test_upsert_store(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    store = jobs.upsert_series_points(spark, sf).toPandas()
    full = jobs.publish_all_series(spark, sf).toPandas()
    key = ["series", "time_ms", "field"]
    assert store.groupby(key).size().max() == 1
    merged = store.merge(full, on=key, how="left", suffixes=("", "_full"), indicator=True)
    # Every point of the full run is in the store with the full run's values.
    both = merged[merged["_merge"] == "both"]
    assert len(both) == len(full)
    assert (both["value_long"].fillna(-1) == both["value_long_full"].fillna(-1)).all()
    # What remains are exactly the points that only the backfill run produces.
    friendships, posts, comments = (
        spark.read.parquet(f"{sf}/{t}.parquet").where("ts < timestamp '2010-02-20 12:00:00Z'")
        for t in ("friendships", "posts", "comments"))
    facts = publish.facts_from_events(dedup.dedup_reciprocal(friendships), posts, comments)
    backfill = publish.points_from_facts(facts).toPandas()
    left = backfill.merge(full[key], on=key, how="left", indicator=True).query("_merge == 'left_only'")
    assert len(left) > 0 and same_rows(left[backfill.columns], merged[merged["_merge"] == "left_only"][store.columns])


def test_resume_equals_one_full_run_and_rerun_is_stable(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    full = jobs.publish_all_series(spark, sf).toPandas()
    resumed = jobs.resume_publish_after_stop(spark, sf).toPandas()
    assert same_rows(full, resumed)
    again = jobs.resume_publish_after_stop(spark, sf).toPandas()
    assert same_rows(resumed, again)


def test_incremental_state_equals_full_state(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "sf0.001")
    jobs.incremental_dedup_merge(spark, sf)
    from socialpulse.config import job_dir

    state2 = spark.read.parquet(f"{job_dir(spark, 'incremental_dedup_merge', sf)}/state/version=2")
    full = jobs.dedup_pair_state(spark, sf)
    assert same_rows(state2.toPandas(), full.toPandas())


def test_late_dropped_rankings_drop_only_late_rows(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    late = jobs.userrank_hour_late_dropped(spark, sf)
    full = jobs.userrank_hour(spark, sf)
    assert late.count() > 0
    # Scores can only shrink when rows are left out.
    joined = late.join(full.select("window_start", "user_id", F.col("score").alias("full")),
                       ["window_start", "user_id"], "left")
    assert joined.where(F.col("full").isNotNull() & (F.col("score") > F.col("full"))).count() == 0


def test_resume_rewrites_only_touched_windows(spark, tmp_path, monkeypatch):
    """Made-up events in two weeks; run 2 adds rows to the second week only."""
    import datetime
    import glob

    from socialpulse import schemas
    from socialpulse.plans import incremental

    week_a, week_b = datetime.datetime(2010, 2, 5, 10), datetime.datetime(2010, 2, 12, 10)
    tables_dir = str(tmp_path / "tables")
    friendships = [(i, week_a + datetime.timedelta(minutes=i), i, i + 100, 10) for i in range(1, 6)]
    friendships += [(i, week_b + datetime.timedelta(minutes=i), i, i + 100, 10) for i in range(6, 11)]
    posts = [(i, week_a + datetime.timedelta(minutes=i), 500 + i, i, "p", "u") for i in range(1, 4)]
    posts += [(i, week_b + datetime.timedelta(minutes=i), 500 + i, i, "p", "u") for i in range(6, 9)]
    comments = [(i, week_a + datetime.timedelta(minutes=i), 900 + i, i, "c", "u", None, 501)
                for i in range(1, 5)]
    comments += [(i, week_b + datetime.timedelta(minutes=i), 900 + i, i, "c", "u", None, 507)
                 for i in range(6, 10)]
    for name, rows in (("friendships", friendships), ("posts", posts), ("comments", comments)):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tables_dir}/{name}.parquet")
    root = str(tmp_path / "run")
    incremental.run_increment(spark, tables_dir, root, 1, {t: 5 for t in incremental.EVENT_TABLES})
    before = {f: open(f, "rb").read() for f in glob.glob(f"{root}/points/*/period=2010-02-04/*.parquet")}
    week_a_files = set(glob.glob(f"{root}/points/*/period=2010-02-0[45]/*.parquet"))
    # A run that stops before its points are written is done again by the next one.
    with monkeypatch.context() as broken:
        broken.setattr(incremental, "_write_points", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.run_increment(spark, tables_dir, root)
    assert incremental.last_complete_run(spark, root) == 1
    out = incremental.run_increment(spark, tables_dir, root)
    assert incremental.last_complete_run(spark, root) == 2
    weeks = {f.split("/")[-1] for f in glob.glob(f"{root}/facts/*/run=2/week=*")}
    assert weeks == {"week=2010-02-11"}
    assert week_a_files == set(glob.glob(f"{root}/points/*/period=2010-02-0[45]/*.parquet"))
    assert all(open(f, "rb").read() == data for f, data in before.items())
    assert glob.glob(f"{root}/points/*/period=2010-02-11/*.parquet")
    full = jobs.publish_all_series(spark, tables_dir).toPandas()
    assert same_rows(out.toPandas(), full)


def test_incremental_rerun_is_stable(spark, data_dir):
    from socialpulse.config import job_dir

    sf = os.path.join(data_dir, "sf0.001")
    first = jobs.incremental_dedup_merge(spark, sf).toPandas()
    root = job_dir(spark, "incremental_dedup_merge", sf)
    state = spark.read.parquet(f"{root}/state/version=2").toPandas()
    again = jobs.incremental_dedup_merge(spark, sf).toPandas()
    assert same_rows(first, again)
    assert same_rows(state, spark.read.parquet(f"{root}/state/version=2").toPandas())


def test_jobs_over_other_tables_stay_readable(spark, tmp_path):
    """Lines are made up; the second folder's log is empty."""
    results = []
    for name, lines in (("one", [(1, "2010-02-05T11:00:00.000Z|1|2")]), ("two", [])):
        frame = spark.createDataFrame(lines, "line_no long, value string")
        frame.write.parquet(f"{tmp_path}/{name}/friendship_lines.parquet")
        results.append(jobs.ingest_friendship_log(spark, f"{tmp_path}/{name}"))
    assert [r.count() for r in results] == [1, 0]


def test_each_ranking_is_computed_once_for_its_points_and_companions(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    events = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("friendships", "posts", "comments"))
    plan = publish.points_from_facts(publish.facts_from_events(*events))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("Window [row_number()") == 2  # posts and users


def test_a_merge_computes_the_new_points_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def look(value):
        seen.add(1)
        return value

    store = str(tmp_path / "store")
    old = spark.createDataFrame([("a", 1, "x", 1, None), ("a", 1, "y", 2, None)], POINTS)
    publish.upsert_points(spark, store, old, 1)
    new = spark.createDataFrame([("a", 1, "x", 5, None), ("a", 2, "x", 6, None)], POINTS).withColumn(
        "field", F.udf(look, "string").asNondeterministic()("field"))
    merged = publish.upsert_points(spark, store, new, 2)
    got = {(r["series"], r["time_ms"], r["field"]): r["value_long"] for r in merged.collect()}
    assert got == {("a", 1, "x"): 5, ("a", 1, "y"): 2, ("a", 2, "x"): 6}
    assert seen.value == 2
