"""Incremental publishing that can stop at any point and resume later.

Each run reads only the rows past the saved progress (a seq per table, so the
filter reaches the Parquet scan), filters new friendships against the first
directions of earlier pairs, builds hourly facts for the new rows, merges them
into the stored facts of the weeks they touch, and republishes those windows.

Under the publication's root, a run writes only what it changed:

* state/run=N: the pairs first seen in the run;
* facts/<table>/run=N/week=W: facts of touched weeks; the newest run of a week counts;
* points/series=S/period=P: replaced for touched periods (dynamic partition overwrite);
* progress/run=N: written last, so a run that stopped early does not count and
  is done again from the run before it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from socialpulse.config import DAY, SUM, WEEK
from socialpulse.functions.columns import floor_to
from socialpulse.operators import dedup
from socialpulse.plans import publish
from socialpulse.schemas import POINT_COLUMNS
from socialpulse.sources import tables

EVENT_TABLES = ("friendships", "posts", "comments")
FACT_TABLES = ("friendship_slots", "post_counts", "user_facts")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def last_complete_run(spark: SparkSession, root: str) -> int:
    """Number of the newest run that finished (0: none)."""
    if not _path_exists(spark, f"{root}/progress"):
        return 0
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/progress")
    runs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    numbers = [int(r.getPath().getName().removeprefix("run=")) for r in runs]
    return max((n for n in numbers if _path_exists(spark, f"{root}/progress/run={n}/_SUCCESS")), default=0)


def read_progress(spark: SparkSession, root: str, run: int) -> dict[str, int | None]:
    """Largest processed seq per table after `run` (None: nothing processed)."""
    if run < 1:
        return {t: None for t in EVENT_TABLES}
    rows = spark.read.parquet(f"{root}/progress/run={run}").collect()
    found = {r["table"]: r["max_seq"] for r in rows}
    return {t: found.get(t) for t in EVENT_TABLES}


def _stored(spark: SparkSession, path: str, schema: StructType, run: int) -> DataFrame:
    """Newest version of each week's facts that runs before `run` wrote."""
    layout = StructType([*schema.fields, StructField("run", IntegerType()), StructField("week", DateType())])
    rows = spark.read.schema(layout).parquet(path).where(F.col("run") < run)
    newest = rows.groupBy("week").agg(F.max("run").alias("run"))
    # One row per week of the time span.
    return rows.join(F.broadcast(newest), ["week", "run"], "left_semi").select(*schema.names)


def run_increment(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    run: int | None = None,
    limits: dict[str, int] | None = None,
    mode: str = SUM,
) -> DataFrame:
    """Process the rows that no earlier run processed, up to optional seq limits.

    run is one after the last complete run if not given; run 1 starts the
    publication anew, and the runs after a repeated one must be repeated too.
    Returns the published points.
    """
    run = run or last_complete_run(spark, root) + 1
    limits = limits or {}
    done = read_progress(spark, root, run - 1)
    batches: dict[str, DataFrame] = {}
    for name in EVENT_TABLES:
        rows = tables.read_table(spark, tables_dir, name)
        if done[name] is not None:
            rows = rows.where(F.col("seq") > F.lit(done[name]))
        if limits.get(name) is not None:
            rows = rows.where(F.col("seq") <= F.lit(limits[name]))
        batches[name] = rows

    pairs = dedup.pair_state(batches["friendships"])
    if run > 1:
        layout = StructType([*pairs.schema.fields, StructField("run", IntegerType())])
        known = spark.read.schema(layout).parquet(f"{root}/state").where(F.col("run") < run).drop("run")
        kept, _ = dedup.filter_against_state(batches["friendships"], known)
        pairs = pairs.join(known, ["user_lo", "user_hi"], "left_anti")
    else:
        kept = dedup.dedup_reciprocal(batches["friendships"])
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    new = publish.facts_from_events(kept, batches["posts"], batches["comments"]).persist()
    try:
        pairs.write.mode("overwrite").parquet(f"{root}/state/run={run}")
        touched = _touched(new).persist()
        _write_facts(spark, root, run, new, touched)
        _write_points(spark, root, run, new, touched, mode)
        touched.unpersist()
    finally:
        new.unpersist()
        kept.unpersist()

    progress = None
    for name in EVENT_TABLES:
        part = batches[name].agg(F.max("seq").alias("max_seq")).select(
            F.lit(name).alias("table"),
            F.greatest(F.col("max_seq"), F.lit(done[name]).cast("long")).alias("max_seq"))
        progress = part if progress is None else progress.unionByName(part)
    progress.coalesce(1).write.mode("overwrite").parquet(f"{root}/progress/run={run}")
    return publish.read_points(spark, f"{root}/points")


def _touched(new: publish.HourlyFacts) -> DataFrame:
    """(day, week) of all new facts."""
    hours = new.friendship_slots.select("window_start").unionByName(
        new.post_counts.select("window_start")).unionByName(new.user_facts.select("window_start"))
    return hours.select(
        floor_to("window_start", DAY).alias("day"), floor_to("window_start", WEEK).alias("week")).distinct()


def _write_facts(spark: SparkSession, root: str, run: int, new: publish.HourlyFacts, touched: DataFrame) -> None:
    """Merge new facts into the stored ones of touched weeks, as this run's version."""
    week = floor_to("window_start", WEEK)
    merged = new
    if run > 1:
        weeks = F.broadcast(touched.select("week").distinct())
        stored = [
            _stored(spark, f"{root}/facts/{name}", getattr(new, name).schema, run).join(
                weeks, week == F.col("week"), "left_semi")
            for name in FACT_TABLES
        ]
        merged = publish.merge_facts(publish.HourlyFacts(*stored), new)
    for name in FACT_TABLES:
        rows = getattr(merged, name).withColumn("week", F.to_date(F.date_format(week, "yyyy-MM-dd")))
        rows.write.mode("overwrite").partitionBy("week").parquet(f"{root}/facts/{name}/run={run}")


def _write_points(spark: SparkSession, root: str, run: int, new: publish.HourlyFacts, touched: DataFrame,
                  mode: str) -> None:
    """Publish the windows that new facts touch, from this run's facts."""
    facts = publish.HourlyFacts(*[
        spark.read.schema(getattr(new, name).schema).parquet(f"{root}/facts/{name}/run={run}").select(
            *getattr(new, name).columns)
        for name in FACT_TABLES
    ])
    pts = publish.points_from_facts(facts, mode, with_window=True)
    weekly = F.col("series").contains("week")
    period = F.when(weekly, floor_to("window_start", WEEK)).otherwise(floor_to("window_start", DAY))
    affected = touched.select(F.col("day").alias("period_start")).unionByName(
        touched.select(F.col("week").alias("period_start"))).distinct()
    pts = pts.withColumn("period_start", period).join(F.broadcast(affected), "period_start", "left_semi")
    writer = pts.select(*POINT_COLUMNS, F.date_format("period_start", "yyyy-MM-dd").alias("period")
                        ).write.mode("overwrite").partitionBy("series", "period")
    writer.option("partitionOverwriteMode", "static" if run == 1 else "dynamic").parquet(f"{root}/points")
