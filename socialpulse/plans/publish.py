"""Publish the nine results as fifteen time-series, from mergeable hourly facts.

One pass over each input table builds three small fact tables keyed by hour:

* friendship slots: (hour, local_hour) -> kept friendships, first arrival
* post counts: (hour, post_id) -> direct comments, earliest time
* user facts: (hour, user_id) -> friendships started, posts, comments, firsts

Every daily and weekly result rolls up from these, so the raw tables are read
once however many series are published, and two fact tables for different
batches merge by re-aggregating them (see `merge_facts`), which is what the
incremental and resumable jobs rely on.

Series: friendships_day, friendships_week, friendships_all (60-minute
windows), postrank_{hour,day,week}, userrank_{hour,day,week} and a `_rank`
companion for each ranking. A point is (series, time_ms, field, value_long,
value_str), where time_ms is the result's first_ts in epoch milliseconds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.config import AS_CODED, DAY, HOUR, SUM, TOP_K, WEEK
from socialpulse.functions.columns import epoch_ms, floor_to, size_micros, window_start
from socialpulse.operators import activity, dedup
from socialpulse.operators import friendships as fr
from socialpulse.operators import posts as po
from socialpulse.operators.ranking import ranking_entries, top_k_per_window
from socialpulse.schemas import POINT_COLUMNS, POINTS

FRIENDSHIP_SERIES = ("friendships_day", "friendships_week", "friendships_all")
RANKING_SERIES = ("postrank_hour", "postrank_day", "postrank_week",
                  "userrank_hour", "userrank_day", "userrank_week")
ALL_SERIES = FRIENDSHIP_SERIES + RANKING_SERIES + tuple(f"{s}_rank" for s in RANKING_SERIES)


@dataclass
class HourlyFacts:
    friendship_slots: DataFrame
    post_counts: DataFrame
    user_facts: DataFrame

    def persist(self) -> "HourlyFacts":
        for df in (self.friendship_slots, self.post_counts, self.user_facts):
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        for df in (self.friendship_slots, self.post_counts, self.user_facts):
            df.unpersist()

    def write(self, path: str, mode: str = "errorifexists") -> None:
        self.friendship_slots.write.mode(mode).parquet(f"{path}/friendship_slots")
        self.post_counts.write.mode(mode).parquet(f"{path}/post_counts")
        self.user_facts.write.mode(mode).parquet(f"{path}/user_facts")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "HourlyFacts":
        return cls(spark.read.parquet(f"{path}/friendship_slots"),
                   spark.read.parquet(f"{path}/post_counts"),
                   spark.read.parquet(f"{path}/user_facts"))


def facts_from_events(kept: DataFrame | None, posts: DataFrame | None,
                      comments: DataFrame | None) -> HourlyFacts:
    """Hourly facts of kept friendships, posts and comments (any may be None)."""
    spark = next(t for t in (kept, posts, comments) if t is not None).sparkSession
    slots = (fr.slot_counts(kept, HOUR) if kept is not None
             else spark.createDataFrame([], "window_start timestamp, local_hour int, "
                                            "friendships long, first_seq long, first_ts timestamp"))
    counts = (po.post_counts(comments, HOUR) if comments is not None
              else spark.createDataFrame([], "window_start timestamp, post_id long, "
                                             "comments long, first_ts timestamp"))
    users = activity.hourly_facts(kept, posts, comments)
    return HourlyFacts(slots, counts, users)


def merge_slot_rows(slots: DataFrame, size: str) -> DataFrame:
    """Sum slot rows into windows of `size`, keeping the first arrival."""
    return slots.groupBy(window_start("window_start", size).alias("window_start"), "local_hour").agg(
        F.sum("friendships").alias("friendships"),
        F.min("first_seq").alias("first_seq"),
        F.min_by("first_ts", "first_seq").alias("first_ts"),
    )


def merge_user_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("window_start", "user_id").agg(
        F.sum("friendships").alias("friendships"),
        F.sum("posts").alias("posts"),
        F.sum("comments").alias("comments"),
        F.min("friendship_first_seq").alias("friendship_first_seq"),
        F.min_by("friendship_first_ts", "friendship_first_seq").alias("friendship_first_ts"),
        F.min("content_first_ts").alias("content_first_ts"),
    )


def merge_facts(a: HourlyFacts, b: HourlyFacts) -> HourlyFacts:
    """Facts of two disjoint batches of rows, merged."""
    return HourlyFacts(
        merge_slot_rows(a.friendship_slots.unionByName(b.friendship_slots), HOUR),
        po.rollup_post_counts(a.post_counts.unionByName(b.post_counts), HOUR),
        merge_user_facts(a.user_facts.unionByName(b.user_facts)),
    )


def results_from_facts(facts: HourlyFacts, mode: str = SUM, k: int = TOP_K) -> dict[str, DataFrame]:
    """The nine published results, keyed by series name.

    `mode` applies to the weekly friendship histogram and to the daily and
    weekly user scores ("sum" or "as_coded").
    """
    day_slots = merge_slot_rows(facts.friendship_slots, DAY)
    hourly_scores = activity.scores_from_facts(facts.user_facts)
    return {
        "friendships_all": fr.histogram_from_slots(facts.friendship_slots),
        "friendships_day": fr.histogram_from_slots(day_slots),
        "friendships_week": fr.rollup_slots(day_slots, WEEK, mode),
        "postrank_hour": po.postrank_from_counts(facts.post_counts, k),
        "postrank_day": po.postrank_from_counts(po.rollup_post_counts(facts.post_counts, DAY), k),
        "postrank_week": po.postrank_from_counts(po.rollup_post_counts(facts.post_counts, WEEK), k),
        "userrank_hour": activity.userrank(hourly_scores, k),
        "userrank_day": activity.userrank(activity.rollup_scores(hourly_scores, DAY, mode), k),
        "userrank_week": activity.userrank(activity.rollup_scores(hourly_scores, WEEK, mode), k),
    }


def _ranking_columns(series: str) -> tuple[str, str]:
    return ("post_id", "comments") if series.startswith("postrank") else ("user_id", "score")


def _series(series: str | Column) -> Column:
    return F.lit(series) if isinstance(series, str) else series


def histogram_points(histogram: DataFrame, series: str | Column) -> DataFrame:
    """One point per histogram row: field = hour slot label, value = count."""
    return histogram.select(
        "window_start",
        _series(series).alias("series"),
        epoch_ms("first_ts").alias("time_ms"),
        F.col("hour_label").alias("field"),
        F.col("friendships").cast("long").alias("value_long"),
        F.lit(None).cast("string").alias("value_str"),
    )


def ranking_points(ranking: DataFrame, series: str | Column, id_col: str | None = None,
                   value_col: str | None = None) -> DataFrame:
    """One point per ranked row: field = id as text, value = count or score."""
    if id_col is None:
        id_col, value_col = _ranking_columns(series)
    return ranking.select(
        "window_start",
        _series(series).alias("series"),
        epoch_ms("first_ts").alias("time_ms"),
        F.col(id_col).cast("string").alias("field"),
        F.col(value_col).cast("long").alias("value_long"),
        F.lit(None).cast("string").alias("value_str"),
    )


def _entries_text() -> Column:
    """A window's ranking entries as '{id=n, id=n}'."""
    return F.concat(
        F.lit("{"),
        F.array_join(F.transform("entries", lambda e: F.concat(
            e["id"].cast("string"), F.lit("="), e["n"].cast("string"))), ", "),
        F.lit("}"),
    )


def rank_summary_points(ranking: DataFrame, series: str | Column, id_col: str | None = None,
                        value_col: str | None = None,
                        keys: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """One `<series>_rank` point per window holding '{id=n, id=n}' in rank order."""
    if id_col is None:
        id_col, value_col = _ranking_columns(series)
    per_window = ranking.withColumn("_series", _series(series)).groupBy(
        *keys, "first_ts", "_series"
    ).agg(ranking_entries(ranking, id_col, value_col).alias("entries"))
    return per_window.select(
        "window_start",
        F.concat(F.col("_series"), F.lit("_rank")).alias("series"),
        epoch_ms("first_ts").alias("time_ms"),
        F.lit("rank").alias("field"),
        F.lit(None).cast("long").alias("value_long"),
        _entries_text().alias("value_str"),
    )


def points(results: dict[str, DataFrame], series: tuple[str, ...] = ALL_SERIES,
           with_window: bool = False) -> DataFrame:
    """The points of the chosen series (names from ALL_SERIES).

    with_window=True also keeps each point's window_start.
    """
    parts = []
    for name in series:
        if name in FRIENDSHIP_SERIES:
            parts.append(histogram_points(results[name], name))
        elif name in RANKING_SERIES:
            parts.append(ranking_points(results[name], name))
        elif name.endswith("_rank") and name[: -len("_rank")] in RANKING_SERIES:
            base = name[: -len("_rank")]
            parts.append(rank_summary_points(results[base], base))
        else:
            raise ValueError(f"unknown series {name!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*POINT_COLUMNS, *(["window_start"] if with_window else []))


def _at_sizes(hourly: DataFrame, sizes: tuple[str, ...]) -> DataFrame:
    """Each hourly row once per window size (window_size, window_start); the
    hour itself stays as part_start."""
    cols = [c for c in hourly.columns if c != "window_start"]
    windows = F.array(*[
        F.struct(F.lit(size).alias("window_size"), floor_to("window_start", size).alias("start"))
        for size in sizes
    ])
    return hourly.select(
        *cols, F.col("window_start").alias("part_start"), F.explode(windows).alias("_w")
    ).select(*cols, "part_start", F.col("_w.window_size").alias("window_size"),
             F.col("_w.start").alias("window_start"))


def _named(names: dict[str, str]) -> Column:
    expr = None
    for size, name in names.items():
        cond = F.col("window_size") == size
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _ranking_points_of_sizes(ranking: DataFrame, names: dict[str, str], wanted: set[str],
                             id_col: str, value_col: str) -> DataFrame:
    """Points and rank companions of a ranking that holds several sizes.

    Both come from one row per window, so that the ranking is computed once.
    """
    per_window = ranking.groupBy("window_size", "window_start", "first_ts").agg(
        ranking_entries(ranking, id_col, value_col).alias("entries"))

    def point(series: Column, field: Column, number: Column, text: Column) -> Column:
        return F.struct(series.alias("series"), field.cast("string").alias("field"),
                        number.cast("long").alias("value_long"), text.cast("string").alias("value_str"))

    ranked = F.transform("entries", lambda e: point(_named(names), e["id"], e["n"], F.lit(None)))
    summary = point(F.concat(_named(names), F.lit("_rank")), F.lit("rank"), F.lit(None), _entries_text())
    return per_window.select(
        "window_start", epoch_ms("first_ts").alias("time_ms"), F.explode(F.concat(ranked, F.array(summary))).alias("p")
    ).select("window_start", "p.series", "time_ms", "p.field", "p.value_long", "p.value_str").where(
        F.col("series").isin(*wanted))


def points_from_facts(facts: HourlyFacts, mode: str = SUM, series: tuple[str, ...] = ALL_SERIES,
                      k: int = TOP_K, with_window: bool = False) -> DataFrame:
    """The points of the chosen series, straight from hourly facts.

    Every window size of a question is one pipeline: each hourly fact row is
    expanded to its hour, day and week windows, aggregated and ranked with
    (window_size, window_start) as the window key, and the series name comes
    from the size. So the facts are read once per question and each question
    costs one aggregate and one ranking shuffle, whatever the number of sizes.
    The weekly friendship histogram is built from daily slots, as published.
    """
    wanted = set(series)
    unknown = wanted - set(ALL_SERIES)
    if unknown:
        raise ValueError(f"unknown series {sorted(unknown)}")
    keys = ("window_size", "window_start")
    parts: list[DataFrame] = []

    hist_names = {s: n for s, n in (("60 minutes", "friendships_all"), (DAY, "friendships_day"))
                  if n in wanted}
    if hist_names:
        slots = _at_sizes(facts.friendship_slots, tuple(hist_names)).groupBy(*keys, "local_hour").agg(
            F.sum("friendships").alias("friendships"),
            F.min("first_seq").alias("first_seq"),
            F.min_by("first_ts", "first_seq").alias("first_ts"),
        )
        hist = fr.histogram_from_slots(slots, keys)
        parts.append(histogram_points(hist, _named(hist_names)))
    if "friendships_week" in wanted:
        weekly = fr.rollup_slots(merge_slot_rows(facts.friendship_slots, DAY), WEEK, mode)
        parts.append(histogram_points(weekly, "friendships_week"))

    sizes = {HOUR: "hour", DAY: "day", WEEK: "week"}
    post_names = {s: f"postrank_{n}" for s, n in sizes.items()
                  if f"postrank_{n}" in wanted or f"postrank_{n}_rank" in wanted}
    if post_names:
        counts = _at_sizes(facts.post_counts, tuple(post_names)).groupBy(*keys, "post_id").agg(
            F.sum("comments").alias("comments"), F.min("first_ts").alias("first_ts"))
        ranking = top_k_per_window(counts, "post_id", "comments", k, keys=keys)
        parts.append(_ranking_points_of_sizes(ranking, post_names, wanted, "post_id", "comments"))

    user_names = {s: f"userrank_{n}" for s, n in sizes.items()
                  if f"userrank_{n}" in wanted or f"userrank_{n}_rank" in wanted}
    if user_names:
        hourly = activity.scores_from_facts(facts.user_facts)
        if mode == SUM:
            value = F.sum("score")
        elif mode == AS_CODED:
            # For an hour window this is the hour's own score.
            value = F.min_by("score", "part_start") + F.count(F.lit(1)) - 1
        else:
            raise ValueError(f"unknown roll-up mode {mode!r}")
        scores = _at_sizes(hourly, tuple(user_names)).groupBy(*keys, "user_id").agg(
            value.cast("long").alias("score"), F.min("first_ts").alias("first_ts"))
        ranking = top_k_per_window(scores, "user_id", "score", k, keys=keys)
        parts.append(_ranking_points_of_sizes(ranking, user_names, wanted, "user_id", "score"))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*POINT_COLUMNS, *(["window_start"] if with_window else []))


def window_firsts(facts: HourlyFacts) -> DataFrame:
    """(series, window_start, first_ts): the time stamped on each window of the nine results.

    Friendship windows take the first arrival (weeks: of their earliest day),
    rankings the earliest event.
    """
    sizes = {HOUR: "hour", DAY: "day", WEEK: "week"}

    def firsts(hourly: DataFrame, name: str, first: Column) -> DataFrame:
        series = {size: f"{name}_{label}" for size, label in sizes.items()}
        return _at_sizes(hourly, tuple(sizes)).groupBy("window_size", "window_start").agg(
            first.alias("first_ts")).select(_named(series).alias("series"), "window_start", "first_ts")

    day = F.when(F.col("window_size") == WEEK, floor_to("part_start", DAY))
    users = activity.scores_from_facts(facts.user_facts)
    return (
        firsts(facts.friendship_slots, "friendships", F.min_by("first_ts", F.struct(day, F.col("first_seq"))))
        .unionByName(firsts(facts.post_counts, "postrank", F.min("first_ts")))
        .unionByName(firsts(users, "userrank", F.min("first_ts")))
    )


def write_points(points_df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write points partitioned by series (mode "overwrite" replaces a rerun's output)."""
    points_df.write.mode(mode).partitionBy("series").parquet(path)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Written points; without any, a partitioned table has no files, so the schema is given."""
    return spark.read.schema(POINTS).parquet(path).select(*POINT_COLUMNS)


def upsert_points(spark: SparkSession, store: str, new_points: DataFrame, version: int) -> DataFrame:
    """Merge points into a point store and write it as `version`.

    A point with the same (series, time_ms, field) replaces the stored one;
    stored points the new run does not produce stay. Each version is written
    from the previous one, so rerunning a version reproduces it exactly.
    """
    key = ["series", "time_ms", "field"]
    previous = f"{store}/version={version - 1}"
    merged = new_points
    if version > 1:
        # The merge reads the new points twice, which are few beside what they are made from.
        new_points = new_points.persist(StorageLevel.MEMORY_AND_DISK)
        old = read_points(spark, previous)
        merged = new_points.unionByName(old.join(new_points.select(*key), key, "left_anti"))
    target = f"{store}/version={version}"
    # Each version folder belongs to the store; rerunning a version rewrites it.
    write_points(merged, target, "overwrite")
    if version > 1:
        new_points.unpersist()
    return read_points(spark, target)


def corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """The changes that turn one set of points into another.

    Points are matched by (series, time_ms, field). action is 'change', 'add' or
    'remove'; equal points give no row.
    """
    key = ["series", "time_ms", "field"]
    values = F.struct("value_long", "value_str")
    both = old.select(*key, values.alias("old")).join(new.select(*key, values.alias("new")), key, "full_outer")
    action = (F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "remove").otherwise("change"))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *key,
        action.alias("action"),
        F.col("old.value_long").alias("old_long"),
        F.col("new.value_long").alias("new_long"),
        F.col("old.value_str").alias("old_str"),
        F.col("new.value_str").alias("new_str"),
    )


def readable_rankings(results: dict[str, DataFrame]) -> DataFrame:
    """All six rankings as one table: series, window_start, rank, id, score."""
    parts = []
    for series in RANKING_SERIES:
        id_col, value_col = _ranking_columns(series)
        parts.append(results[series].select(
            F.lit(series).alias("series"), "window_start", F.col("rank").cast("int").alias("rank"),
            F.col(id_col).alias("id"), F.col(value_col).cast("long").alias("score")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_previous_rank(rankings: DataFrame) -> DataFrame:
    """Add previous_rank: the same id's rank one window earlier, null if it had none."""
    micros = {f"{kind}_{name}": size_micros(size)
              for kind in ("postrank", "userrank") for name, size in (("hour", HOUR), ("day", DAY), ("week", WEEK))}
    length = F.element_at(F.create_map(*[F.lit(v) for pair in micros.items() for v in pair]), F.col("series"))
    earlier = rankings.select(
        "series", "id", F.timestamp_micros(F.unix_micros("window_start") + length).alias("window_start"),
        F.col("rank").alias("previous_rank"))
    return rankings.join(earlier, ["series", "id", "window_start"], "left")


# --- text reports -------------------------------------------------------------


def histogram_lines(histogram: DataFrame, series: str) -> DataFrame:
    """'time_ms , count_hHH , n , ...' per window, slots in ascending order."""
    per_window = histogram.groupBy("window_start", "first_ts").agg(
        F.array_sort(F.collect_list(F.struct("hour_label", "friendships"))).alias("slots")
    )
    body = F.array_join(F.transform("slots", lambda e: F.concat_ws(
        " , ", e["hour_label"], e["friendships"].cast("string"))), " , ")
    return per_window.select(
        F.lit(series).alias("series"),
        epoch_ms("first_ts").alias("time_ms"),
        F.concat_ws(" , ", epoch_ms("first_ts").cast("string"), body).alias("line"),
    )


def ranking_lines(ranking: DataFrame, series: str) -> DataFrame:
    """'time_ms , id , n , ...' per window, in rank order."""
    id_col, value_col = _ranking_columns(series)
    per_window = ranking.groupBy("window_start", "first_ts").agg(
        ranking_entries(ranking, id_col, value_col).alias("entries")
    )
    body = F.array_join(F.transform("entries", lambda e: F.concat_ws(
        " , ", e["id"].cast("string"), e["n"].cast("string"))), " , ")
    return per_window.select(
        F.lit(series).alias("series"),
        epoch_ms("first_ts").alias("time_ms"),
        F.concat_ws(" , ", epoch_ms("first_ts").cast("string"), body).alias("line"),
    )


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write report lines as text files, one folder per series."""
    lines.select("series", "line").write.mode(mode).partitionBy("series").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(series, time_ms, line) of a written report; each line starts with its time."""
    lines = spark.read.schema("value string, series string").text(path)
    time_ms = F.split_part("value", F.lit(" , "), F.lit(1)).cast("long")
    return lines.select("series", time_ms.alias("time_ms"), F.col("value").alias("line"))
