"""Which events a zero-slack event-time watermark would drop.

Model: a source's watermark is the largest ts seen so far, advanced after
every row in arrival order (ascending seq). Row r is late for window size S
when end(S-window of r) - 1 ms <= M(r), where M(r) is the largest ts among
rows with a smaller seq.

Plan. Rather than a running maximum over the whole table in seq order (a
global sort into one task), lateness is rewritten per window: r is late
exactly when some row with a smaller seq has ts >= end(w) - 1 ms. So for each
window w let cutoff(w) be the smallest seq among rows with ts >= end(w) - 1 ms
(rows in w's last millisecond, or in any later window); r is late iff
cutoff(w) < seq(r). cutoff is one aggregate per window (partial aggregation,
one row per window) and a suffix minimum over the windows, which number the
time span divided by S whatever the data volume. Rows get their flag by an
equi-join on the window start. The cutoffs are broadcast, so raw rows are never
shuffled by hour: they hold one row per hour of the time span, under a million
rows for a century.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.config import DAY, HOUR, WEEK
from socialpulse.functions.columns import floor_to, size_micros, window_start

FLAG_NAMES = {HOUR: "late_hour", DAY: "late_day", WEEK: "late_week"}


def hourly_cutoffs(rows: DataFrame, sizes: tuple[str, ...] = (HOUR, DAY, WEEK)) -> DataFrame:
    """(hour_start, <flag>_cutoff per size) for every hour that holds a row.

    All sizes are whole hours aligned to the epoch, so one hourly aggregate
    serves them all. For a window W ending at E, the rows at or after E - 1 ms
    are those in W's last millisecond (all in W's last hour) and those in
    later hours. Take the latest hour h of W that holds rows: the hours after
    h are exactly the hours from E on, and h's last-millisecond rows count
    only when h is W's final hour. The hour table is as small as the time
    span, so its window functions are cheap.
    """
    h = F.window("ts", HOUR)
    hourly = rows.groupBy(h.start.alias("hour_start")).agg(
        F.min("seq").alias("min_seq"),
        F.min(F.when(F.col("ts") >= h.end - F.expr("INTERVAL 1 MILLISECOND"), F.col("seq")))
        .alias("last_ms_seq"),
    )
    later = Window.orderBy(F.col("hour_start").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hourly = hourly.withColumn("later_min", F.min("min_seq").over(later))
    out = [F.col("hour_start")]
    for size in sizes:
        start = floor_to("hour_start", size)
        per = Window.partitionBy(start)
        at_latest = F.col("hour_start") == F.max("hour_start").over(per)
        is_final_hour = (F.unix_micros("hour_start") + size_micros(HOUR)
                         == F.unix_micros(start) + size_micros(size))
        here = F.least(F.when(is_final_hour, F.col("last_ms_seq")), F.col("later_min"))
        out.append(F.min(F.when(at_latest, here)).over(per).alias(f"{FLAG_NAMES[size]}_cutoff"))
    return hourly.select(*out)


def with_late_flags(rows: DataFrame, watermark_rows: DataFrame | None = None,
                    sizes: tuple[str, ...] = (HOUR, DAY, WEEK)) -> DataFrame:
    """`rows` plus late_hour / late_day / late_week flags (for the chosen sizes).

    The watermark advances over `watermark_rows` (default: `rows` itself),
    e.g. all comments, while only direct comments are counted.
    """
    source = watermark_rows if watermark_rows is not None else rows
    cutoffs = hourly_cutoffs(source.select("seq", "ts"), sizes)
    tagged = rows.withColumn("_hour", window_start("ts", HOUR))
    joined = tagged.join(F.broadcast(cutoffs.withColumnRenamed("hour_start", "_hour")), "_hour", "left")
    flags = [
        F.coalesce(F.col(f"{FLAG_NAMES[s]}_cutoff") < F.col("seq"), F.lit(False)).alias(FLAG_NAMES[s])
        for s in sizes
    ]
    return joined.select(*rows.columns, *flags)


def with_late_flag(rows: DataFrame, size: str, watermark_rows: DataFrame | None = None,
                   name: str | None = None) -> DataFrame:
    """`rows` plus one boolean late flag for `size` (named `name`)."""
    flagged = with_late_flags(rows, watermark_rows, (size,))
    return flagged.withColumnRenamed(FLAG_NAMES[size], name or FLAG_NAMES[size])


def late_row_audit(rows: DataFrame, source: str) -> DataFrame:
    """One row per distinct seq: late_hour, late_day, late_week.

    Copies share seq and ts, so the distinct rows also drive the watermark;
    both uses read the same shuffle.
    """
    distinct = rows.groupBy("seq").agg(F.min("ts").alias("ts"))
    return with_late_flags(distinct).select(
        F.lit(source).alias("source"), "seq", "ts", "late_hour", "late_day", "late_week"
    )


def merged_window_cutoffs(rows_by_source: dict[str, DataFrame], size: str) -> DataFrame:
    """(window_start, cutoff_seq) under the minimum of several sources' watermarks.

    A merged window closes only when every source has passed it, so a row is
    late when each source already has a row at or past the window's last
    millisecond with a smaller seq; the cutoff is the largest of the
    per-source cutoffs, and null (never late) while any source has none.
    All sources' seq values must share one arrival order.
    """
    names = list(rows_by_source)
    tagged = None
    for name, rows in rows_by_source.items():
        part = rows.select(F.lit(name).alias("source"), "seq", "ts")
        tagged = part if tagged is None else tagged.unionByName(part)
    w = F.window("ts", size)
    last_ms = F.col("ts") >= w.end - F.expr("INTERVAL 1 MILLISECOND")
    aggs = []
    for i, name in enumerate(names):
        mine = F.col("source") == name
        aggs.append(F.min(F.when(mine, F.col("seq"))).alias(f"min_{i}"))
        aggs.append(F.min(F.when(mine & last_ms, F.col("seq"))).alias(f"last_{i}"))
    per_window = tagged.groupBy(w.start.alias("window_start")).agg(*aggs)
    later = Window.orderBy(F.col("window_start").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoffs = [F.least(f"last_{i}", F.min(f"min_{i}").over(later)) for i in range(len(names))]
    all_present = cutoffs[0].isNotNull()
    for c in cutoffs[1:]:
        all_present = all_present & c.isNotNull()
    return per_window.select(
        "window_start", F.when(all_present, F.greatest(*cutoffs)).alias("cutoff_seq")
    )


def drop_late(rows: DataFrame, size: str, cutoffs: DataFrame) -> DataFrame:
    """Rows of `rows` that arrive before their window's cutoff."""
    tagged = rows.withColumn("_ws", window_start("ts", size))
    return tagged.join(F.broadcast(cutoffs.withColumnRenamed("window_start", "_ws")), "_ws", "left").where(
        F.col("cutoff_seq").isNull() | (F.col("cutoff_seq") >= F.col("seq"))
    ).select(*rows.columns)
