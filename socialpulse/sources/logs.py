"""Parse raw pipe-delimited event logs into typed rows, quarantining bad lines.

A line is split on '|' keeping empty fields; surplus fields are ignored and
too few make the line bad. Fields are taken by position, so a '|' inside text
shifts later fields undetected (the format has no quoting). Field 1 is the
event time: yyyy-MM-dd'T'HH:mm:ss.SSS in the writer's local time plus an
offset spelled Z, +hh or +hhmm; it must be a real date with hour 00-23, and
the stored ts is the UTC instant. The writer's local hour is kept as written.
Ids are an optional sign and digits within 64-bit range; nothing else (no
space, '.', or carriage return). Parent ids of comments are null when the
field is exactly empty. Text fields are kept exactly as written.

Everything is built-in column expressions: one projection per line, no
Python on the executors. Default CSV parsing is not used because an opening
quote would swallow delimiters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shape of the event-time field: millisecond fraction and an offset of
# Z, +hh or +hhmm (either sign). \z anchors at the very end, so a trailing
# carriage return fails the check.
TS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}(\d{2})?)\z"
TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
ID_SHAPE = r"^[+-]?\d+\z"


@dataclass(frozen=True)
class LogFormat:
    """Field layout of one event log."""

    source: str
    # (name, kind) in file order; kind is "ts", "id", "parent" or "text".
    fields: tuple[tuple[str, str], ...]
    # Typed output columns, in order, after line_no.
    columns: tuple[str, ...]

    @property
    def min_fields(self) -> int:
        return len(self.fields)


FRIENDSHIP_LOG = LogFormat(
    "friendships",
    (("ts", "ts"), ("following_user", "id"), ("followed_user", "id")),
    ("ts", "following_user", "followed_user", "local_hour"),
)
POST_LOG = LogFormat(
    "posts",
    (("ts", "ts"), ("post_id", "id"), ("user_id", "id"), ("post", "text"), ("user_name", "text")),
    ("ts", "post_id", "user_id", "post", "user_name"),
)
COMMENT_LOG = LogFormat(
    "comments",
    (
        ("ts", "ts"),
        ("comment_id", "id"),
        ("user_id", "id"),
        ("comment", "text"),
        ("user_name", "text"),
        ("comment_replied", "parent"),
        ("post_commented", "parent"),
    ),
    ("ts", "comment_id", "user_id", "comment", "user_name", "comment_replied", "post_commented"),
)
FORMATS = {f.source: f for f in (FRIENDSHIP_LOG, POST_LOG, COMMENT_LOG)}
LINE_TABLES = {"friendships": "friendship_lines", "posts": "post_lines", "comments": "comment_lines"}


def _id_value(field: Column) -> tuple[Column, Column]:
    """(value, ok) of an id field: shape check, then a range-checked cast."""
    value = F.when(field.rlike(ID_SHAPE), field.try_cast("bigint"))
    return value, value.isNotNull()


def parse_columns(value: Column, fmt: LogFormat) -> tuple[dict[str, Column], Column]:
    """Typed column expressions for one line, and the reason it is bad (or null).

    The reason names the first failed check, in field order.
    """
    parts = F.split(value, r"\|", -1)
    field = {name: F.get(parts, i) for i, (name, _) in enumerate(fmt.fields)}
    cols: dict[str, Column] = {}
    checks: list[tuple[Column, str]] = [
        (value == "", "blank_line"),
        (F.size(parts) < fmt.min_fields, "too_few_fields"),
    ]
    for name, kind in fmt.fields:
        raw = field[name]
        if kind == "ts":
            shaped = raw.rlike(TS_SHAPE)
            ts = F.when(shaped, F.try_to_timestamp(raw, F.lit(TS_PATTERN)))
            checks.append((~shaped, "bad_timestamp_format"))
            checks.append((ts.isNull(), "invalid_timestamp"))
            cols["ts"] = ts
            cols["local_hour"] = F.when(shaped, F.substring(raw, 12, 2).try_cast("int"))
        elif kind == "id":
            v, ok = _id_value(raw)
            checks.append((~ok, f"bad_{name}"))
            cols[name] = v
        elif kind == "parent":
            v, ok = _id_value(raw)
            checks.append((~((raw == "") | ok), f"bad_{name}"))
            cols[name] = v
        else:
            cols[name] = raw
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return cols, reason


def parse_lines(lines: DataFrame, fmt: LogFormat, on_error: str = "quarantine") -> DataFrame:
    """Every line with its typed columns and `reason` (null for good lines).

    on_error="fail" stops the job at the first bad line met, as a job that
    trusts its input would; "quarantine" keeps bad lines for `bad_lines`.
    """
    cols, reason = parse_columns(F.col("value"), fmt)
    if on_error == "fail":
        # The reason itself raises, so whatever reads it (a filter for good
        # rows included) stops at the first bad line.
        reason = F.when(
            reason.isNotNull(),
            F.raise_error(F.concat(F.lit(f"malformed {fmt.source} line "),
                                   F.col("line_no").cast("string"), F.lit(": "), reason)),
        ).cast("string")
    elif on_error != "quarantine":
        raise ValueError(f"unknown on_error mode {on_error!r}")
    return lines.select(
        F.col("line_no"),
        *[cols[c].alias(c) for c in fmt.columns],
        F.col("value"),
        reason.alias("reason"),
    )


def good_rows(parsed: DataFrame, fmt: LogFormat) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_no", *fmt.columns)


def bad_rows(parsed: DataFrame, fmt: LogFormat) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(fmt.source).alias("source"), "line_no", "value", "reason"
    )


def ingest_log(lines: DataFrame, source: str, on_error: str = "quarantine") -> DataFrame:
    """Typed rows of the good lines of one log ('friendships', 'posts', 'comments')."""
    fmt = FORMATS[source]
    return good_rows(parse_lines(lines, fmt, on_error), fmt)


def write_ingest(lines: DataFrame, source: str, out_dir: str, on_error: str = "quarantine",
                 mode: str = "errorifexists") -> None:
    """Parse once and write typed rows and quarantined lines in one pass.

    Output: `<out_dir>/outcome=good` (typed columns) and `<out_dir>/outcome=bad`
    (line_no, value, reason). `mode` is the Spark save mode; pass "overwrite"
    to replace an earlier run's output.
    """
    out = _judged(lines, source, on_error)
    out.write.mode(mode).partitionBy("outcome").parquet(out_dir)


def _judged(lines: DataFrame, source: str, on_error: str = "quarantine") -> DataFrame:
    """Typed columns of good lines, text and reason of bad ones, and which it is."""
    fmt = FORMATS[source]
    parsed = parse_lines(lines, fmt, on_error)
    bad = F.col("reason").isNotNull()
    return parsed.select(
        "line_no",
        *[F.when(~bad, F.col(c)).alias(c) for c in fmt.columns],
        F.when(bad, F.col("value")).alias("value"),
        "reason",
        F.when(bad, F.lit("bad")).otherwise(F.lit("good")).alias("outcome"),
    )


def read_ingested(spark, out_dir: str, source: str, outcome: str = "good") -> DataFrame:
    """Read back typed rows (outcome 'good') or quarantined lines ('bad').

    An empty log leaves no files, so the columns come from the format.
    """
    columns = _judged(spark.createDataFrame([], "line_no long, value string"), source).schema
    df = spark.read.schema(columns).parquet(out_dir).where(F.col("outcome") == outcome)
    if outcome == "good":
        return df.select("line_no", *FORMATS[source].columns)
    return df.select(F.lit(source).alias("source"), "line_no", "value", "reason")


def label_lines(lines: DataFrame, source: str) -> DataFrame:
    return lines.select(F.lit(source).alias("source"), "line_no", "value")


def error_summary(parsed_by_source: dict[str, DataFrame]) -> DataFrame:
    """Good, bad and blank line counts per log."""
    out = None
    for source, parsed in parsed_by_source.items():
        counts = parsed.agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if(F.col("reason").isNull()).alias("good_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
            F.count_if(F.col("value") == "").alias("blank_lines"),
        ).select(F.lit(source).alias("source"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out


def as_event_table(typed: DataFrame, source: str) -> DataFrame:
    """Typed log rows as an event table, taking line_no as arrival order (seq)."""
    fmt = FORMATS[source]
    return typed.select(F.col("line_no").alias("seq"), *fmt.columns)
