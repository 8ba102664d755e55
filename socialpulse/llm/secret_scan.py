"""Credentials in text: known shapes, and strings that are too random for words.

Known shapes are matched by pattern. Other long tokens go through a battery of
randomness tests for the encoding they seem to use: chi-squared uniformity over
its alphabet, a runs test and lag-one serial correlation. How unlikely it is
that ordinary text of that length looks so uniform is a p-value, and the
Benjamini-Hochberg rule, applied per length band over the whole corpus, keeps
the share of false findings under a chosen rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.llm.spans import SPANS, match_spans, spans_text
from socialpulse.llm.staging import staged

ASSIGNED = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_RUN = "[0-9a-f]{32,}"
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"

HEX = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

#: Chance that two characters are equal in ordinary text that fits the alphabet;
#: words and numbers made of few different characters repeat them more often.
HEX_COINCIDENCE, BASE32_COINCIDENCE, BASE64_COINCIDENCE = 0.15, 0.08, 0.065
#: Beyond this many standard deviations a test rejects randomness.
BATTERY_Z = 3.3
FALSE_DISCOVERY_RATE = 0.01
#: Upper lengths of the bands in which false findings are controlled.
LENGTH_BANDS = (24, 32, 48, 64)
#: p-values are ranked on a grid of so many steps per power of ten, to 1e-30.
GRID, DEEPEST = 10, 300


def _normal_tail(z: Column) -> Column:
    """Upper tail of the normal distribution (logistic-polynomial form)."""
    return 1 / (1 + F.exp(F.lit(0.07056) * z * z * z + F.lit(1.5976) * z))


def _battery(token: Column, alphabet: str, coincidence: float) -> Column:
    """p-value that text looks this random; 1 where a test rejects randomness."""
    size = len(alphabet)
    n = F.length(token).cast("double")
    squares = F.aggregate(
        F.split(F.lit(alphabet), ""),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
    )
    chi = squares * size / n - n
    free = size - 1
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double") - 1)
    start = F.struct(*[F.lit(0.0).alias(x) for x in ("sum", "sq", "lag", "high", "runs")], F.lit(None).cast("double").alias("last"))
    middle = (size - 1) / 2

    def step(s: Column, code: Column) -> Column:
        v = code - middle
        changed = s["last"].isNull() | ((v > 0) != (s["last"] > 0))
        return F.struct(
            (s["sum"] + v).alias("sum"),
            (s["sq"] + v * v).alias("sq"),
            (s["lag"] + F.coalesce(v * s["last"], F.lit(0.0))).alias("lag"),
            (s["high"] + F.when(v > 0, 1.0).otherwise(0.0)).alias("high"),
            (s["runs"] + F.when(changed, 1.0).otherwise(0.0)).alias("runs"),
            v.alias("last"),
        )

    def judge(s: Column) -> Column:
        pairs = 2 * s["high"] * (n - s["high"])
        spread = pairs * (pairs - n) / (n * n * (n - 1))
        runs_z = (s["runs"] - pairs / n - 1) / F.sqrt(F.greatest(spread, F.lit(1e-9)))
        mean = s["sum"] / n
        variance = F.greatest(s["sq"] - n * mean * mean, F.lit(1e-9))
        serial_z = (s["lag"] - n * mean * mean) / variance * F.sqrt(n)
        uniform_z = (chi - free) / F.sqrt(F.lit(2.0 * free))
        random = (
            (F.abs(runs_z) < BATTERY_Z) & (F.abs(serial_z) < BATTERY_Z) & (uniform_z < BATTERY_Z)
        )
        shift = n * max(size * coincidence - 1, 0.0)
        text_z = (free + shift - chi) / F.sqrt(2 * free + 4 * shift)
        return F.when(random, _normal_tail(text_z)).otherwise(1.0)

    return F.aggregate(codes, start, step, judge)


def randomness(token: Column) -> Column:
    """p-value of a token for the smallest encoding that holds all its characters."""
    return (
        F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), _battery(F.lower(token), HEX, HEX_COINCIDENCE))
        .when(token.rlike("^[A-Z2-7]+$"), _battery(token, BASE32, BASE32_COINCIDENCE))
        .otherwise(_battery(F.translate(token, "-_", "+/"), BASE64, BASE64_COINCIDENCE))
    )


def length_band(length: Column) -> Column:
    return sum((F.when(length > top, 1).otherwise(0) for top in LENGTH_BANDS), F.lit(0))


def discovery_limits(tested: DataFrame, rate: float) -> dict[int, int]:
    """Per length band, the least grid step (-log10 p) that counts as a finding.

    Benjamini-Hochberg over a histogram: the tests of a band with at least so
    deep a p-value must outnumber the false ones expected at that depth.
    """
    histogram = tested.groupBy("band", "depth").agg(F.count("*").alias("n"))
    deeper = Window.partitionBy("band").orderBy(F.desc("depth"))
    ranked = histogram.select(
        "band",
        "depth",
        F.sum("n").over(deeper).alias("found"),
        F.sum("n").over(Window.partitionBy("band")).alias("tests"),
    )
    expected = F.col("tests") * F.pow(F.lit(10.0), -F.col("depth") / GRID)
    passed = ranked.where((expected <= rate * F.col("found")) & (F.col("depth") > 0))
    # at most one row per length band
    return {r["band"]: r["depth"] for r in passed.groupBy("band").agg(F.min("depth").alias("depth")).collect()}


def find_secrets(documents: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """One row per document: doc_id, base (spans of known shapes), spans (all).

    Spans are (start, order, kind, end, value), in code points, end exclusive;
    kinds are assign, access, hex and random. A null or empty text has none.
    Only doc_id and text are read; rows that share a doc_id stay apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(match_spans(text, ASSIGNED, "assign", 0, 1), lambda s: F.length(s["value"]) >= 8)
    shapes = F.concat(
        assigned, match_spans(text, ACCESS_KEY, "access", 1), match_spans(text, HEX_RUN, "hex", 2)
    )
    tokens = match_spans(text, CANDIDATE, "random", 3)
    scanned = documents.select("doc_id", F.sort_array(shapes).alias("base"), tokens.alias("tokens"))
    tested = scanned.withColumn(
        "tests",
        F.transform(
            "tokens",
            lambda s: F.struct(
                length_band(F.length(s["value"])).alias("band"),
                F.least(F.floor(-GRID * F.log10(F.greatest(randomness(s["value"]), F.lit(1e-30)))), F.lit(DEEPEST))
                .cast("int")
                .alias("depth"),
                s.alias("span"),
            ),
        ),
    ).drop("tokens")
    tested = staged(tested, "secret-tests")
    limits = discovery_limits(tested.select(F.explode("tests").alias("t")).select("t.band", "t.depth"), rate)

    def found(test: Column) -> Column:
        hit = F.lit(False)
        for band, depth in sorted(limits.items()):
            hit = hit | ((test["band"] == band) & (test["depth"] >= depth))
        return hit

    random = F.transform(F.filter("tests", found), lambda t: t["span"]).cast(SPANS)
    return tested.select("doc_id", "base", F.sort_array(F.concat("base", random)).alias("spans"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_digest(spans: Column) -> Column:
    return F.sha2(spans_text(spans).cast("binary"), 256)
