"""Document quality rules with thresholds learned from the corpus itself.

Every document gets a few ratios (symbols, repeated lines, repeated phrases,
word length). Mergeable quantile sketches of each ratio, one per language and
source, say what is usual there; a document far outside that range is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.staging import staged

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

RATIOS = ("symbol_ratio", "dup_line_ratio", "repeat_ratio", "word_length")

#: A ratio is far out beyond the 75 % quantile plus this many times its
#: distance from the median, or this much more, whichever is further. The
#: quantile is low enough to hold where a fifth of a source is junk.
FENCE = 3.0
LEAST_MARGIN = {"symbol_ratio": 0.1, "dup_line_ratio": 0.3, "repeat_ratio": 0.2, "word_length": 1.5}

#: What is usual in the whole language counts as much as so many documents of a
#: language and source: it guides where there is hardly anything to learn from,
#: and fades as documents are added.
LANGUAGE_WEIGHT = 1.0


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts of each whole text; a null text has no words.

    word_chars: code points in words. n_dup_lines: lines with a word that equal
    an earlier line. n_repeat_words: words inside a window of three words that
    the text holds twice or more, the first occurrence included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.translate(x, SPACES, "") != "")
    bare = F.translate(text, SPACES, "")
    split = documents.select(
        "doc_id",
        "lang",
        "source",
        F.array_remove(F.split(text, SPACE, -1), "").alias("words"),
        F.length(bare).cast("long").alias("word_chars"),
        (F.length(bare) - F.length(F.translate(bare, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    words = F.col("words")
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(
            F.concat_ws(" ", w, F.get(words, i + 1), F.get(words, i + 2)).alias("phrase"),
            i.alias("at"),
        ),
    )
    ordered = split.withColumn("windows", F.sort_array(windows))
    return ordered.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        _covered(_repeated(F.col("windows"))).alias("n_repeat_words"),
    )


def _repeated(windows: Column) -> Column:
    """Start positions of windows that equal a neighbour in sorted order."""
    again = F.filter(
        windows,
        lambda w, i: (w["phrase"] == F.get(windows, i - 1)["phrase"])
        | (w["phrase"] == F.get(windows, i + 1)["phrase"]),
    )
    return F.sort_array(F.transform(again, lambda w: w["at"]))


def _covered(starts: Column) -> Column:
    """Words under windows of three that begin at the given sorted positions."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, at: F.struct(
            (at + 3).alias("end"), (s["n"] + at + 3 - F.greatest(s["end"], at)).alias("n")
        ),
        lambda s: s["n"],
    )


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")


def with_ratios(measures: DataFrame) -> DataFrame:
    n = F.col("n_words")
    return measures.withColumns(
        {
            "symbol_ratio": _share("n_symbols", "word_chars"),
            "dup_line_ratio": _share("n_dup_lines", "n_lines"),
            "repeat_ratio": _share("n_repeat_words", "n_words"),
            "word_length": _share("word_chars", "n_words"),
            "base_failed": (n < 50) | (100 * F.col("n_repeat_words") > 50 * n),
        }
    )


def learned_limits(measures: DataFrame) -> DataFrame:
    """Upper limits of each ratio per language and source.

    Sketches are built per language and source (partly before the shuffle, so a
    source with most of the documents costs no more), and merged to sketches of
    whole languages. A limit is the mean of both, weighted by documents.
    """
    usable = measures.where(~F.col("base_failed"))
    sketches = usable.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATIOS]
    )
    whole = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(r).alias(f"lang_{r}") for r in RATIOS])
    both = sketches.alias("s").join(whole.alias("w"), F.col("s.lang").eqNullSafe(F.col("w.lang")))

    def fence(sketch: str, ratio: str) -> Column:
        middle, high = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.5, 0.75))
        return high + F.greatest(FENCE * (high - middle), F.lit(LEAST_MARGIN[ratio]))

    def limit(ratio: str) -> Column:
        own, language = fence(ratio, ratio), fence(f"lang_{ratio}", ratio)
        return (F.col("n") * own + LANGUAGE_WEIGHT * language) / (F.col("n") + LANGUAGE_WEIGHT)

    return both.select(
        F.col("s.lang").alias("limit_lang"),
        F.col("s.source").alias("limit_source"),
        *[limit(r).alias(f"max_{r}") for r in RATIOS],
    )


def judge_quality(documents: DataFrame) -> DataFrame:
    """One row per document: its counts, ratios, limits and verdict.

    Reads doc_id, text, lang and source; other columns are ignored. Documents
    under 50 words, or with over half their words in repeated phrases, fail in
    any corpus (base_failed). Null languages and sources are groups of their own.
    """
    measures = staged(with_ratios(text_measures(documents)), "quality-measures")
    limits = learned_limits(measures)
    judged = measures.join(
        limits,
        F.col("lang").eqNullSafe(F.col("limit_lang"))
        & F.col("source").eqNullSafe(F.col("limit_source")),
        "left",
    )
    usual = F.lit(True)
    for ratio in RATIOS:
        usual = usual & F.coalesce(F.col(ratio) <= F.col(f"max_{ratio}"), F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & usual).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *RATIOS,
        *[f"max_{r}" for r in RATIOS],
    )
