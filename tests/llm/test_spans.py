"""Spans of very many matches, found and replaced in time that grows with the text."""

from pyspark.sql import functions as F

from socialpulse.llm.spans import match_spans, replace_spans


def test_many_matches(spark):
    words = [f"{i:x}" * 3 for i in range(1, 60000)]
    text = "é " + " ".join(words)
    table = spark.createDataFrame([(text,), ("none",), ("",)], "text string")
    found = table.withColumn("spans", match_spans(F.col("text"), "[0-9a-f]{12,}", "hex", 0))
    rows = found.select("spans", replace_spans(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert [text[s.start : s.end] for s in rows[0].spans] == [w for w in words if len(w) >= 12]
    assert rows[0].clean == "é " + " ".join("[hex]" if len(w) >= 12 else w for w in words)
    assert [(r.spans, r.clean) for r in rows[1:]] == [([], "none"), ([], "")]


def test_overlapping_spans_are_replaced_once(spark):
    spans = [(i, 0, "a", i + 3, "") for i in range(1, 400, 2)] + [(500, 0, "b", 501, "")]
    kind = "array<struct<start:int,order:int,kind:string,end:int,value:string>>"
    table = spark.createDataFrame([("x" * 502, spans)], f"text string, spans {kind}")
    assert table.select(replace_spans(F.col("text"), F.col("spans"))).first()[0] == "x[a]" + "x" * 98 + "[b]x"
