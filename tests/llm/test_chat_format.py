import random

from pyspark.sql import functions as F

from socialpulse.llm import chat_format


def test_every_text_survives_the_round_trip(spark):
    """The turns are made up of the template's own control strings."""
    dice = random.Random(2)
    parts = ["<turn>", "</turn>", "<text>", "\\", "<\\/turn>", "<\\\\text>", "<", ">", "a", "\n", "é", "user", ""]
    rows = [
        (conv, turn, dice.choice(["user", "assistant", "<text>", None, ""]), "".join(dice.choices(parts, k=dice.randrange(7))))
        for conv in range(80)
        for turn in range(dice.randrange(1, 6))
    ]
    rows += [(100, None, "assistant", None), (100, 1, "assistant", "x"), (100, 1, "assistant", "x"), (None, 0, "user", "y")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit(1))
    read = chat_format.read_conversations(chat_format.format_conversations(frame))
    read = read.withColumn("loss", chat_format.masked_text(F.col("formatted"), F.col("loss_spans"))).collect()
    assert len(read) == 82
    for row in read:
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == row.conv_id)
        assert [(t["role"], t["text"]) for t in row.turns] == [(r, x) for _, r, x in own]
        assert row.loss == "".join(x for _, r, x in own if r == "assistant")


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_format.read_conversations(chat_format.format_conversations(none)).count() == 0
