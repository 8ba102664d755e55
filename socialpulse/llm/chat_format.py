r"""Conversations as training text, with a template that can be read back.

A turn is written `<turn>role<text>content</turn>`. Where a role or a text holds
one of these control strings, a backslash goes inside its brackets
(`</turn>` becomes `<\/turn>`, `<\/turn>` becomes `<\\/turn>`), so every text
survives the round trip and only the template's own marks are control strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<turn>", "<text>", "</turn>"
ESCAPE_MARK = "\\"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn|text)>", r"<\\$1$2>")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn|text)>", "<$1$2>")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(BODY), text, F.lit(CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text: array of (role, text, start, end).

    start and end delimit the content in the formatted text (code points).
    """
    blocks = F.filter(F.split(formatted, CLOSE, -1), lambda b: b.startswith(OPEN))
    parts = F.transform(blocks, lambda b: F.split(b, BODY, 2))
    return F.transform(
        parts,
        lambda p: F.struct(
            unescaped(F.substr(p[0], F.lit(len(OPEN) + 1))).alias("role"),
            unescaped(F.get(p, F.lit(1))).alias("text"),
            (F.length(p[0]) + len(BODY)).alias("lead"),
            F.length(F.get(p, F.lit(1))).alias("size"),
        ),
    )


def _faithful(role: Column, text: Column) -> Column:
    """Whether a rendered turn reads back as exactly this one turn."""
    turns = parse_turns(render_turn(role, text))
    only = F.get(turns, F.lit(0))
    return F.coalesce((F.size(turns) == 1) & (only["role"] == role) & (only["text"] == text), F.lit(False))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, n_escaped.

    Turns (conv_id, turn, role, text) are ordered by turn, ties by role and
    text; repeated rows stay. Null roles and texts count as empty, null turns
    come first, null conv_ids form one conversation. Each turn is rendered as
    it is, read back and compared; what comes back changed is escaped.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    marked = plain.withColumn("escape", ~_faithful(F.col("role"), F.col("text")))
    shown = [F.when(F.col("escape"), escaped(F.col(c))).otherwise(F.col(c)) for c in ("role", "text")]
    rendered = marked.select(
        "conv_id",
        "escape",
        F.struct("turn", "role", "text", render_turn(*shown).alias("block")).alias("piece"),
    )
    whole = rendered.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces"),
        F.count_if("escape").alias("n_escaped"),
    )
    return whole.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["block"]), "").alias("formatted"),
        "n_escaped",
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and loss mask of formatted conversations.

    Adds turns (role, text) and loss_spans: where the assistant's content lies
    in the formatted text (start, end; code points, end exclusive).
    """
    def place(state: Column, turn: Column) -> Column:
        start = state["at"] + turn["lead"]
        span = F.struct(start.alias("start"), (start + turn["size"]).alias("end"))
        return F.struct(
            (start + turn["size"] + len(CLOSE)).alias("at"),
            F.when(turn["role"] == "assistant", F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"])
            .alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    parsed = formatted.withColumn("turns", parse_turns(F.col("formatted")))
    return parsed.withColumn(
        "loss_spans", F.aggregate("turns", start, place, lambda s: s["spans"])
    ).withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All content under a loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])),
        ),
        "",
    )
