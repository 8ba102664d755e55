"""Positions of pattern matches as array columns, without leaving the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: str, kind: str, order: int, value_group: int = 0) -> Column:
    """All leftmost, non-overlapping matches of a pattern that never matches nothing.

    Gives an array of (start, order, kind, end, value): code points, end
    exclusive. Starts follow from the lengths of the pieces between matches.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    pieces = F.split(text, pattern, -1)
    parts = F.arrays_zip(pieces.alias("piece"), matches.alias("match"), values.alias("value"))

    def advance(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["piece"])
        end = start + F.length(part["match"])
        span = F.struct(
            start.alias("start"),
            F.lit(order).alias("order"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            part["value"].alias("value"),
        )
        found = F.when(end.isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span)))
        return F.struct(F.coalesce(end, start).alias("at"), found.alias("found"))

    def length(chunk: Column) -> Column:
        size = lambda part: F.length(part["piece"]) + F.coalesce(F.length(part["match"]), F.lit(0))
        return F.aggregate(chunk, F.lit(0), lambda n, part: n + size(part))

    def spans(chunk: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(SPANS).alias("found"))
        return F.aggregate(chunk, start, advance, lambda s: s["found"])

    found = F.flatten(_by_chunk(parts, lambda at, chunk: at + length(chunk), spans))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


#: Elements that are folded at a time. A fold copies what it has gathered at every
#: step, so one fold over a long array would take time with the square of its length.
CHUNK = 64


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once: inside functions of array elements
    Spark would work it out anew for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _by_chunk(
    elements: Column, carry: Callable[[Column, Column], Column], work: Callable[[Column, Column], Column]
) -> Column:
    """work(chunk, carried) of each chunk; carry adds a chunk to a number that starts at 0."""

    def cut(own: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.greatest(F.size(own), F.lit(1)) - 1) / CHUNK).cast("int"))
        return F.transform(numbers, lambda i: F.slice(own, i * CHUNK + 1, F.lit(CHUNK)))

    def worked(chunks: Column) -> Column:
        before = F.aggregate(
            chunks, F.array(F.lit(0)), lambda sums, chunk: F.concat(sums, F.array(carry(F.element_at(sums, -1), chunk)))
        )
        return F.zip_with(chunks, before, lambda chunk, at: F.when(chunk.isNotNull(), work(chunk, at)))

    done = _bound(_bound(elements, cut), worked)
    return F.filter(done, lambda part: part.isNotNull())  # there is one number more than chunks


SPANS = "array<struct<start:int,order:int,kind:string,end:int,value:string>>"


def spans_text(spans: Column) -> Column:
    """`kind:start:end` of each span, comma-joined, by start and then kind."""
    return F.array_join(
        F.transform(
            F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
        ",",
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with every covered stretch replaced by `[kind]`."""

    ordered = F.sort_array(spans)

    def furthest(at: Column, chunk: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(chunk, lambda span: span["end"])))

    def changed(chunk: Column, at: Column) -> Column:
        # Finding a place in a text means reading up to it, so each chunk has its own part.
        part = F.substr(text, at + 1, furthest(at, chunk) - at)

        def advance(state: Column, span: Column) -> Column:
            apart = span["start"] >= state["at"]
            gap = F.substr(state["part"], state["at"] - at + 1, span["start"] - state["at"])
            new = F.concat(state["done"], gap, F.lit("["), span["kind"], F.lit("]"))
            return F.struct(
                F.greatest(state["at"], span["end"]).alias("at"),
                F.when(apart, new).otherwise(state["done"]).alias("done"),
                state["part"].alias("part"),
            )

        start = F.struct(at.alias("at"), F.lit("").alias("done"), part.alias("part"))
        return F.aggregate(chunk, start, advance, lambda s: s["done"])

    last = F.array_max(F.transform(ordered, lambda span: span["end"]))
    whole = F.concat(F.array_join(_by_chunk(ordered, furthest, changed), ""), F.substr(text, last + 1))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
