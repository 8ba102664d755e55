"""Personal data in text, and the words that give it away.

Addresses, cards and phone numbers are found by their shape. Other words can
reveal the same people: a rare name that stands beside one e-mail address. For
every word near a found value, the corpus tells in how many documents it occurs
at all and in how many beside that value. Words that point to one value are
generalised, or removed once enough documents show that they nearly name it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.marks import BITS, is_marked, marked
from socialpulse.llm.spans import SPANS, replace_spans
from socialpulse.llm.staging import staged
from socialpulse.llm.textarrays import LOWER, PUNCTUATION, slices, split_words, text_bytes

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken whole, so a long number is read once.
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
KINDS = ("email", "ip", "card", "phone")

#: Words looked at on each side of a value, and the characters they are sought in.
NEAR_WORDS, NEAR_CHARS = 5, 120
#: A word discloses a value when it stands beside it in this share of the
#: documents that hold the word, and tells this part of the bits that knowing
#: the value itself would. Both hold for values of any frequency.
LEAST_SHARE, LEAST_PART = 0.5, 0.5
#: The share is estimated as if so many more documents held the word, with the
#: value as frequent there as in the whole corpus. One document is thus evidence
#: already, and more of them make it firmer.
SMOOTHING = 0.5
#: From this share on, the word is removed rather than generalised.
REMOVE_SHARE = 0.9
#: Shares of the documents (one in so many) in which words are counted first.
SAMPLES = (64, 8)
BATCH_BYTES = 8 << 20


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches: the longest name before each @ that a domain follows."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _small(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255


def personal_spans(text: str) -> list[tuple[int, int, str, int, str]]:
    """(start, order, kind, end, value) of all values found by shape, sorted."""
    found = [(a, 0, "email", b, text[a:b].lower()) for a, b in _emails(text)]
    found += [(m.start(), 1, "ip", m.end(), m[0]) for m in ADDRESS.finditer(text) if all(map(_small, m.groups()))]
    for order, kind, shape, least, most in ((2, "card", CARD, 12, 19), (3, "phone", PHONE, 9, 15)):
        for m in shape.finditer(text):
            digits = _digits(m[0]) if m.end() - m.start() >= least else ""
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((m.start(), order, kind, m.end(), digits))
    return sorted(found)


def _near_words(text: str, start: int, end: int) -> set[str]:
    """Lower-case words beside a value, without words that are cut off."""
    lower = {c: c + 32 for c in range(0x41, 0x5B)}
    before = text[max(start - NEAR_CHARS, 0) : start]
    after = text[end : end + NEAR_CHARS]
    left = [m[0] for m in WORD.finditer(before) if m.start() or start <= NEAR_CHARS]
    right = [m[0] for m in WORD.finditer(after) if m.end() < len(after) or end + NEAR_CHARS >= len(text)]
    return {w.translate(lower) for w in left[-NEAR_WORDS:] + right[:NEAR_WORDS]}


def _slot(word: str | bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) % BITS


CONTEXTS = "array<struct<value:string,word:string,slot:int>>"


def _scan(documents: DataFrame) -> DataFrame:
    spans_type = pa.list_(
        pa.struct([("start", pa.int32()), ("order", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("value", pa.string())])
    )
    contexts_type = pa.list_(pa.struct([("value", pa.string()), ("word", pa.string()), ("slot", pa.int32())]))
    names = [f.name for f in spans_type.value_type]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            spans, contexts = [], []
            for item in batch.column("text"):
                text = item.as_py() or ""
                found = personal_spans(text)
                near = {(value, w) for start, _, _, end, value in found for w in _near_words(text, start, end)}
                spans.append([dict(zip(names, s)) for s in found])
                contexts.append([{"value": value, "word": w, "slot": _slot(w)} for value, w in near])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, spans_type), pa.array(contexts, contexts_type)],
                ["doc_id", "base", "contexts"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, base {SPANS}, contexts {CONTEXTS}")


def _batch_words(column: pa.Array, bits: np.ndarray) -> tuple:
    """Marked words of a batch: the words, their numbers, positions and texts."""
    data, offsets = text_bytes(column)
    words, bounds = split_words(LOWER[data], offsets, PUNCTUATION)
    coded = words.dictionary_encode()
    names = coded.dictionary.to_pylist()
    wanted = is_marked(bits, np.fromiter(map(_slot, names), np.int64, len(names)))
    codes = coded.indices.to_numpy(zero_copy_only=False)
    at = np.flatnonzero(wanted[codes]) if len(codes) else np.zeros(0, np.int64)
    return names, codes, at, np.searchsorted(bounds, at, side="right") - 1, (data, offsets)


def _document_counts(documents: DataFrame, contexts: DataFrame) -> DataFrame:
    """(word, documents): in how many documents each word of contexts occurs."""
    sent = marked(contexts, F.col("slot"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            names, codes, at, text, _ = _batch_words(batch.column("text"), sent.value)
            pairs = np.unique(text * np.int64(len(names) + 1) + codes[at])
            found, counts = np.unique(pairs % (len(names) + 1), return_counts=True)
            words = pa.array([names[i].decode() for i in found], pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(counts, pa.int64())], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("documents"))


def _words_to_count(documents: DataFrame, beside: DataFrame) -> DataFrame:
    """(word, slot, most) without words that are too common to disclose any value.

    A count in some of the documents is a lower bound for all. A word that has passed
    the threshold there cannot come back, so most words near values are never
    counted everywhere.
    """
    left = beside.groupBy("word", "slot").agg(F.max("together").alias("most"))
    for part in SAMPLES:
        counted = _document_counts(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(part)) == 0), left)
        least = F.greatest("most", F.coalesce("documents", F.lit(0)))
        possible = (F.col("most") + SMOOTHING) / (least + SMOOTHING) >= LEAST_SHARE
        left = staged(left.join(counted, "word", "left").where(possible).select("word", "slot", "most"), "rarer-words")
    return left


def disclosing_words(documents: DataFrame, scanned: DataFrame) -> DataFrame:
    """(word, slot, share) of words that reveal one protected value.

    share: the smoothed share of documents with the word beside the value among
    those that hold the word. Every document counts, copies of a signature too.
    """
    contexts = scanned.select(F.explode("contexts").alias("c")).select("c.*")
    beside = staged(contexts.groupBy("value", "word", "slot").agg(F.count("*").alias("together")), "near-words")
    if beside.isEmpty():
        return beside.select("word", "slot", F.lit(0.0).alias("share"))
    # Written first, so that the joins below can split a word or value with many rows.
    word_counts = staged(_document_counts(documents, _words_to_count(documents, beside)), "word-documents")
    values = scanned.select(F.explode(F.array_distinct("base.value")).alias("value"))
    value_counts = staged(values.groupBy("value").agg(F.count("*").alias("holders")), "value-documents")
    whole = F.greatest("documents", "together") + SMOOTHING
    possible = beside.join(word_counts, "word").where((F.col("together") + SMOOTHING) / whole >= LEAST_SHARE)
    usual = F.col("holders") / F.lit(float(max(documents.count(), 1)))
    share = (F.col("together") + SMOOTHING * usual) / whole
    told, known = F.log2(share / usual), -F.log2(usual)
    return (
        possible.join(value_counts, "value")
        .where((share >= LEAST_SHARE) & (told > 0) & (told >= LEAST_PART * known))
        .groupBy("word", "slot")
        .agg(F.max(share).alias("share"))
    )


def _occurrences(documents: DataFrame, words: DataFrame) -> DataFrame:
    """(doc_id, extra): spans of disclosing words, wherever they stand."""
    sent = marked(words, F.col("slot"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            names, codes, at, text, (data, offsets) = _batch_words(batch.column("text"), sent.value)
            inside = ~PUNCTUATION[data]
            begins = inside.copy()
            begins[1:] &= ~inside[:-1]
            edges = offsets[(offsets > 0) & (offsets < len(data))]
            begins[edges] = inside[edges]
            points = np.cumsum((data & 0xC0) != 0x80) - 1  # code point of each byte
            start = points[np.flatnonzero(begins)[at]] - points[offsets[text]] if len(at) else at
            found = [names[c].decode() for c in codes[at]]
            ends = start + np.fromiter(map(len, found), np.int64, len(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(found, pa.string()), pa.array(start, pa.int32()), pa.array(ends, pa.int32())],
                ["doc_id", "word", "start", "end"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    places = documents.select("doc_id", "text").mapInArrow(locate, f"doc_id {kind}, word string, start int, end int")
    named = F.when(F.col("share") >= REMOVE_SHARE, "removed").otherwise("general")
    span = F.struct("start", F.lit(4).alias("order"), named.alias("kind"), "end", F.col("word").alias("value"))
    return places.join(words, "word").groupBy("doc_id").agg(F.collect_list(span).cast(SPANS).alias("extra"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, base (values found by shape), spans (all).

    Spans are (start, order, kind, end, value), in code points, end exclusive.
    Kinds are email, ip, card and phone, and for words that disclose one of
    them, general or removed. Null and empty texts have none. Reads doc_id (each
    once) and text.
    """
    scanned = staged(_scan(documents), "personal-data")
    words = staged(disclosing_words(documents, scanned), "disclosing-words")
    if words.isEmpty():
        return scanned.select("doc_id", "base", F.col("base").alias("spans"))
    both = scanned.join(_occurrences(documents, words), "doc_id", "left")
    every = F.concat("base", F.coalesce("extra", F.array().cast(SPANS)))
    return both.select("doc_id", "base", F.sort_array(every).alias("spans"))


def sanitised(documents: DataFrame) -> DataFrame:
    """(doc_id, text) with every span replaced by its kind in brackets."""
    found = find_personal_data(documents).select("doc_id", "spans")
    return documents.select("doc_id", "text").join(found, "doc_id").select(
        "doc_id", replace_spans(F.col("text"), F.col("spans")).alias("text")
    )
