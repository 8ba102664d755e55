"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end together, a group
ends; tokens that share a group are linked. Most groups hold one token of each,
with the same bytes, so an array from the first vocabulary to the second names
their partners. Documents that link such a pair are counted in a vector as long as
the first vocabulary; only other pairs are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.library_tokens import PieceMemory, encode_joined, load_tokenizer, spread
from socialpulse.llm.staging import staged
from socialpulse.llm.textarrays import slices, text_bytes

BATCH_BYTES = 1 << 20
#: Pairs whose counts every task holds (12 bytes each): the most frequent ones.
HELD_PAIRS = 1 << 21
#: Token texts in a byte-level vocabulary stand for bytes: printable ones for
#: themselves, all others for the characters from U+0100 on, in order.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Table(NamedTuple):
    """The bytes of every token of a vocabulary, end to end."""

    data: np.ndarray
    starts: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> "Table":
        widths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(widths) - widths, widths)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        width = self.widths[ids]
        ends = np.cumsum(width)
        return self.data[np.repeat(self.starts[ids] - ends + width, width) + np.arange(int(width.sum()))]


def _byte_level(tokenizer) -> list[bytes]:
    others = [b for b in range(256) if b not in set(PRINTABLE)]
    value = {chr(b): b for b in PRINTABLE} | {chr(0x100 + i): b for i, b in enumerate(others)}
    tokens = [b""] * tokenizer.get_vocab_size()
    special = tokenizer.get_added_tokens_decoder()
    for text, i in tokenizer.get_vocab().items():
        tokens[i] = text.encode() if i in special else bytes(value[c] for c in text)
    return tokens


def _pieces(model) -> list[bytes]:
    texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes([int(t[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", t) else t.replace("▁", " ").encode()
        for t in texts
    ]


class Aligned(NamedTuple):
    """What a batch of texts has in common under both tokenizers."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[bytes]
    #: Distinct pairs of each text (a * size of the second vocabulary + b), how often the text links each,
    #: and where each text's begin.
    pairs: np.ndarray
    times: np.ndarray
    bounds: np.ndarray


class Aligner:
    """Both tokenizers, and the pieces of text that both were seen to cut."""

    def __init__(self, a_file: bytes, b_file: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a = load_tokenizer(a_file, plain_specials=True)
        self.b = SentencePieceProcessor(model_proto=b_file)
        a_tokens, b_tokens = _byte_level(self.a), _pieces(self.b)
        self.a_bytes, self.b_bytes = Table.of(a_tokens), Table.of(b_tokens)
        # Byte tokens come before whole pieces, which are what a text is cut into.
        partner = {token: i for i, token in enumerate(b_tokens)}
        self.partner = np.array([partner.get(token, -1) for token in a_tokens], np.int64)
        self.memory = PieceMemory()

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Pieces that begin at a space after a visible character.

        Neither tokenizer has tokens across such a place. A character whose first
        bytes are also those of some white space does not count as visible.
        """
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
        begins[2:-1] &= data[:-2] != 0xC2
        begins[3:-1] &= ~np.isin(data[:-3], [0xE1, 0xE2, 0xE3])
        begins[offsets[1:] - 1] = False  # a last space alone is no text for the second tokenizer
        begins[offsets] = True
        bounds = np.flatnonzero(begins).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
        )
        return pieces, np.searchsorted(bounds, offsets)

    def _tokens(self, pieces: list[bytes]) -> list[tuple[bytes, bytes]]:
        """Ids of each piece (which begins with a space) under both tokenizers."""
        texts = [piece.decode() for piece in pieces]
        b_ids = self.b.encode([text[1:] for text in texts], num_threads=1)  # adds the space itself
        # White space at an edge could merge with a neighbour's.
        alone = np.fromiter((t[1:2].isspace() or t[-1].isspace() for t in texts), bool, len(texts))
        a_ids: list = [None] * len(texts)
        joined = np.flatnonzero(~alone)
        ids, counts = encode_joined(self.a, [texts[i] for i in joined], "")
        for i, own in zip(joined, np.split(ids, np.cumsum(counts)[:-1])):
            a_ids[i] = own.tobytes()
        rest = np.flatnonzero(alone)
        for i, own in zip(rest, self.a.encode_batch([texts[i] for i in rest], add_special_tokens=False)):
            a_ids[i] = np.array(own.ids, np.int32).tobytes()
        return [(a, np.array(b, np.int32).tobytes()) for a, b in zip(a_ids, b_ids)]

    def align(self, texts: pa.Array) -> Aligned:
        """Texts that are empty, or that a tokenizer does not give back, have nothing."""
        filled = pc.fill_null(texts, "")
        some = pc.greater(pc.binary_length(filled), 0)
        data, offsets = text_bytes(pc.if_else(some, pc.binary_join_element_wise("", filled, " "), ""))
        pieces, first = self._cut(data, offsets)
        codes, found = self.memory.look_up(pieces, self._tokens)
        links = _Links(self, found, pieces, codes)
        return links.of_texts(codes, first, len(texts))


@lru_cache(maxsize=1)
def _aligner(a_file: bytes, b_file: bytes) -> Aligner:
    """Kept between the tasks of a Python worker."""
    return Aligner(a_file, b_file)


class _Links:
    """Groups and links of the distinct pieces of a batch."""

    def __init__(self, own: Aligner, found: list[tuple[bytes, bytes]], pieces: pa.Array, codes: np.ndarray) -> None:
        self.own = own
        a = np.frombuffer(b"".join(a for a, _ in found), np.int32).astype(np.int64)
        b = np.frombuffer(b"".join(b for _, b in found), np.int32).astype(np.int64)
        self.n_a = np.fromiter((len(a) // 4 for a, _ in found), np.int64, len(found))
        self.n_b = np.fromiter((len(b) // 4 for _, b in found), np.int64, len(found))
        self.whole = self._given_back(a, b, pieces, codes)
        kept_a, kept_b = np.repeat(self.whole, self.n_a), np.repeat(self.whole, self.n_b)
        a, b = a[kept_a], b[kept_b]
        self.n_a, self.n_b = self.n_a * self.whole, self.n_b * self.whole

        ends_a, ends_b = np.cumsum(own.a_bytes.widths[a]), np.cumsum(own.b_bytes.widths[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        a_in, b_in = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(a_in, minlength=len(cuts)), np.bincount(b_in, minlength=len(cuts))
        piece_of = np.repeat(np.arange(len(found)), self.n_a)
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        group_piece = piece_of[first_a]
        self.n_groups = np.bincount(group_piece, minlength=len(found))
        self.texts = self._group_texts(a, b, a_in, b_in)

        sizes = in_a * in_b
        at = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        wide = np.repeat(in_b, sizes)
        left = a[np.repeat(first_a, sizes) + at // wide]
        self.pairs = left * len(own.b_bytes.widths) + b[np.repeat(first_b, sizes) + at % wide]
        self.n_links = np.bincount(group_piece, sizes, len(found)).astype(np.int64)

    def _given_back(self, a: np.ndarray, b: np.ndarray, pieces: pa.Array, codes: np.ndarray) -> np.ndarray:
        """Whether the tokens of each distinct piece spell it, under both tokenizers."""
        _, example = np.unique(codes, return_index=True)
        data, offsets = text_bytes(pieces.take(pa.array(example)))
        whole = np.ones(len(example), bool)
        for ids, counts, table in ((a, self.n_a, self.own.a_bytes), (b, self.n_b, self.own.b_bytes)):
            token_ends = np.cumsum(counts)
            width = np.diff(np.append(0, np.cumsum(table.widths[ids]))[np.append(0, token_ends)])
            whole &= width == np.diff(offsets)
            like = np.repeat(whole, counts)
            spelt, wanted = table.spell(ids[like]), data[np.repeat(whole, np.diff(offsets))]
            piece = np.repeat(np.flatnonzero(whole), np.diff(offsets)[whole])
            whole[piece[spelt != wanted]] = False
        return whole

    def _group_texts(self, a: np.ndarray, b: np.ndarray, a_in: np.ndarray, b_in: np.ndarray) -> list[bytes]:
        """`a1,a2|b1;a3|b2` of each distinct piece, with a semicolon at the end."""
        if not len(a):
            return [b""] * len(self.whole)
        # Tokens of the first kind, then of the second, group by group.
        order = np.argsort(np.concatenate([2 * a_in, 2 * b_in + 1]), kind="stable")
        side = np.concatenate([2 * a_in, 2 * b_in + 1])[order]
        after = np.full(len(side), ",")
        after[np.append(side[1:] != side[:-1], True)] = ";"
        after[(side % 2 == 0) & (after == ";")] = "|"
        numbers = pa.array(np.concatenate([a, b])[order]).cast(pa.string())
        parts = pc.binary_join_element_wise(numbers, pa.array(after), "")
        bounds = np.append(0, np.cumsum(self.n_a + self.n_b)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), parts), "").cast(pa.binary()).to_pylist()

    def of_texts(self, codes: np.ndarray, first: np.ndarray, n: int) -> Aligned:
        text = np.repeat(np.arange(n), np.diff(first))
        spoilt = np.bincount(text, ~self.whole[codes], n) > 0
        total = lambda values: np.bincount(text, values[codes], n).astype(np.int64) * ~spoilt
        groups = [
            b"" if spoilt[i] else b"".join([self.texts[c] for c in codes[a:b].tolist()])[:-1]
            for i, (a, b) in enumerate(zip(first, first[1:]))
        ]
        # A piece's links are spread once for every text that has it.
        held, often = np.unique((text * len(self.whole) + codes)[~spoilt[text]], return_counts=True)
        pick, counts = spread(held % len(self.whole), self.n_links) if len(held) else (held, held)
        keys = np.repeat(held // max(len(self.whole), 1), counts) << 32 | self.pairs[pick]
        order = np.argsort(keys)
        keys, weights = keys[order], np.repeat(often, counts)[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        times = np.add.reduceat(weights, starts) if len(keys) else starts
        distinct = keys[starts]
        bounds = np.searchsorted(distinct, np.arange(n + 1) << 32)
        return Aligned(
            total(self.n_a), total(self.n_b), total(self.n_groups), total(self.n_links), groups,
            distinct & 0xFFFFFFFF, times, bounds,
        )


def _share(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer's file for all executors; its size depends on the vocabulary alone."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


PAIRS = "a array<int>, b array<int>, times array<int>"


def align_texts(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of every document (doc_id, text), each with a space before it.

    a_file is a byte-level BPE of the tokenizers library, b_file a sentencepiece
    model that adds the space itself and has no pieces across words. Special tokens
    inside texts are plain text. Gives doc_id; n_a, n_b, n_groups, n_links; groups,
    the ids of each group (`a1,a2|b1;a3|b2`); and a, b, times: the text's distinct
    linked pairs, and how often it links each. Texts that are null or empty, or that
    a tokenizer does not give back byte by byte, have zeros. Rows that share a doc_id
    stay apart; other columns are not read.
    """
    spark = documents.sparkSession
    files = _share(spark, a_file), _share(spark, b_file)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            aligner = _aligner(*(f.value for f in files))
            found = aligner.align(batch.column("text"))
            bounds = pa.array(found.bounds.astype(np.int32))
            size = len(aligner.b_bytes.widths)
            lists = [
                pa.ListArray.from_arrays(bounds, pa.array(values.astype(np.int32)))
                for values in (found.pairs // size, found.pairs % size, found.times)
            ]
            counts = [pa.array(v) for v in (found.n_a, found.n_b, found.n_groups, found.n_links)]
            groups = pa.array(found.groups, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, groups, *lists],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "times"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, {PAIRS}"
    )


def same_bytes(a_file: str, b_file: str) -> np.ndarray:
    """For each id of the first tokenizer, the second one's id for the same bytes, or -1."""
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        return _aligner(a.read(), b.read()).partner


def pair_counts(aligned: DataFrame, partner: np.ndarray) -> DataFrame:
    """(a, b, documents): how many rows of `aligned` link each pair of ids.

    Pairs with the same bytes are counted in one vector per task, whether they form
    a group or stand in a larger one. Others are added up per task as well, so a pair
    that every document has is a row for each task.
    """
    shared = aligned.sparkSession.sparkContext.broadcast(partner)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        vector = np.zeros(len(own), np.int64)
        keys = numbers = np.zeros(0, np.int64)
        for batch in batches:
            a = batch.column("a").flatten().to_numpy().astype(np.int64)
            b = batch.column("b").flatten().to_numpy().astype(np.int64)
            same = own[a] == b
            vector += np.bincount(a[same], minlength=len(own))
            more, n = np.unique(a[~same] << 32 | b[~same], return_counts=True)
            keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
            numbers = np.bincount(place, np.concatenate([numbers, n]), len(keys)).astype(np.int64)
            if len(keys) > HELD_PAIRS:
                yield _pair_rows(keys >> 32, keys & 0xFFFFFFFF, numbers)
                keys = numbers = np.zeros(0, np.int64)
        yield _pair_rows(keys >> 32, keys & 0xFFFFFFFF, numbers)
        used = np.flatnonzero(vector)
        yield _pair_rows(used, own[used], vector[used])

    parts = aligned.select("a", "b").mapInArrow(count, "a int, b int, documents bigint")
    return parts.groupBy("a", "b").agg(F.sum("documents").alias("documents"))


def _pair_rows(a: np.ndarray, b: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(documents)], ["a", "b", "documents"]
    )


def link_counts(aligned: DataFrame, counts: DataFrame, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Add to each aligned text n_best, the links whose pair is the most frequent one
    of its first id (ties included), and count_sum, the counts of all its links.

    Both tables should be written ones. Tasks hold the counts of the held_pairs most
    frequent pairs. Texts' links to rarer ones, if there are any, meet their counts in
    a join.
    """
    best = counts.groupBy("a").agg(F.max("documents").alias("best"))
    frequent = counts.join(best, "a").orderBy(F.desc("documents"), "a", "b").limit(held_pairs).toArrow()
    key = frequent["a"].to_numpy().astype(np.int64) << 32 | frequent["b"].to_numpy()
    order = np.argsort(key)
    number = frequent["documents"].to_numpy()
    table = key[order], number[order], (number == frequent["best"].to_numpy())[order]
    shared = aligned.sparkSession.sparkContext.broadcast(table)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, is_best = shared.value
        for batch in batches:
            a, b, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("a", "b", "times"))
            text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("a")).to_numpy())
            at = np.minimum(np.searchsorted(keys, a << 32 | b), len(keys) - 1)
            known = keys[at] == (a << 32 | b) if len(keys) else np.zeros(0, bool)
            weight = np.where(known, times, 0)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], text, weight * is_best[at])
            np.add.at(sums[1], text, weight * documents[at])
            bounds = pa.array(np.searchsorted(text[~known], np.arange(batch.num_rows + 1)).astype(np.int32))
            rest = [pa.ListArray.from_arrays(bounds, pa.array(v[~known].astype(np.int32))) for v in (a, b, times)]
            plain = [c for c in batch.schema.names if c not in ("a", "b", "times")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in plain), pa.array(sums[0]), pa.array(sums[1]), *rest],
                [*plain, "n_best", "count_sum", "a", "b", "times"],
            )

    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name not in ("a", "b", "times"))
    summed = aligned.mapInArrow(add_up, f"{plain}, n_best bigint, count_sum bigint, {PAIRS}")
    if len(frequent) < held_pairs:
        return summed.drop("a", "b", "times")
    summed = staged(summed.withColumn("row", F.monotonically_increasing_id()), "held-link-counts")
    rare = summed.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    more = rare.join(counts.join(best, "a"), ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("documents") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("documents")).alias("more_sum"),
    )
    return (
        summed.join(more, "row", "left")
        .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
        .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0)))
        .drop("row", "more_best", "more_sum", "a", "b", "times")
    )
