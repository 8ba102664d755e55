"""Remove passages that an earlier document already holds, byte for byte.

A passage of LENGTH bytes counts as repeated when it also starts in a document
with a smaller id. Sorting every suffix of a corpus would move far more data
than the corpus has, so only some suffixes are sorted: those at anchors, which
are places chosen by the bytes around them alone. Every passage holds an anchor
at the same place wherever it stands. Anchors that occur in one document only are
left out, and the others travel with the bytes around them.

The suffixes are range-partitioned by their leading bytes at splitters taken
from a sample. Each bucket sorts its own by multikey sort, eight bytes at a
time, and compares neighbours. Equal heads never part at a splitter; those so
frequent that they would fill a bucket are dealt out by whole passage instead,
so no comparison needs two buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.textarrays import slices, text_bytes

LENGTH = 50
HEAD = 25
SIDE = LENGTH - HEAD
WIDTH = HEAD + 2 * SIDE

BATCH_BYTES = 4 << 20
#: Documents sampled to place the splitters; every document is then compared.
SAMPLE = 20_000
#: Suffixes that a bucket should hold.
BUCKET_ROWS = 300_000
#: The map of shared anchors: parts of the hash range, and bits in all.
PART_BITS, MAP_BITS = 10, 28
#: Bytes of a hash that are compared within its part; a chance match only adds
#: an anchor to those that are compared in full.
_KEPT_BYTES = 4

_CODES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    up, down = (np.full(n, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[:1] = down[:1] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every stretch of width bytes along the last axis."""
    n = data.shape[-1]
    up, down = _powers(n + 1)
    sums = np.zeros((*data.shape[:-1], n + 1), np.uint64)
    np.cumsum(_CODES[data] * down[:n], axis=-1, out=sums[..., 1:])
    return _mixed((sums[..., width:] - sums[..., :-width]) * up[: n - width + 1])


def _slide(x: np.ndarray, width: int, least) -> np.ndarray:
    """Minimum or maximum of every window, by doubling."""
    n = 1
    while 2 * n <= width:
        x = least(x[:-n], x[n:])
        n *= 2
    return least(x[: len(x) - (width - n)], x[width - n :]) if width > n else x


class Anchors(NamedTuple):
    at: np.ndarray
    hashes: np.ndarray
    text: np.ndarray


def anchors(data: np.ndarray, offsets: np.ndarray) -> Anchors:
    """Heads that have the least hash in some passage around them."""
    pad = np.zeros(WIDTH, np.uint8)
    hashes = window_hashes(np.concatenate([pad, data, pad]), HEAD)
    least = _slide(hashes, SIDE + 1, np.minimum)
    chosen = np.flatnonzero(hashes[SIDE : SIDE + len(least) - SIDE] == _slide(least, SIDE + 1, np.maximum)) + SIDE
    at = chosen - WIDTH
    inside = (at >= 0) & (at < len(data))
    at, found = at[inside], hashes[chosen[inside]]
    text = np.searchsorted(offsets, at, side="right") - 1
    whole = at + HEAD <= offsets[text + 1]
    return Anchors(at[whole], found[whole], text[whole])


def _shared_map(documents: DataFrame):
    """Broadcast map of head hashes that occur in two or more documents."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            found = anchors(*text_bytes(batch.column("text")))
            order = np.lexsort((found.text, found.hashes))
            heads, text = found.hashes[order], found.text[order]
            # one entry for each document, two at most
            fresh = np.append(True, (heads[1:] != heads[:-1]) | (text[1:] != text[:-1]))
            heads = heads[fresh] >> np.uint64(64 - PART_BITS - 8 * _KEPT_BYTES)
            third = np.append([False, False], heads[2:] == heads[:-2])[: len(heads)]
            heads = heads[~third]
            parts = (heads >> np.uint64(8 * _KEPT_BYTES)).astype(np.int64)
            short = heads.view(np.uint8).reshape(-1, 8)[:, :_KEPT_BYTES]
            edges = np.searchsorted(parts, np.arange((1 << PART_BITS) + 1))
            used = np.flatnonzero(np.diff(edges))
            rows = [short[edges[p] : edges[p + 1]].tobytes() for p in used]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(rows, pa.binary())], ["part", "heads"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = MAP_BITS - PART_BITS
        for part, rows in groupby(_rows(batches), key=lambda r: r[0]):
            short = np.frombuffer(b"".join(heads for _, heads in rows), np.uint8).reshape(-1, _KEPT_BYTES)
            heads = np.zeros((len(short), 8), np.uint8)
            heads[:, :_KEPT_BYTES] = short
            heads = np.sort(heads.view(np.uint64).ravel())
            again = heads[1:][heads[1:] == heads[:-1]] >> np.uint64(8 * _KEPT_BYTES - width)
            bits = np.zeros(1 << width, bool)
            bits[again.astype(np.int64)] = True
            packed = np.packbits(bits, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed], pa.binary())], ["part", "heads"])

    found = documents.select("text").mapInArrow(hashes, "part int, heads binary")
    marked = found.repartition("part").sortWithinPartitions("part").mapInArrow(mark, found.schema)
    bits = np.zeros((1 << PART_BITS, 1 << (MAP_BITS - PART_BITS - 3)), np.uint8)
    for row in marked.toLocalIterator():  # one row of fixed size for each part
        bits[row["part"]] = np.frombuffer(row["heads"], np.uint8)
    return documents.sparkSession.sparkContext.broadcast(bits.ravel())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


class Split(NamedTuple):
    """Where buckets end, by the first eight bytes, and heads too frequent for one."""

    buckets: int
    ends: np.ndarray
    frequent: np.ndarray


def _leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as a number that sorts like them."""
    return np.ascontiguousarray(data[at[:, None] + np.arange(8)]).view(">u8").ravel().astype(np.uint64)


def _splitters(documents: DataFrame, sample: int = SAMPLE, bucket_rows: int = BUCKET_ROWS) -> Split:
    """Quantiles of the leading bytes in a sample of documents."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            found = anchors(data, offsets)
            signed = (_leading(data, found.at) ^ np.uint64(1 << 63)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed), pa.array(found.hashes.astype(np.int64))], ["lead", "head"])

    count = documents.count()
    part = min(1.0, sample / max(count, 1))
    drawn = documents.select("text").sample(part, seed=1).mapInArrow(lead, "lead bigint, head bigint")
    drawn = drawn.checkpoint()
    n = drawn.count()
    buckets = max(1, round(n / part / 3 / bucket_rows))
    if buckets == 1:
        return Split(1, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    shares = [i / buckets for i in range(1, buckets)]
    ends = drawn.agg(F.percentile_approx("lead", shares, 10 * buckets)).first()[0]
    often = drawn.groupBy("head").count().where(F.col("count") > max(n / buckets / 4, 8))
    frequent = [r["head"] for r in often.toLocalIterator()]  # at most four for each bucket
    unsigned = np.unique(np.array(ends, np.int64)).astype(np.uint64) ^ np.uint64(1 << 63)
    return Split(buckets, unsigned, np.sort(np.array(frequent, np.int64).astype(np.uint64)))


class Suffixes(NamedTuple):
    """Bytes around anchors, where they stand, and which passages to compare.

    left and right count the bytes of the same text on each side of the head;
    only is the one passage to compare (its shift), or -1 for all.
    """

    around: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    left: np.ndarray
    right: np.ndarray
    only: np.ndarray

    def take(self, rows) -> Suffixes:
        return Suffixes(*(x[rows] for x in self))

    def packed(self) -> bytes:
        return zstandard.compress(b"".join(np.ascontiguousarray(x).tobytes() for x in self))

    @staticmethod
    def unpacked(blobs: list[bytes]) -> Suffixes:
        kinds = [np.uint8, np.int64, np.int32, np.int8, np.int8, np.int8]
        widths = np.array([WIDTH, 8, 4, 1, 1, 1])
        parts = []
        for blob in map(zstandard.decompress, blobs):
            n = len(blob) // int(widths.sum())
            cuts = np.append(0, np.cumsum(widths * n))
            parts.append([np.frombuffer(blob, k, n * WIDTH if i == 0 else n, cuts[i]) for i, k in enumerate(kinds)])
        columns = [np.concatenate(c) for c in zip(*parts)]
        return Suffixes(columns[0].reshape(-1, WIDTH), *columns[1:])


def _suffixes(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, found: Anchors) -> Suffixes:
    padded = np.concatenate([np.zeros(SIDE, np.uint8), data, np.zeros(SIDE, np.uint8)])
    around = padded[found.at[:, None] + np.arange(WIDTH)]
    left = np.minimum(found.at - offsets[found.text], SIDE).astype(np.int8)
    right = np.minimum(offsets[found.text + 1] - found.at - HEAD, SIDE).astype(np.int8)
    place = np.arange(WIDTH)
    around[(place < SIDE - left[:, None]) | (place >= SIDE + HEAD + right[:, None])] = 0
    start = (found.at - offsets[found.text] - SIDE).astype(np.int32)
    return Suffixes(around, ids[found.text], start, left, right, np.full(len(start), -1, np.int8))


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """Order of equally long byte strings: eight bytes at a time, ties alone go on."""
    width = -(-rows.shape[1] // 8) * 8
    padded = np.zeros((len(rows), width), np.uint8)
    padded[:, : rows.shape[1]] = rows
    words = padded.view(">u8").astype(np.uint64)
    order = np.argsort(words[:, 0], kind="stable")
    tied = np.zeros(len(order), np.int64)
    for depth in range(1, words.shape[1]):
        previous = words[order, depth - 1]
        fresh = np.append(True, (previous[1:] != previous[:-1]) | (tied[1:] != tied[:-1]))[: len(order)]
        tied = np.cumsum(fresh)
        alone = fresh & np.append(fresh[1:], True)[: len(fresh)]
        open_rows = np.flatnonzero(~alone)
        if not len(open_rows):
            break
        part = order[open_rows]
        order[open_rows] = part[np.lexsort((words[part, depth], tied[open_rows]))]
    return order


def _first_of_equal(rows: Suffixes) -> np.ndarray:
    """For each row, the least document with the same bytes and sides."""
    order = multikey_order(
        np.column_stack([rows.around, rows.left.view(np.uint8), rows.right.view(np.uint8), rows.only.view(np.uint8)])
    )
    sorted_rows = rows.take(order)
    same = np.ones(max(len(order) - 1, 0), bool)
    for column in (sorted_rows.around, sorted_rows.left, sorted_rows.right, sorted_rows.only):
        equal = column[1:] == column[:-1]
        same &= equal.all(1) if equal.ndim == 2 else equal
    begins = np.flatnonzero(np.append(True, ~same)[: len(order)])
    least = np.minimum.reduceat(sorted_rows.doc, begins) if len(begins) else rows.doc
    found = np.empty(len(order), np.int64)
    found[order] = np.repeat(least, np.diff(np.append(begins, len(order))))
    return found


def repeated_spans(rows: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, start, end) of passages that rows of smaller documents hold as well."""
    first = np.full(len(rows.doc), SIDE + 1)
    last = np.full(len(rows.doc), -1)
    rows_by_doc = np.argsort(rows.doc, kind="stable")
    ordered = rows.take(rows_by_doc)
    hashes = np.concatenate(
        [window_hashes(ordered.around[i : i + 20_000], LENGTH) for i in range(0, len(rows.doc), 20_000)]
        or [np.zeros((0, SIDE + 1), np.uint64)]
    )
    for shift in range(SIDE + 1):
        usable = (ordered.left >= SIDE - shift) & (ordered.right >= shift)
        usable = np.flatnonzero(usable & ((ordered.only < 0) | (ordered.only == shift)))
        own = hashes[usable, shift]
        order = np.argsort(own, kind="stable")  # equal passages stay in order of document
        own, docs = own[order], ordered.doc[usable[order]]
        begins = np.append(True, own[1:] != own[:-1])[: len(own)]
        earliest = docs[np.flatnonzero(begins)[np.cumsum(begins) - 1]] if len(own) else docs
        hit = rows_by_doc[usable[order[docs > earliest]]]
        first[hit] = np.minimum(first[hit], shift)
        last[hit] = shift
    found = np.flatnonzero(last >= 0)
    # all passages around one anchor overlap, so they cover one stretch
    return rows.doc[found], rows.start[found] + first[found], rows.start[found] + last[found] + LENGTH


def _spans_batch(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Joined spans, each as one number: start, then end."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order].astype(np.int64), end[order].astype(np.int64)
    fresh = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]))[: len(doc)]
    begins = np.flatnonzero(fresh)
    ends = np.maximum.reduceat(end, begins) if len(begins) else end
    return pa.RecordBatch.from_arrays([pa.array(doc[begins]), pa.array(start[begins] << 32 | ends)], ["doc_id", "span"])


def _find(documents: DataFrame, sample: int, bucket_rows: int) -> DataFrame:
    """(doc_id, span) of all repeated passages; spans of a document may overlap."""
    shared, split = _shared_map(documents), _splitters(documents, sample, bucket_rows)
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            found = anchors(data, offsets)
            slots = (found.hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)
            marked = (shared.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
            found = Anchors(*(x[marked] for x in found))
            rows = _suffixes(data, offsets, batch.column("doc_id").to_numpy(), found)
            leads = _leading(data, found.at)
            bucket = np.searchsorted(split.ends, leads, side="right")
            often = np.isin(found.hashes, split.frequent)
            if often.any():
                rows, bucket = _by_passage(rows, bucket, often, split.buckets)
            # of equal rows here, the first document speaks for all
            least = _first_of_equal(rows)
            later = rows.doc > least
            order = np.argsort(bucket[~later], kind="stable")
            kept, bucket = rows.take(np.flatnonzero(~later)[order]), bucket[~later][order]
            edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
            blobs = [kept.take(slice(a, b)).packed() for a, b in zip(edges, np.append(edges[1:], len(bucket)))]
            yield _dealt(bucket[edges], blobs, 0)
            known = _settled(rows.take(later))
            if len(known[0]):
                yield _dealt(known[0][:1] % split.buckets, [zstandard.compress(b"".join(x.astype(np.int64).tobytes() for x in known))], 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, settled), rows in groupby(_rows(batches), key=lambda r: r[:2]):
            if settled:
                for _, _, blob in rows:
                    yield _spans_batch(*np.frombuffer(zstandard.decompress(blob), np.int64).reshape(3, -1))
            else:
                yield _spans_batch(*repeated_spans(Suffixes.unpacked([blob for _, _, blob in rows])))

    dealt = texts.mapInArrow(deal, "bucket int, settled int, suffixes binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "settled").mapInArrow(
        compare, "doc_id bigint, span bigint"
    )


def _dealt(buckets, blobs: list[bytes], settled: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets, pa.int32()), pa.array([settled] * len(blobs), pa.int32()), pa.array(blobs, pa.binary())],
        ["bucket", "settled", "suffixes"],
    )


def _settled(rows: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of rows that equal one of a smaller document."""
    first = np.where(rows.only < 0, SIDE - rows.left, rows.only).astype(np.int64)
    last = np.where(rows.only < 0, rows.right, rows.only).astype(np.int64)
    full = first <= last
    start = rows.start[full]
    return rows.doc[full], start + first[full], start + last[full] + LENGTH


def _by_passage(rows: Suffixes, bucket: np.ndarray, often: np.ndarray, buckets: int) -> tuple[Suffixes, np.ndarray]:
    """Replace frequent heads by one row for each passage, dealt by its own hash.

    Such a row holds nothing but its passage, so equal ones meet before they
    are sent, and what differs around a common line spreads over all buckets.
    """
    parts, places = [rows.take(~often)], [bucket[~often]]
    common = rows.take(often)
    for shift in range(SIDE + 1):
        usable = (common.left >= SIDE - shift) & (common.right >= shift)
        own = common.take(usable)
        around = own.around.copy()
        around[:, :shift] = around[:, shift + LENGTH :] = 0
        sides = np.full(len(around), SIDE, np.int8)
        parts.append(own._replace(around=around, left=sides, right=sides, only=np.full(len(around), shift, np.int8)))
        hashes = window_hashes(around, LENGTH)[:, shift] if len(around) else np.zeros(0, np.uint64)
        places.append((hashes % np.uint64(buckets)).astype(np.int64))
    return Suffixes(*map(np.concatenate, zip(*parts))), np.concatenate(places)


def remove_repeats(documents: DataFrame, sample: int = SAMPLE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per document: doc_id, n_bytes, spans, kept.

    spans are the removed byte ranges (start, end), joined and in order; kept is
    what is left of the text's UTF-8 bytes, which may cut a character. Repeats
    are judged on the whole input: a passage stays in the document with the
    smallest id that holds it. Null texts are empty. Reads doc_id (whole
    numbers, each once) and text.
    """
    spans = _find(documents, sample, bucket_rows).groupBy("doc_id").agg(F.sort_array(F.collect_list("span")).alias("found"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor().compress
        for batch in slices(batches, "text", BATCH_BYTES):
            packed = [squeeze((text.as_py() or "").encode()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches, "text", BATCH_BYTES // 2):
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found")):
                whole, joined = unpack(text.as_py()), []
                for span in found.as_py() or ():
                    start, end = span >> 32, span & 0xFFFFFFFF
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], end)
                    else:
                        joined.append([start, end])
                edges = [0, *(x for pair in joined for x in pair), len(whole)]
                sizes.append(len(whole))
                removed.append([{"start": a, "end": b} for a, b in joined])
                kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "doc_id bigint, text binary")
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary"
    )
