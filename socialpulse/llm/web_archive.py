"""WARC archives of web pages, with a two-level index for single captures.

Pages are written as uncompressed WARC records, a payload that an earlier page
already holds as a revisit of it. The index sorts captures by URL with the host
reversed, packs them into compressed blocks, and keeps the first key of every
block in a sparse directory. A lookup searches the directory, then the blocks
that can hold the key, and reads just the records' own bytes.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.staging import open_file, staged

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BREAK = "\r\n"
#: Captures in a block of the index, and records in one archive file.
BLOCK_LINES = 1000
FILE_RECORDS = 5000
#: Blocks that the index keeps together, in bytes, and what is read of an archive at a time.
INDEX_GROUP_BYTES = 1 << 20
HEAD_BYTES = 1 << 18
#: Places of captures that tasks pass on at a time.
PLACES = 10_000
CAPTURED = "2024-01-01T00:00:00Z"


def digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a text's UTF-8 bytes."""
    sha = F.sha1(payload.cast("binary"))

    def letters(i: Column) -> Column:  # five hex digits are four letters
        bits = F.conv(F.substr(sha, i * 5 + 1, F.lit(5)), 16, 10).cast("int")
        pick = lambda shift: F.substr(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1))
        return F.concat(pick(15), pick(10), pick(5), pick(0))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), letters), "")


def target_url() -> Column:
    """The URL that a page (page_id, url) is archived under: one line, never null."""
    line = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(line, F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, file_records: int = FILE_RECORDS) -> None:
    """Write one WARC record per page (page_id, url, html) into a new folder.

    Of pages with equal payloads of at least least_bytes, the one with the
    smallest page_id is a response and the others revisit it. Null html is an
    empty payload, a null url becomes urn:page:<page_id>. Only digests move
    between executors to find repeats, and Spark's writer commits whole files,
    so a lost task leaves no half archive.
    """
    payload = F.coalesce("html", F.lit(""))
    page = pages.select("page_id", "url", payload.alias("payload"), digest(payload).alias("sha"))
    repeated = (
        page.where(F.octet_length("payload") >= least_bytes)
        .groupBy("sha")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = page.join(staged(repeated, "repeated-payloads"), "sha", "left")
    again = (F.col("first") != F.col("page_id")) & (F.octet_length("payload") >= least_bytes)
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(BREAK * 2),
        F.when(again, "").otherwise(F.col("payload")),
    )
    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), target_url()),
        F.lit(f"WARC-Date: {CAPTURED}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), urn("first"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http").cast("string")),
    ]
    records = joined.withColumn("http", http).select(
        F.concat(F.concat_ws(BREAK, *lines), F.lit(BREAK * 2), F.col("http")).alias("record")
    )
    # every record ends with two line breaks, which Spark's text writer adds
    options = {"lineSep": BREAK * 2, "maxRecordsPerFile": file_records}
    records.write.options(**options).text(folder)


def url_key(url: str) -> str:
    """Host parts from the top domain down, then path and query; no tabs."""
    url = url.replace("\t", "%09")
    try:
        parts = urlsplit(url)
        host = parts.hostname
    except ValueError:
        host = None
    if not host:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


class Record(NamedTuple):
    """One WARC record; payload is what it holds itself."""

    headers: dict[str, str]
    payload: bytes
    payload_bytes: int


def parse_record(data: bytes) -> Record:
    """Parse the bytes of one record, without the line breaks that end it."""
    head, _, http = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split(BREAK)[1:])
    http_head, _, payload = http.partition(b"\r\n\r\n")
    size = re.search(rb"Content-Length: (\d+)", http_head)
    return Record(headers, payload, int(size[1]))


def _captures(file: pa.NativeFile) -> Iterator[tuple[str, int, int]]:
    """(url key, offset, length) of every record in an archive of any size.

    Payloads beyond what was read with a record's head are passed over.
    """
    size, at, data, base, width = file.size(), 0, b"", 0, HEAD_BYTES
    while at < size:
        end = data.find(b"\r\n\r\n", at - base) if at < base + len(data) else -1
        if end < 0:
            if base == at and len(data) == size - at:
                raise ValueError(f"no record at byte {at} of an archive")
            width = 2 * width if base == at and data else HEAD_BYTES
            data, base = file.read_at(width, at), at
            continue
        head = data[at - base : end].decode()
        length = base + end + 4 - at + int(head.rsplit("Content-Length: ", 1)[1])
        url = head.split("WARC-Target-URI: ", 1)[1].split(BREAK, 1)[0]
        yield url_key(url), at, length
        at += length + 4


def build_index(spark: SparkSession, archives: str, index: str, block_lines: int = BLOCK_LINES) -> None:
    """Index all archives of a folder into a new folder (first_key, lines, data)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with open_file(path) as file:
                for some in batched(_captures(file), PLACES):
                    keys, starts, lengths = zip(*some)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array([path] * len(keys)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                        ["key", "path", "start", "length"],
                    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[tuple] = []
        for batch in batches:
            lines += zip(*(c.to_pylist() for c in batch.columns))
            while len(lines) >= block_lines:
                yield _block(lines[:block_lines])
                lines = lines[block_lines:]
        if lines:
            yield _block(lines)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archives)
    found = files.where("length > 0").select("path").mapInArrow(
        scan, "key string, path string, start bigint, length bigint"
    )
    found = staged(found, "captures")
    ordered = found.repartitionByRange("key", "path", "start").sortWithinPartitions("key", "path", "start")
    blocks = ordered.mapInArrow(pack, "first_key string, lines int, data binary")
    blocks.write.option("parquet.block.size", INDEX_GROUP_BYTES).parquet(index)


def _block(lines: list[tuple]) -> pa.RecordBatch:
    text = "\n".join("\t".join((key, path, str(start), str(length))) for key, path, start, length in lines)
    return pa.RecordBatch.from_arrays(
        [pa.array([lines[0][0]]), pa.array([len(lines)], pa.int32()), pa.array([zlib.compress(text.encode())], pa.binary())],
        ["first_key", "lines", "data"],
    )


def _unpacked(data: bytes) -> list[tuple[str, str, int, int]]:
    rows = (line.split("\t") for line in zlib.decompress(data).decode().split("\n"))
    return [(key, path, int(start), int(length)) for key, path, start, length in rows]


def _may_hold(first_keys: list[str], key: str) -> range:
    """Which of some sorted stretches, given the first key of each, can hold a key."""
    return range(max(bisect_left(first_keys, key) - 1, 0), bisect_right(first_keys, key))


class _IndexFile:
    """One file of the index: its directory in memory, its blocks read when needed."""

    def __init__(self, path: str) -> None:
        self.file = pq.ParquetFile(open_file(path))
        self.first_keys: list[str] = []
        self.groups: list[tuple[int, int]] = []  # where each block is: row group, row
        for group in range(self.file.num_row_groups):
            keys = self.file.read_row_group(group, ["first_key"])["first_key"].to_pylist()
            self.first_keys += keys
            self.groups += [(group, row) for row in range(len(keys))]
        self.group, self.data = -1, None
        self.block, self.lines = -1, []

    def _lines(self, block: int) -> list[tuple[str, str, int, int]]:
        if block != self.block:
            group, row = self.groups[block]
            if group != self.group:
                self.group, self.data = group, self.file.read_row_group(group, ["data"])["data"]
            self.block, self.lines = block, _unpacked(self.data[row].as_py())
        return self.lines

    def places(self, key: str) -> Iterator[tuple[str, int, int]]:
        """(path, start, length) of every capture under a key."""
        for block in _may_hold(self.first_keys, key):
            lines = self._lines(block)
            at = bisect_left(lines, (key,))
            while at < len(lines) and lines[at][0] == key:
                yield lines[at][1:]
                at += 1


def find_captures(spark: SparkSession, index: str, urls: DataFrame) -> DataFrame:
    """Every capture of some URLs (url), read from the archives by its range.

    URLs with the same host, path and query are the same, and null ones have no
    captures. Each distinct key goes to the index files whose range can hold it. The
    task there searches the file's directory, then the blocks. A URL with very many
    captures stands in several files, and so in several tasks. Gives page_id (text),
    url, payload_bytes and payload_digest of the full payload, record_type and
    refers_to. Digests of responses are computed anew from what was read.
    """
    file = F.col("_metadata.file_path")
    ranges = spark.read.parquet(index).groupBy(file.alias("file")).agg(F.min("first_key").alias("first_key"))
    # one row for each file of the index, at most as many as the index job had tasks
    files = sorted((r["first_key"], r["file"]) for r in ranges.collect())
    first_keys = [key for key, _ in files]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(url_key, batch.column("url").to_pylist()), pa.string())], ["key"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, key) for key in batch.column("key").to_pylist() for n in _may_hold(first_keys, key)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in rows], pa.int32()), pa.array([key for _, key in rows], pa.string())], ["file", "key"]
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def places() -> Iterator[tuple[str, int, int]]:
            number, opened = None, None
            for batch in batches:
                for n, key in zip(*(c.to_pylist() for c in batch.columns)):
                    if n != number:
                        number, opened = n, _IndexFile(files[n][1])
                    yield from opened.places(key)

        for some in batched(places(), PLACES):
            paths, starts, lengths = zip(*some)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())], ["path", "start", "length"]
            )

    wanted = urls.select("url").where("url is not null").distinct().mapInArrow(keys, "key string").distinct()
    routed = wanted.mapInArrow(route, "file int, key string")
    near = routed.repartitionByRange("file", "key").sortWithinPartitions("file", "key")
    found = staged(near.mapInArrow(search, "path string, start bigint, length bigint"), "places")
    # neighbouring ranges go to one task, which opens each file once
    return (
        found.repartitionByRange("path", "start")
        .sortWithinPartitions("path", "start")
        .mapInArrow(
            _describe,
            "page_id string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string",
        )
    )


def _read_ranges(places: Iterable[tuple[str, int, int]]) -> Iterator[Record]:
    """Records at (path, start, length), reading only those bytes."""
    opened, file = None, None
    for path, start, length in places:
        if path != opened:
            file, opened = open_file(path), path
        yield parse_record(file.read_at(length, start))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records at some places, and say what each one holds."""
    text = pa.string()
    schema = pa.schema(
        [("page_id", text), ("url", text), ("payload_bytes", pa.int64()), ("payload_digest", text), ("record_type", text), ("refers_to", text)]
    )
    for batch in batches:
        rows = []
        for record in _read_ranges(zip(*(c.to_pylist() for c in batch.columns))):
            kind, named = record.headers["WARC-Type"], record.headers["WARC-Payload-Digest"]
            own = b32encode(hashlib.sha1(record.payload).digest()).decode()
            rows.append(
                {
                    "page_id": _page(record.headers["WARC-Record-ID"]),
                    "url": record.headers["WARC-Target-URI"],
                    "payload_bytes": len(record.payload) if kind == "response" else record.payload_bytes,
                    "payload_digest": own if kind == "response" else named.removeprefix("sha1:"),
                    "record_type": kind,
                    "refers_to": _page(record.headers.get("WARC-Refers-To")),
                }
            )
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _page(urn: str | None) -> str | None:
    return urn and urn.removeprefix("<urn:page:").removesuffix(">")
