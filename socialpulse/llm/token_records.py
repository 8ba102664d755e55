"""Token ids in record files for training, with an index for reads in any order.

A record holds one text's ids as unsigned integers, of 16 bits where the whole
vocabulary fits and else of 32, framed as
    length (8 bytes) | its masked CRC-32C | ids | their masked CRC-32C
all little-endian, the frame that TFRecord readers know. Records lie in the order
of doc_id, over as many files as there are tasks. The index is a Parquet table
with one row per record. It alone says which files count: a task that is lost or
runs twice leaves a file that no row names.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.llm.checksums import crc32c, masked
from socialpulse.llm.library_tokens import PieceMemory, encode_joined, load_tokenizer, spread
from socialpulse.llm.textarrays import BLANK, LOWER, PUNCTUATION, slices, split_words, text_bytes

BATCH_BYTES = 1 << 22
#: Bytes that one read of a file asks for, unless a record is longer.
READ_BYTES = 1 << 23
FRAME = 16

#: ASCII letters and digits, and marks that always end a word. An apostrophe may
#: begin an ending such as 's, so it stays with its neighbours.
_ALPHANUMERIC = ~PUNCTUATION & (np.arange(256) < 0x80)
_MARK = PUNCTUATION & ~BLANK & (np.arange(256) != 0x27)

INDEX = "part int, file string, id_bytes int, offset bigint, n_tokens bigint, before bigint"


class _Encoder:
    def __init__(self, content: bytes) -> None:
        self.tokenizer = load_tokenizer(content, plain_specials=False)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = PieceMemory()

    def _words(self, words: list[bytes]) -> list[np.ndarray]:
        ids, counts = encode_joined(self.tokenizer, [w.decode() for w in words], " ")
        return np.split(ids, np.cumsum(counts)[:-1])

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Words without their case and punctuation, which makes far fewer of them."""
        lower = LOWER[data]
        if not any(special in lower.tobytes() for special in self.specials):
            letter, mark = _ALPHANUMERIC[lower], _MARK[lower]
            at = np.flatnonzero((letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])) + 1
            data, offsets = np.insert(lower, at, 0x20), offsets + np.searchsorted(at, offsets, "left")
        return split_words(data, offsets, BLANK)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text's followed by end_id, and their counts."""
        words, first_word = self._split(*text_bytes(texts))
        codes, found = self.memory.look_up(words, self._words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        pick, per_word = spread(codes, sizes)
        ids = np.concatenate(found)[pick] if found else np.zeros(0, np.int32)
        ends = np.append(0, np.cumsum(per_word))[first_word[1:]]
        return np.insert(ids, ends, end_id).astype(self.kind(end_id)), np.diff(ends, prepend=0) + 1

    def kind(self, end_id: int) -> str:
        return "<u2" if max(self.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> _Encoder:
    """Kept between the tasks of a Python worker."""
    return _Encoder(content)


def _places(counts: np.ndarray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where heads, ids and last checksums lie in records end to end, in units of an id."""
    per = 4 // kind.itemsize
    sizes = counts + 4 * per
    starts = np.cumsum(sizes) - sizes
    heads = starts[:, None] + np.arange(3 * per)
    ids = np.arange(int(counts.sum())) + np.repeat(4 * per * np.arange(len(counts)) + 3 * per, counts)
    return heads, ids, (starts + counts)[:, None] + np.arange(3 * per, 4 * per)


def _frames(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Head (length and its checksum) and last checksum of each record."""
    sizes = counts * ids.dtype.itemsize
    lengths = np.stack([sizes & 0xFFFFFFFF, sizes >> 32], axis=1).astype("<u4")
    checks = masked(crc32c(lengths.ravel(), np.full(len(counts), 2)))
    return np.column_stack([lengths, checks]).astype("<u4"), masked(crc32c(ids, counts)).astype("<u4")[:, None]


def frame(ids: np.ndarray, counts: np.ndarray) -> bytes:
    """Records of ids end to end; counts says how many each record has."""
    heads, tails = _frames(ids, counts)
    at_heads, at_ids, at_tails = _places(counts, ids.dtype)
    out = np.zeros(at_heads.size + at_ids.size + at_tails.size, ids.dtype)
    out[at_heads], out[at_ids], out[at_tails] = heads.view(ids.dtype), ids, tails.view(ids.dtype)
    return out.tobytes()


def unframe(data: bytes, counts: np.ndarray, id_bytes: int) -> np.ndarray:
    """The ids of records end to end; raises if any length or checksum is wrong."""
    units = np.frombuffer(data, f"<u{id_bytes}")
    at_heads, at_ids, at_tails = _places(counts, units.dtype)
    ids = units[at_ids]
    heads, tails = _frames(ids, counts)
    if not ((units[at_heads] == heads.view(units.dtype)).all() and (units[at_tails] == tails.view(units.dtype)).all()):
        raise ValueError("a record is damaged")
    return ids


def write_records(documents: DataFrame, tokenizer_file: str, folder: str, index: str, end_id: int) -> None:
    """Encode documents (doc_id, text) into record files, and write their index.

    Whole texts are encoded with the tokenizers library, without added special
    tokens; end_id follows each. The tokenizer must ignore case, drop white space,
    and end a token there and between a letter and a mark other than an apostrophe. A null or empty text has end_id alone. Rows that share a
    doc_id have a record each, ordered by a hash of the text; other columns are not read. Both
    folders must be new, and the record folder one that Python workers can write to.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())  # as large as the vocabulary
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    uri = store.makeQualified(path).toString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file = None, None
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.records"
        offset = before = 0
        try:
            for batch in slices(batches, "text", BATCH_BYTES):
                if file is None:
                    encoder = _encoder(content.value)
                    target, inner = fs.FileSystem.from_uri(uri)
                    file = target.open_output_stream(f"{inner}/{name}")
                ids, counts = encoder.encode(batch.column("text"), end_id)
                file.write(frame(ids, counts))
                sizes = ids.itemsize * counts + FRAME
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(np.full(len(counts), part, np.int32)),
                        pa.array([name] * len(counts), pa.string()),
                        pa.array(np.full(len(counts), ids.itemsize, np.int32)),
                        pa.array(offset + np.cumsum(sizes) - sizes),
                        pa.array(counts),
                        pa.array(before + np.cumsum(counts) - counts),
                    ],
                    ["doc_id", "part", "file", "id_bytes", "offset", "n_tokens", "before"],
                )
                offset += int(sizes.sum())
                before += len(ids)
        finally:
            if file is not None:
                file.close()

    # Samples of the keys pass through the driver, so they hold no texts.
    key = ["doc_id", F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*key)
    kind = documents.schema["doc_id"].dataType.simpleString()
    records = ordered.sortWithinPartitions(*key).mapInArrow(write, f"doc_id {kind}, {INDEX}")
    records.write.parquet(index)


def read_records(spark: SparkSession, folder: str, index: str | DataFrame) -> DataFrame:
    """Read the records that an index names, or some rows of it in any order.

    Gives doc_id, part and before (the file's number, and the ids before the record in
    it), n_tokens, and ids as 32-bit little-endian integers. Neighbouring records are read at
    once, and every checksum is compared.
    """
    rows = spark.read.parquet(index) if isinstance(index, str) else index
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = fs.FileSystem.from_uri(uri)
        opened, file = None, None
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            offsets = batch.column("offset").to_numpy()
            names = batch.column("file").dictionary_encode()
            files = names.indices.to_numpy()
            widths = batch.column("id_bytes").to_numpy()
            sizes = widths * counts + FRAME
            apart = (files[1:] != files[:-1]) | (offsets[1:] != offsets[:-1] + sizes[:-1])
            full = np.diff(np.cumsum(sizes) // READ_BYTES) > 0
            cuts = [0, *(np.flatnonzero(apart | full) + 1).tolist(), len(counts)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                name = names.dictionary[int(files[a])].as_py()
                if name != opened:
                    file, opened = store.open_input_file(f"{inner}/{name}"), name
                data = file.read_at(int(sizes[a:b].sum()), int(offsets[a]))
                ids = unframe(data, counts[a:b], int(widths[a])).astype("<u4")
                bounds = pa.py_buffer((4 * np.append(0, np.cumsum(counts[a:b]))).astype(np.int64))
                values = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), b - a, [None, bounds, pa.py_buffer(ids.tobytes())]
                )
                own = batch.slice(a, b - a).select(["doc_id", "part", "before", "n_tokens"])
                yield own.append_column("ids", values.cast(pa.binary()))

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc_id {kind}, part int, before bigint, n_tokens bigint, ids binary")


def with_starts(records: DataFrame, index: DataFrame) -> DataFrame:
    """Replace part and before by start: the ids in all records before, over all files."""
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # a row for each file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("file_start"))
    return records.join(starts, "part").withColumn("start", F.col("file_start") + F.col("before")).drop(
        "part", "before", "file_start"
    )
