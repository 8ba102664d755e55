"""Find benchmark passages in training documents and drop the documents.

Each block of documents becomes a suffix array over word numbers; every suffix
of the benchmark is looked up in it by binary search, which gives all places
where a window of the benchmark stands word for word. Windows that follow each
other in the document and in the item alike make up the longest matches.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.staging import open_file, staged
from socialpulse.llm.textarrays import LOWER, PUNCTUATION, slices, split_words, text_bytes

WINDOW = 13
BATCH_BYTES = 8 << 20
#: A benchmark's windows are kept in parts made of about so many bytes of text.
PART_BYTES = 8 << 20
#: Tasks hold all parts up to this size together, and read larger ones one by one.
HELD_BYTES = 64 << 20
#: Pairs of places, in the documents and in the benchmark, that are compared at a time.
PAIRS = 1 << 21

HITS = "struct<item_id:string,start:int,end:int>"


class Queries(NamedTuple):
    """Distinct windows of one part of a benchmark, as numbers of its own words."""

    words: pa.Array
    windows: np.ndarray  # (n, width), zero-padded
    lengths: np.ndarray
    #: Places of window i are those from edges[i] to edges[i + 1]: where in the
    #: part, in which item, and the words before and after (-1 at the item's ends).
    edges: np.ndarray
    places: np.ndarray
    items: np.ndarray
    before: np.ndarray
    after: np.ndarray
    names: pa.Array


def _words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = text_bytes(column)
    return split_words(LOWER[data], offsets, PUNCTUATION)


def benchmark_queries(names: pa.Array, texts: pa.Array, width: int = WINDOW) -> Queries:
    """All windows of width words; a shorter text is one window."""
    words, bounds = _words(texts)
    known = words.dictionary_encode()
    codes = known.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    item = np.repeat(np.arange(len(texts)), np.diff(bounds))
    first, last = bounds[:-1][item], bounds[1:][item]
    every = np.arange(len(codes))
    places = np.flatnonzero((last - every >= width) | (every == first))
    windows = _rows(codes, places, last[places] - places, width)
    keys = _keys(windows)
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    ends = np.minimum(places + width, last[places])
    return Queries(
        known.dictionary,
        windows[order][new],
        (ends - places)[new],
        np.append(new, len(places)),
        places,
        item[places],
        np.where(places > first[places], codes[places - 1], -1),
        np.where(ends < last[places], np.append(codes, 0)[ends], -1),
        names,
    )


def _rows(codes: np.ndarray, places: np.ndarray, room: np.ndarray, width: int) -> np.ndarray:
    """The width words from each place on, with zeros beyond the text's end."""
    padded = np.concatenate([codes, np.zeros(width, codes.dtype)]).astype(np.uint32)
    rows = padded[places[:, None] + np.arange(width)]
    rows[np.arange(width) >= room[:, None]] = 0
    return rows


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort alike."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _after(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The least rows beyond everything that begins with each window."""
    last = windows.copy()
    last[np.arange(len(last)), lengths - 1] += 1
    return last


def find_windows(codes: np.ndarray, bounds: np.ndarray, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
    """(word position, window) of every occurrence, never across texts."""
    width = queries.windows.shape[1]
    # Only suffixes whose first words stand at the head of a window can match.
    head = min(int(queries.lengths.min()), 3)
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
    suffixes = np.flatnonzero((codes > 0) & (room >= head))
    padded = np.concatenate([codes, np.zeros(head, np.int64)])
    mix = lambda parts: sum(p.astype(np.uint64) << np.uint64(21 * i) for i, p in enumerate(parts))
    wanted = np.unique(mix([queries.windows[:, i] for i in range(head)]))
    own = mix([padded[suffixes + i] for i in range(head)])
    suffixes = suffixes[wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own]
    keys = _keys(_rows(codes, suffixes, room[suffixes], width))
    order = np.argsort(keys, kind="stable")
    array, suffixes = keys[order], suffixes[order]
    low = np.searchsorted(array, _keys(queries.windows))
    high = np.searchsorted(array, _keys(_after(queries.windows, queries.lengths)))
    window, at = _spread(low, high - low)
    return suffixes[at], window


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges that begin at starts, and the range it is from."""
    source = np.repeat(np.arange(len(counts)), counts)
    return source, np.arange(len(source)) + (starts - np.cumsum(counts) + counts)[source]


def longest_matches(words: pa.Array, bounds: np.ndarray, queries: Queries) -> np.ndarray:
    """Rows of (text, item, start, end): the passages that a text shares with an item
    word for word, of a window or more, and that no longer one of this item holds.
    """
    if not len(queries.windows) or not len(words):
        return np.zeros((0, 4), np.int64)
    codes = pc.fill_null(pc.index_in(words, value_set=queries.words), -1).to_numpy(zero_copy_only=False)
    codes = codes.astype(np.int64) + 1
    at, window = find_windows(codes, bounds, queries)
    # the words before and at each position; nothing equals what is before a text
    before, after = np.append(0, codes), np.append(codes, 0)
    before[bounds] = -2
    last = np.repeat(bounds[1:], np.diff(bounds))
    counts = np.diff(queries.edges)[window]
    starts, ends = [], []
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS)) + 1
    for part in np.split(np.arange(len(at)), cuts):
        source, place = _spread(queries.edges[window[part]], counts[part])
        start = at[part][source]
        end = start + queries.lengths[window[part]][source]
        item, shift = queries.items[place], start - queries.places[place]
        opens = before[start] != queries.before[place]
        closes = (end == last[start]) | (after[end] != queries.after[place])
        starts.append(np.column_stack([item, shift, start])[opens])
        ends.append(np.column_stack([item, shift, end])[closes])
    # along one shift of the item against the texts, starts and ends take turns
    starts, ends = (rows[np.lexsort(rows.T[::-1])] for rows in map(np.concatenate, (starts, ends)))
    item, start, end = starts[:, 0], starts[:, 2], ends[:, 2]
    text = np.searchsorted(bounds, start, side="right") - 1
    order = np.lexsort((-end, start, item, text))
    text, item, start, end = text[order], item[order], start[order], end[order]
    # groups of one text and item lie apart on a line, so a running maximum never leaves its group
    group = np.cumsum(np.append(0, (np.diff(text) != 0) | (np.diff(item) != 0)))[: len(text)]
    reach = np.maximum.accumulate(end + group * (len(codes) + 1))
    kept = np.append(True, reach[1:] > reach[:-1])[: len(text)]
    first = bounds[text]
    return np.column_stack([text, item, start - first, end - first])[kept]


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW, part_bytes: int = PART_BYTES
) -> DataFrame:
    """One row per document: doc_id, n_words, matches.

    matches holds (item_id, start, end) for the longest passages of words, end
    exclusive, that the document shares with that item word for word: width words
    or more, or the whole of a shorter item. Words are runs of letters and digits in
    lower case; null texts have none. The benchmark's windows are built by Spark
    into parts of bounded size, which the tasks read. Reads doc_id and text, item_id
    and text; rows that share an id stay apart.
    """
    parts = _staged_parts(benchmark, width, part_bytes)
    files = parts.inputFiles()
    small = (parts.agg(F.sum(F.length("data"))).first()[0] or 0) <= HELD_BYTES

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(_read_parts(files)) if small else None
        for batch in slices(batches, "text", BATCH_BYTES):
            words, bounds = _words(batch.column("text"))
            matches = _match_lists(words, bounds, held if small else _read_parts(files))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), matches],
                ["doc_id", "n_words", "matches"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, n_words bigint, matches array<{HITS}>"
    )


def _staged_parts(benchmark: DataFrame, width: int, part_bytes: int) -> DataFrame:
    """A table with one row (data) for each part of the benchmark."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", part_bytes):
            queries = benchmark_queries(batch.column("item_id"), batch.column("text"), width)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(queries)], pa.binary())], ["data"])

    return staged(items.coalesce(size // part_bytes + 1).mapInArrow(build, "data binary"), "benchmark-windows")


def _read_parts(files: list[str]) -> Iterator[Queries]:
    for uri in files:
        with open_file(uri) as file:
            for batch in pq.ParquetFile(file).iter_batches(1):
                yield from map(pickle.loads, batch.column("data").to_pylist())


def _match_lists(words: pa.Array, bounds: np.ndarray, parts: Iterable[Queries]) -> pa.Array:
    """The matches of each text with all parts."""
    rows, names = [np.zeros((0, 4), np.int64)], [pa.array([], pa.string())]
    for queries in parts:
        rows.append(longest_matches(words, bounds, queries))
        names.append(queries.names.take(pa.array(rows[-1][:, 1])))
    found = np.concatenate(rows)
    order = np.argsort(found[:, 0], kind="stable")
    text, _, start, end = found[order].T
    hits = pa.StructArray.from_arrays(
        [pa.concat_arrays(names).take(pa.array(order)), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
        ["item_id", "start", "end"],
    )
    edges = np.searchsorted(text, np.arange(len(bounds))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), hits)


def judge_contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW, least_percent: int = 5
) -> DataFrame:
    """benchmark_matches with the hit words, the items found and a verdict.

    A document is contaminated when at least least_percent of its words lie in
    windows of the benchmark.
    """
    spans = F.sort_array(F.transform("matches", lambda m: F.struct(m["start"], m["end"])))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    n_hit = F.aggregate(
        spans,
        start,
        lambda s, m: F.struct(
            F.greatest(s["end"], m["end"]).alias("end"),
            (s["n"] + F.greatest(m["end"] - F.greatest(s["end"], m["start"]), F.lit(0))).alias("n"),
        ),
        lambda s: s["n"],
    )
    items = F.sort_array(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    judged = benchmark_matches(documents, benchmark, width).withColumns({"n_hit": n_hit, "items": items})
    return judged.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))
    )
