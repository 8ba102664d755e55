"""Byte-level BPE: texts to token ids and back, with a given rank file.

Pieces are found without a regular expression: every code point gets a class,
and a small automaton over the classes marks where a piece begins. Its
transition functions compose associatively, so blocks of text are composed
side by side and then linked. Distinct pieces are merged once per batch.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from socialpulse.llm.textarrays import slices, text_bytes

# Symbols the automaton reads.
(END, LETTER, NUMBER, OTHER, SPACE, BLANK, LAST_SPACE, LAST_BLANK, SHORT, LONG) = range(10)

# States: what the piece before the next character is.
(FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, ONE_MORE, TWO_MORE) = range(8)

BLOCK = 256
BATCH_BYTES = 4 << 20
BATCH_TOKENS = 1 << 20


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """next[symbol, state], and begins[symbol, state]: a piece begins here.

    LAST_SPACE and LAST_BLANK are white space right before a visible character:
    such a space joins the piece after it, other white space stands alone.
    SHORT and LONG are apostrophes that lead a contraction of one or two letters
    where a piece begins with them.
    """
    to = np.zeros((10, 8), np.uint8)
    begins = np.ones((10, 8), bool)
    for symbol, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        to[symbol] = state
        begins[symbol, [state, AFTER_SPACE]] = False
    for symbol in (SPACE, BLANK):
        to[symbol] = IN_BLANKS
        begins[symbol, IN_BLANKS] = False
    to[LAST_SPACE] = AFTER_SPACE
    to[LAST_BLANK] = FRESH
    for symbol, state in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        to[symbol] = state
        to[symbol, [IN_OTHERS, AFTER_SPACE]] = IN_OTHERS
        begins[symbol, [IN_OTHERS, AFTER_SPACE]] = False
    to[:, TWO_MORE], begins[:, TWO_MORE] = ONE_MORE, False
    to[:, ONE_MORE], begins[:, ONE_MORE] = FRESH, False
    to[END], begins[END] = FRESH, True
    return to, begins


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point; white space by the Unicode property."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array(
        [kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8
    )
    table[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    table[0x20] = SPACE
    return table


def _symbols(points: np.ndarray) -> np.ndarray:
    """Symbols of code points; a 0xFFFFFFFF separates texts."""
    apart = points == 0xFFFFFFFF
    symbols = _classes()[np.where(apart, 0, points)]
    symbols[apart] = END
    blank = (symbols == SPACE) | (symbols == BLANK)
    last = blank.copy()
    last[:-1] &= ~blank[1:] & ~apart[1:]
    last[-1:] = False
    symbols[last] += LAST_SPACE - SPACE
    quotes = np.flatnonzero(points == ord("'"))
    follow = np.concatenate([points, np.zeros(2, points.dtype)])
    one, two = follow[quotes + 1], follow[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = one.astype(np.int64) << 32 | two
    symbols[quotes[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return symbols


def piece_starts(points: np.ndarray) -> np.ndarray:
    """For every code point, whether a piece begins there."""
    if not len(points):
        return np.zeros(0, bool)
    to, begins = transitions()
    symbols = _symbols(points)
    rows = -(-len(symbols) // BLOCK)
    padded = np.zeros(rows * BLOCK, np.uint8)  # END beyond the last text
    padded[: len(symbols)] = symbols
    grid = np.ascontiguousarray(padded.reshape(rows, BLOCK).T)
    # compose each block's transitions: from every state at its start to its end
    composed = np.repeat(np.arange(8, dtype=np.uint8)[None], rows, 0)
    flat = to.reshape(-1)
    for column in grid:
        composed = flat[(column[:, None].astype(np.int16) << 3) + composed]
    # link the blocks, then replay each from its own first state
    state = np.zeros(rows, np.uint8)
    now = FRESH
    for row, ends in enumerate(composed.tolist()):
        state[row] = now
        now = ends[now]
    starts = np.zeros((BLOCK, rows), bool)
    marks = begins.reshape(-1)
    for at, column in enumerate(grid):
        step = (column.astype(np.int16) << 3) + state
        starts[at] = marks[step]
        state = flat[step]
    return starts.T.reshape(-1)[: len(symbols)]


class Vocabulary:
    """Ranks of a tiktoken file, with the merge of ranked neighbours."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines.splitlines() if x)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces: dict[bytes, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece: always join the lowest-ranked pair, leftmost first."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        return self._merge_short(piece) if len(piece) <= 64 else self._merge_long(piece)

    def _merge_short(self, piece: bytes) -> tuple[int, ...]:
        """Looks through all pairs for each merge, which is quickest for words."""
        rank, none = self.ranks.get, 1 << 40
        cuts = list(range(len(piece) + 1))
        pairs = [rank(piece[i : i + 2], none) for i in cuts[:-2]]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(piece[cuts[i] : cuts[i + 2]], none)
            if i:
                pairs[i - 1] = rank(piece[cuts[i - 1] : cuts[i + 1]], none)
        return tuple(self.ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:]))

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """Keeps the pairs in a heap, so time grows little faster than length."""
        ranks, n = self.ranks, len(piece)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        live = [True] * n
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, end = heapq.heappop(queue)
            j = after[i] if live[i] else n
            if j >= n or after[j] != end:
                continue
            live[j] = False
            after[i] = end
            if end < n:
                before[end] = i
                if (r := ranks.get(piece[i : after[end]])) is not None:
                    heapq.heappush(queue, (r, i, after[end]))
            if (h := before[i]) >= 0 and (r := ranks.get(piece[h:end])) is not None:
                heapq.heappush(queue, (r, h, end))
        return tuple(ranks[piece[i : after[i]]] for i in range(n) if live[i])

    def encode(self, piece: bytes, keep: int = 200_000) -> tuple[int, ...]:
        found = self.pieces.get(piece)
        if found is None:
            found = self.merge(piece)
            if len(self.pieces) < keep and len(piece) <= 64:
                self.pieces[piece] = found  # frequent pieces come early
        return found


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    """Kept between the tasks of a Python worker."""
    return Vocabulary(ranks)


def encode_batch(column: pa.Array, vocabulary: Vocabulary) -> tuple[pa.Array, pa.Array]:
    """Token ids of each text, and the byte offset at which each token begins."""
    data, offsets = text_bytes(column)
    n = len(column)
    heads = (data & 0xC0) != 0x80  # first bytes of code points
    at = np.flatnonzero(heads)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    first = np.searchsorted(at, offsets[:-1])
    gaps = first + np.arange(n)  # a separator before each text
    spaced = np.full(len(points) + n, 0xFFFFFFFF, np.uint32)
    real = np.ones(len(spaced), bool)
    real[gaps] = False
    spaced[real] = points
    begins = at[piece_starts(spaced)[real]]
    bounds = np.append(begins, len(data)).astype(np.int64)
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    codes = pieces.indices.to_numpy()
    encoded = [vocabulary.encode(piece) for piece in pieces.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    flat = np.fromiter((i for ids in encoded for i in ids), np.int32, int(sizes.sum()))
    widths = _widths(vocabulary)[flat]
    starts = np.cumsum(sizes) - sizes
    counts = sizes[codes]
    token_ends = np.cumsum(counts)
    pick = np.arange(int(counts.sum())) + np.repeat(starts[codes] - token_ends + counts, counts)
    ids, width = flat[pick], widths[pick]
    text_of = np.append(0, token_ends)[np.searchsorted(begins, offsets)].astype(np.int64)
    token_at = np.cumsum(width) - width
    token_at = token_at - np.repeat(offsets[:-1], np.diff(text_of))
    lists = lambda values, kind: pa.LargeListArray.from_arrays(pa.array(text_of), pa.array(values, kind))
    return lists(ids, pa.int32()), lists(token_at, pa.int64())


def decode_batch(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The bytes of each list of ids, copied from one table of all tokens."""
    ids = column.flatten().to_numpy(zero_copy_only=False)
    widths = _widths(vocabulary)
    table = np.frombuffer(b"".join(vocabulary.tokens.get(i, b"") for i in range(len(widths))), np.uint8)
    width = widths[ids]
    ends = np.append(0, np.cumsum(width))
    places = np.repeat((np.cumsum(widths) - widths)[ids] - ends[:-1], width) + np.arange(ends[-1])
    lists = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(column), 0)))
    bounds = pa.py_buffer(ends[lists].astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(column), [None, bounds, pa.py_buffer(table[places])])


def _widths(vocabulary: Vocabulary) -> np.ndarray:
    if not hasattr(vocabulary, "widths"):
        vocabulary.widths = np.zeros(max(vocabulary.tokens, default=0) + 1, np.int64)
        for rank, token in vocabulary.tokens.items():
            vocabulary.widths[rank] = len(token)
    return vocabulary.widths


def _share(documents: DataFrame, rank_file: str) -> Broadcast:
    """The rank file for all executors; its size depends on the vocabulary alone."""
    with open(rank_file, "rb") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: doc_id, ids, starts (byte offset of each token).

    Whole texts are encoded as ordinary text, without special tokens; a null
    text is empty and has no tokens. Reads only doc_id and text; rows that share
    a doc_id stay apart. rank_file is a tiktoken rank file on the driver's side.
    """
    ranks = _share(documents, rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in slices(batches, "text", BATCH_BYTES):
            ids, starts = encode_batch(batch.column("text"), vocabulary)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids.cast(pa.list_(pa.int32())), starts.cast(pa.list_(pa.int64()))],
                ["doc_id", "ids", "starts"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, starts array<bigint>"
    )


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds decoded: the bytes that each row's ids stand for."""
    ranks = _share(encoded, rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            part = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("ids")), 0)) // BATCH_TOKENS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                own = batch.slice(start, end - start)
                yield own.append_column("decoded", decode_batch(own.column("ids"), vocabulary))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")
