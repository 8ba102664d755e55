"""Ids from the tokenizers library for many short pieces at once.

A text's words repeat, so each batch of texts is cut into pieces at places where
the tokenizer always ends a token, and only pieces that the Python worker has not
met lately are encoded.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Characters that the library is given at a time.
RUN_CHARS = 1 << 11
#: Pieces that a worker remembers, and the longest of them in bytes.
KEPT, KEPT_BYTES = 150_000, 48


def load_tokenizer(content: bytes, plain_specials: bool):
    """A tokenizer from its JSON file; plain_specials reads special strings as text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


def encode_joined(tokenizer, pieces: list[str], between: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces end to end, and how many each piece has.

    The pieces are encoded many at a time with `between` after each, which must
    leave the ids of both neighbours as they are.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + len(between)
    run = np.cumsum(sizes) // RUN_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(pieces)]
    texts = [between.join(pieces[a:b]) for a, b in zip(cuts, cuts[1:])]
    ids, counts = [], []
    for (a, b), found in zip(zip(cuts, cuts[1:]), tokenizer.encode_batch(texts, add_special_tokens=False)):
        ids.append(np.array(found.ids, np.int32))
        begins = np.cumsum(sizes[a:b]) - sizes[a:b]
        first = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        counts.append(np.bincount(np.searchsorted(begins, first, "right") - 1, minlength=b - a))
    if not ids:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.concatenate(ids), np.concatenate(counts)


class PieceMemory:
    """Numbers for the pieces of a batch, and what was worked out for each before."""

    def __init__(self) -> None:
        self.known: dict[bytes, object] = {}

    def look_up(self, pieces: pa.Array, work_out: Callable[[list[bytes]], list]) -> tuple[np.ndarray, list]:
        """Which entry each piece has, and the entries of the distinct pieces."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        found = [self.known.get(piece) for piece in distinct]
        missing = [i for i, entry in enumerate(found) if entry is None]
        if missing:
            fresh = work_out([distinct[i] for i in missing])
            for i, entry in zip(missing, fresh):
                found[i] = entry
            if len(self.known) + len(missing) > KEPT:
                self.known.clear()
            self.known.update((distinct[i], found[i]) for i in missing if len(distinct[i]) <= KEPT_BYTES)
        return coded.indices.to_numpy(), found


def spread(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to pick each piece's values from, given the values of the distinct
    pieces end to end; and the number of values per piece."""
    counts = sizes[codes]
    starts = np.cumsum(sizes) - sizes
    ends = np.cumsum(counts)
    return np.arange(int(counts.sum())) + np.repeat(starts[codes] - ends + counts, counts), counts
