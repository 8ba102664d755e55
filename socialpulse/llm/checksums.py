"""CRC-32C of many byte strings at once, with numpy.

A checksum is linear over GF(2): the register of two neighbouring blocks is the
first one's, moved past as many zero bytes as the second one has, xor the second
one's. So all strings are folded pairwise, level by level.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

POLYNOMIAL = 0x82F63B78  # Castagnoli, lowest bit first
_BYTES = np.arange(4)[:, None]


@lru_cache(maxsize=None)
def _past_zeros(level: int) -> np.ndarray:
    """Tables (4 x 256) that move a register past 2 * 2**level zero bytes."""
    if level == 0:
        table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
        moved = np.arange(256, dtype=np.uint32) << (8 * _BYTES).astype(np.uint32)
        for _ in range(2):
            moved = table[moved & 255] ^ (moved >> 8)
        return moved.astype(np.uint32)
    half = _past_zeros(level - 1)
    return _move(half, half)


def _move(tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return (
        tables[0][registers & 255]
        ^ tables[1][registers >> 8 & 255]
        ^ tables[2][registers >> 16 & 255]
        ^ tables[3][registers >> 24]
    )


def crc32c(units: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The checksum of each string, given all strings end to end as little-endian
    units of 16 or 32 bits, and how many units (1 or more) each has."""
    counts = counts.astype(np.int64)
    size = units.dtype.itemsize
    level = size // 4
    single = (counts == 1) & (size == 2)  # too short for all 32 bits that a register starts with
    folded = units.astype(np.uint32)
    starts = np.cumsum(counts) - counts
    for i in range(4 // size):
        folded[(starts + i)[counts > i]] ^= np.uint32(0xFFFFFFFF >> (32 - 8 * size))
    first = level
    while len(counts) and counts.max() > 1:
        odd = counts & 1  # a leading zero changes nothing
        if odd.any():
            padded = np.zeros(len(folded) + int(odd.sum()), np.uint32)
            padded[np.arange(len(folded)) + np.repeat(np.cumsum(odd), counts)] = folded
            folded = padded
        folded = _move(_past_zeros(level), folded[::2]) ^ folded[1::2]
        counts = (counts + odd) >> 1
        level += 1
    return _move(_past_zeros(first), folded) ^ np.where(single, 0xFFFF0000, 0xFFFFFFFF).astype(np.uint32)


def masked(checksums: np.ndarray) -> np.ndarray:
    """Rotated and shifted, so that checksums of data holding checksums stay useful."""
    return ((checksums >> 15) | (checksums << 17)) + np.uint32(0xA282EAD8)
