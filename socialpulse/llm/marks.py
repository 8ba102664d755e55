"""A map of marked keys with a fixed size, to skip what a later join would drop.

Keys are spread over a fixed number of bits; a set bit may also stand for other
keys, so an exact join always follows. The map never grows with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
_ROW = 1 << 15


def marked(frame: DataFrame, slot: Column) -> Broadcast:
    """The slots (0 to BITS - 1) that occur in a frame."""
    rows = (
        frame.select(slot.cast("long").alias("slot"))
        .groupBy(F.floor(F.col("slot") / _ROW).alias("row"))
        .agg(F.bitmap_construct_agg(F.col("slot") % _ROW).alias("bits"))
    )
    bits = np.zeros((BITS // _ROW, _ROW // 8), np.uint8)
    for row in rows.toLocalIterator():  # at most BITS / _ROW rows
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return frame.sparkSession.sparkContext.broadcast(bits.ravel())


def is_marked(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
