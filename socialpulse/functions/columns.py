"""Scalar column expressions: windows, hour-slot labels and epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from socialpulse.config import HOUR_LABEL_PREFIX

_MICROS = {"1 hour": 3_600_000_000, "60 minutes": 3_600_000_000, "1 day": 86_400_000_000,
           "7 days": 604_800_000_000}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: str | Column, size: str) -> Column:
    """Start of the tumbling window of `size` holding `ts`.

    Windows are half-open [start, start + size) and aligned to the Unix epoch,
    so 7-day windows start on Thursday 00:00 UTC.
    """
    return F.window(col(ts), size).start


def size_micros(size: str) -> int:
    """Length of a window size string in microseconds."""
    if size in _MICROS:
        return _MICROS[size]
    number, unit = size.split()
    per_unit = {"minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
                "day": 86400, "days": 86400}[unit]
    return int(number) * per_unit * 1_000_000


def floor_to(ts: str | Column, size: str) -> Column:
    """Start of the epoch-aligned window of `size` holding `ts`, by integer arithmetic.

    Equal to window_start, usable where several window sizes meet in one
    projection (Spark allows one window() per projection).
    """
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size_micros(size))))


def hour_label(local_hour: str | Column) -> Column:
    """Hour-of-day slot label: count_h00 .. count_h23."""
    return F.format_string(HOUR_LABEL_PREFIX + "%02d", col(local_hour))


def epoch_ms(ts: str | Column) -> Column:
    return F.unix_millis(col(ts))
