"""Exact order statistics of a large integer column, computed distributed.

Finding the k-th smallest distinct value by sorting would move every value to
sorted partitions; collecting them would pull them to the driver. Instead the
value range is narrowed with counting passes: each pass splits the current
range into `buckets` equal-width buckets, counts values per bucket (one
aggregate whose output has at most `buckets` rows), and keeps the bucket
holding the k-th value. A 64-bit range shrinks below `buckets` values within
about seven passes; only then are at most `buckets` values brought back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_smallest(values: DataFrame, column: str, k: int, buckets: int = 1024) -> int:
    """The k-th smallest (1-based) value of `column` in `values`, counting duplicates."""
    col = F.col(column)
    bounds = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    lo, hi, n = bounds["lo"], bounds["hi"], bounds["n"]
    if not 1 <= k <= n:
        raise ValueError(f"k={k} is outside 1..{n}")
    while True:
        width = hi - lo + 1
        in_range = values.where((col >= F.lit(lo)) & (col <= F.lit(hi)))
        if width <= buckets:
            rows = in_range.groupBy(col).count().orderBy(column).collect()
            for row in rows:
                k -= row["count"]
                if k <= 0:
                    return row[column]
            raise AssertionError("rank beyond range")
        step = -(-width // buckets)
        offset = col - F.lit(lo)
        # Exact for 64-bit values: the quotient is a whole number below `buckets`.
        bucket = F.round((offset - F.pmod(offset, F.lit(step))) / F.lit(step)).cast("long")
        counts = in_range.groupBy(bucket.alias("b")).count().orderBy("b").collect()
        for row in counts:
            if k <= row["count"]:
                lo, hi = lo + row["b"] * step, min(hi, lo + (row["b"] + 1) * step - 1)
                break
            k -= row["count"]


def lower_median_distinct(df: DataFrame, column: str) -> int | None:
    """Lower median of the distinct values of `column`; None without any value."""
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct().checkpoint()
    n = distinct.count()
    return None if n == 0 else kth_smallest(distinct, column, (n + 1) // 2)
