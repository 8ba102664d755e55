"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime

import pandas as pd


def utc(s: str) -> datetime.datetime:
    """'2010-02-04 10:01' in UTC, as the tests' UTC session returns timestamps (naive)."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in s else ("%Y-%m-%d %H:%M:%S" if s.count(":") == 2 else "%Y-%m-%d %H:%M")
    return datetime.datetime.strptime(s, fmt)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    """Order-free, type-tolerant form of a result for multiset comparison."""
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
    out = out.astype(object).where(out.notna(), None)
    for c in out.columns:
        out[c] = out[c].map(lambda v: int(v) if isinstance(v, float) and v.is_integer() else v)
        out[c] = out[c].map(lambda v: bool(v) if type(v).__name__ == "bool_" else v)
    cols = sorted(out.columns)
    out = out[cols]
    keyed = out.map(lambda v: (v is None, repr(v)))
    order = sorted(range(len(out)), key=lambda i: tuple(keyed.iloc[i]))
    return out.iloc[order].reset_index(drop=True)


def same_rows(got: pd.DataFrame, want: pd.DataFrame) -> bool:
    if sorted(got.columns) != sorted(want.columns) or len(got) != len(want):
        return False
    return normalize(got).equals(normalize(want[list(got.columns)]))
