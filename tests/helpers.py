"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 1e15:
            return int(v)
        return v
    if isinstance(v, (datetime.date, pd.Timestamp)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert(None)
        return str(ts)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable plain values."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def frame_rows(df: pd.DataFrame) -> list[tuple]:
    return normalized(df.astype(object).itertuples(index=False))


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())
