"""Shared helpers for comparing Spark results with brute-force models."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq


def arrow_rows(data_dir: str, table: str, columns: list[str] | None = None) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=columns).to_pylist()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_multiset(df, columns=None):
    columns = columns or df.columns
    return as_multiset([r.asDict() for r in df.select(*columns).collect()], columns)


def diff(a: Counter, b: Counter, n: int = 5):
    return list((a - b).items())[:n], list((b - a).items())[:n]
