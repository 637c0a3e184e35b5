"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb


def norm_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    cols = df.columns
    return Counter(tuple(norm_value(r[c]) for c in cols) for r in df.collect())


def rows_of_duckdb(sql: str, data_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for t in ("responses", "master_items", "doc_headers", "doc_lines", "job_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return Counter(tuple(norm_value(v) for v in row) for row in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly sql ({sum((b - a).values())}): {only_b}"
