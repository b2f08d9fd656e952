"""Compare a DataFrame with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, folder: str) -> None:
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(duckdb_rows(sql, folder))
    assert len(got) == len(want), (len(got), len(want))
    missing = list((Counter(want) - Counter(got)).elements())[:5]
    extra = list((Counter(got) - Counter(want)).elements())[:5]
    assert got == want, f"missing {missing} extra {extra}"
