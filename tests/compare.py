"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from casebook.sources.tables import REGISTER_TABLES


def _float(v: float):
    """Floats to 10 significant digits: engines sum and fit in different orders, so last bits differ."""
    if math.isnan(v):
        return None
    if abs(v) < 1e-9:
        return 0.0
    return float(f"{v:.10g}")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return _float(v)
    if isinstance(v, decimal.Decimal):
        return _float(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in REGISTER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, rows(cur.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows(tuple(r) for r in df.collect())


def diff(expected: Counter, got: Counter, limit: int = 5) -> str:
    missing = list((expected - got).items())[:limit]
    extra = list((got - expected).items())[:limit]
    return f"missing from Spark: {missing}\nunexpected in Spark: {extra}"
