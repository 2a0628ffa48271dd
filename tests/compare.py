"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

VIEWS = ["app_log", "binlog_entries", "user_info", "report_requests"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))) if v == v.to_integral() or True else str(v))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = collections.Counter(tuple(_norm(x) for x in row) for row in cur.fetchall())
    con.close()
    return cols, rows


def diff(expected: collections.Counter, actual: collections.Counter, limit: int = 3) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return (f"expected-only {sum((expected - actual).values())} e.g. {missing}; "
            f"actual-only {sum((actual - expected).values())} e.g. {extra}")
