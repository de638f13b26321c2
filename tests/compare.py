"""Helpers that compare a Spark result with SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = (
    "log_messages log_events metric_rules rule_snapshots gate_configs biz_records socket_lines "
    "timed_lines keyed_values events documents"
).split()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        # Maps arrive from Spark as lists of pairs in some paths.
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def rows_of_spark(df, columns) -> Counter:
    return Counter(tuple(_norm(r[c], 12) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql: str, columns) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = Counter()
    for row in res.fetchall():
        rec = dict(zip(names, row))
        out[tuple(_norm(rec[c], 12) for c in columns)] += 1
    return out


def _split(row):
    exact = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    """Empty when both sides hold the same rows (doubles equal to ~1e-9)."""
    only_spark = spark_rows - duck_rows
    only_duck = duck_rows - spark_rows
    if only_spark and only_duck:
        pending: dict = {}
        for row, n in only_duck.items():
            exact, floats = _split(row)
            pending.setdefault(exact, []).extend([(floats, row)] * n)
        unmatched = Counter()
        for row, n in only_spark.items():
            exact, floats = _split(row)
            for _ in range(n):
                cands = pending.get(exact, [])
                hit = next((i for i, (f, _r) in enumerate(cands) if _close(f, floats)), None)
                if hit is None:
                    unmatched[row] += 1
                else:
                    cands.pop(hit)
        only_spark = unmatched
        only_duck = Counter(r for rows in pending.values() for _f, r in rows)
    if not only_spark and not only_duck:
        return ""
    lines = [f"spark-only {sum(only_spark.values())}, sql-only {sum(only_duck.values())}"]
    lines += [f"  spark: {r}" for r in list(only_spark)[:limit]]
    lines += [f"  sql:   {r}" for r in list(only_duck)[:limit]]
    return "\n".join(lines)
