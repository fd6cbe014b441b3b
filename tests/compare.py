"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "observations", "raw_lines", "sources", "variable_catalog", "daily_volumes", "incidents", "comparisons",
)


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", f)
    if v is None:
        return ("z", "")
    return ("s", str(v))


def _key(row):
    out = []
    for v in row:
        kind, x = _norm(v)
        if kind == "n" and isinstance(x, float) and math.isfinite(x):
            x = round(x, 6)
        out.append((kind, str(x) if kind != "n" else x) if kind != "n" else (kind, x if isinstance(x, float) else 0.0))
    return out


def _close(a, b) -> bool:
    ka, xa = _norm(a)
    kb, xb = _norm(b)
    if ka != kb:
        return False
    if ka == "n" and isinstance(xa, float) and isinstance(xb, float):
        if math.isinf(xa) or math.isinf(xb):
            return xa == xb
        return math.isclose(xa, xb, rel_tol=1e-9, abs_tol=1e-9)
    return xa == xb


def sort_rows(rows):
    def k(r):
        return [(_norm(v)[0], str(_norm(v)[1])) if _norm(v)[0] != "n" or _norm(v)[1] == "nan"
                else ("n", "%.6e" % _norm(v)[1]) for v in r]
    return sorted(rows, key=k)


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, key_cols=None):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    if key_cols:
        idx = [list(spark_cols).index(c) for c in key_cols]
        a = sorted(spark_rows, key=lambda r: [str(_norm(r[i])) for i in idx])
        b = sorted(duck_rows, key=lambda r: [str(_norm(r[i])) for i in idx])
    else:
        a, b = sort_rows(spark_rows), sort_rows(duck_rows)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(u, v) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
