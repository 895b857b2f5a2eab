"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["price_history", "equity_listing", "landing_files", "bhav_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 9)) if isinstance(v, float) else repr(v))
                 for v in row)


def rows_equal(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def diff(spark_rows, duck_rows, columns) -> str | None:
    """None when both hold the same rows (as a bag), else a short description."""
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(s) != len(d):
        only_s = [r for r in s if r not in d][:5]
        only_d = [r for r in d if r not in s][:5]
        return f"row counts differ: spark {len(s)} vs sql {len(d)}; spark only {only_s}; sql only {only_d}"
    for rs, rd in zip(s, d):
        if len(rs) != len(rd) or not all(rows_equal(x, y) for x, y in zip(rs, rd)):
            return f"first difference in {columns}: spark {rs} vs sql {rd}"
    return None


def sql_rows(con, sql: str, columns):
    rel = con.execute(sql)
    names = [c[0] for c in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]
