"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = [
    "customer_rows", "product_docs", "order_lines", "stock_snapshots", "web_events",
    "store_master", "staff_master", "promo_master", "load_marks",
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(x):
    return round(x, 3) if isinstance(x, float) else x


def _sort_key(row):
    return tuple((x is None, type(x).__name__, _coarse(x) if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(sql: str, root: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return [tuple(r[names.index(c)] for c in columns) for r in rows]


def same_rows(spark_df, sql: str, root: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in duck_rows(sql, root, cols)), key=_sort_key)
    if len(got) == len(exp) and all(_close(a, b) for a, b in zip(got, exp)):
        return True, f"{len(got)} rows"
    only_spark = [r for r in got if r not in exp][:3]
    only_duck = [r for r in exp if r not in got][:3]
    return False, f"spark {len(got)} vs duckdb {len(exp)}; only spark {only_spark}; only duckdb {only_duck}"



def same_frames(a, b) -> bool:
    """Two DataFrames hold the same rows (as bags), doubles compared with a relative tolerance."""
    cols = a.columns
    x = sorted((tuple(_norm(v) for v in r) for r in a.collect()), key=_sort_key)
    y = sorted((tuple(_norm(v) for v in r) for r in b.select(*cols).collect()), key=_sort_key)
    return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
