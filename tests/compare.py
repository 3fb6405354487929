"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "customers", "geolocation", "shop_orders", "order_items", "order_payments",
    "order_reviews", "products", "sellers", "category_translation", "load_state", "load_runs",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.3f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a and b.time() == dt.time(0)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], ordered: bool = False) -> list[str]:
    """Differences between two row lists (empty when they agree)."""
    la = [tuple(_norm(v) for v in r) for r in left]
    ra = [tuple(_norm(v) for v in r) for r in right]
    if len(la) != len(ra):
        return [f"row count {len(la)} != {len(ra)}"]
    if not ordered:
        la = sorted(la, key=_sort_key)
        ra = sorted(ra, key=_sort_key)
    problems = []
    for i, (x, y) in enumerate(zip(la, ra)):
        if len(x) != len(y) or not all(_close(a, b) for a, b in zip(x, y)):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) >= 5:
                break
    return problems


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
