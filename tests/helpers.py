"""Comparison helpers: run a DuckDB statement over the same Parquet tables and
compare its rows with a Spark result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "hour_rentals", "day_rentals", "zones", "csv_lines", "text_lines",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (int, str, dt.date, dt.datetime)):
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 9) -> None:
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = normalise(df.collect(), digits)
    exp = normalise(expected, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert a == b, (a, b)
