"""Compare a Spark result with DuckDB check SQL over the same raw Parquet feeds."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

FEEDS = ("circuits", "constructors", "drivers", "races", "results", "qualifying", "pit_stops", "lap_times")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in FEEDS:
        con.execute(f"CREATE VIEW {f} AS SELECT * FROM read_parquet('{data_dir}/{f}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((0, "") if v is None else (1, _text(v)) for v in t)


def _text(v):
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float)):
        return f"{float(v):.6f}"
    if isinstance(v, (datetime.date, datetime.datetime)):
        return str(v)[:10] if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime) or (
            isinstance(v, datetime.datetime) and v.time() == datetime.time(0)) else str(v)
    return str(v)


def assert_same_rows(spark_df, sql: str, data_dir: str, columns: list[str] | None = None):
    """Same multiset of rows (floats to 6 places), same column names."""
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    columns = columns or list(want.columns)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(rows_of(got, columns), key=_key)
    w = sorted(rows_of(want, columns), key=_key)
    assert len(g) == len(w), f"{len(g)} rows, DuckDB has {len(w)}"
    for a, b in zip(g, w):
        assert _same(a, b), f"{a} != {b}"


def _same(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if x is None or y is None:
            if not (x is None and y is None):
                return False
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(x, datetime.date) and isinstance(y, datetime.date) and type(x) is not type(y):
            if str(x)[:10] != str(y)[:10]:
                return False
        elif x != y:
            return False
    return True
