"""Compares Spark results with DuckDB SQL over the same landed tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("box_scores", "draft_history", "scenarios", "player_pairs", "name_queries", "board_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("null",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("n", float(v))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("s", str(v))


def rows_of_spark(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return sorted(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def _close(a: tuple, b: tuple) -> bool:
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple((c[0], round(c[1], 6)) if c[0] == "n" else c for c in row)


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows; numbers agree to 1e-9 relative."""
    columns = df.columns
    got = sorted(rows_of_spark(df, columns), key=_sort_key)
    want = sorted(rows_of_duck(con, sql, columns), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"first differing row:\n spark {g}\n sql   {w}"
