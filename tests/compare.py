"""Row comparison helpers for Spark results against DuckDB or brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        # Spark returns naive local times, DuckDB aware ones: compare instants.
        return round(v.timestamp(), 6)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(base: str, sql: str, tables=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [
        "archive_games", "archive_fetches", "player_archives", "fetch_log",
        "stored_games", "daily_wellness", "player_profiles",
    ]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{base}/{n}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
