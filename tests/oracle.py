"""Comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("corpus_lines", "corpus_files", "stop_words", "flow_log", "term_count_lines")


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if pd.isna(v) if not isinstance(v, str) else False:
        return None
    return v


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Same columns and the same multiset of rows (floats to nine significant digits)."""
    got_cols = spark_df.columns
    got = spark_df.collect()
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    if got_cols != want_cols:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    g, w = normalized_rows(got), normalized_rows(want)
    if g == w:
        return True, f"{len(g)} rows"
    only_g = [r for r in g if r not in set(w)][:3] if len(g) < 200000 else g[:3]
    only_w = [r for r in w if r not in set(g)][:3] if len(w) < 200000 else w[:3]
    return False, f"{len(g)} vs {len(w)} rows; spark only {only_g}; duckdb only {only_w}"
