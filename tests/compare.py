"""Compare a Spark DataFrame with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def tables_dir(sf: str) -> str:
    """Folder of one scale factor under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per parquet table of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, (pd.Timestamp,)):
        return str(value.to_pydatetime())
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    if hasattr(value, "item"):
        return value.item()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 6)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql: str, cols: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"SQL lacks columns {missing}; has {names}")
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]


def diff(df, con, sql: str, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between the DataFrame rows and the SQL rows (empty when equal)."""
    cols, got = rows_of_spark(df)
    want = rows_of_sql(con, sql, cols)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got_s, want_s = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got_s, want_s):
        bad = [c for c, a, b in zip(cols, g, w) if not _close(a, b, rel)]
        if bad:
            problems.append(f"{bad}: spark={g} sql={w}")
            if len(problems) >= limit:
                break
    return problems
