"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "households", "preparations", "legacy_consumption", "cylinders", "flavors",
    "market_benchmarks", "equipment", "game_sessions", "games",
]


def duckdb_rows(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=columns)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df, columns) -> list[tuple]:
    if isinstance(df, pd.DataFrame):
        recs = df[columns].astype(object).itertuples(index=False, name=None)
    else:
        recs = (tuple(r[c] for c in columns) for r in df.collect())
    rows = [tuple(_norm(v) for v in r) for r in recs]
    return sorted(rows, key=_sort_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-6) -> None:
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = rows_of(spark_df, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, f"row {i} {c}: {a!r} != {b!r}\n{g}\n{w}"
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), f"row {i} {c}: {a} != {b}\n{g}\n{w}"
            else:
                assert a == b, f"row {i} {c}: {a!r} != {b!r}\n{g}\n{w}"
