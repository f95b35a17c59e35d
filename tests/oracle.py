"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = [
    "epidemiology", "hospitalizations", "mobility", "vaccinations", "demographics", "health",
    "feed_files", "feed_lines",
]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, columns_too: bool = True):
    cols, expected = duck(folder, sql)
    got = rows_of(df)
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if columns_too:
        assert df.columns == list(cols), (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = sorted(got, key=_key), sorted(expected, key=_key)
    for a, b in zip(g, e):
        assert a == b, (a, b)
