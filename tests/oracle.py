"""Comparing a query's rows with its reference SQL run by DuckDB over the
same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def rows_of_spark(df):
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr), cols


def assert_matches_sql(df, sql: str, tables_dir: str, columns=None):
    """The query's rows equal the reference SQL's rows, as bags."""
    got, cols = rows_of_spark(df if columns is None else df.select(*columns))
    con = duck(tables_dir)
    rel = con.sql(sql)
    want_cols = rel.columns
    assert [c for c in cols] == [c for c in (columns or want_cols)], (cols, want_cols)
    want = sorted((tuple(_norm(v) for v in row) for row in rel.select(*cols).fetchall()), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
