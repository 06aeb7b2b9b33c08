"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("chart_entries", "chart_store", "landing_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _coarse(v):
    """Sort key that ignores float noise below five significant digits."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "NaN") if math.isnan(v) else (1, f"{v:.5g}")
    if isinstance(v, (list, tuple)):
        return (2, tuple(_coarse(x) for x in v))
    return (3, str(type(v)), str(v))


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with dates as day numbers (year 0 cannot be a Python date) and
    timestamps as microseconds since the epoch."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]

    def conv(n, t):
        if t == "DATE":
            return f'CAST("{n}" - DATE \'1970-01-01\' AS INTEGER) AS "{n}"'
        if t.startswith("TIMESTAMP"):
            return f'epoch_us("{n}") AS "{n}"'
        return f'"{n}"'
    rows = con.sql(f"SELECT {', '.join(conv(n, t) for n, t in zip(names, types))} FROM ({sql})").fetchall()
    return names, [tuple(r) for r in rows]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> None:
    names, want = duck_rows(con, sql)
    assert list(df.columns) == list(names), (df.columns, names)
    got = spark_rows(df)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=lambda r: tuple(_coarse(v) for v in r))
    want.sort(key=lambda r: tuple(_coarse(v) for v in r))
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. got {bad[0][0]} expected {bad[0][1]}"
