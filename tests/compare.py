"""Row-set comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, data_dir: str, sql: str):
    got_cols = spark_df.columns
    got = normalise([tuple(r[c] for c in got_cols) for r in spark_df.collect()])
    cols, rows = duckdb_rows(data_dir, sql)
    assert list(cols) == list(got_cols), f"columns differ: {cols} vs {got_cols}"
    want = normalise(rows)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if got != want:
        diff_a = [r for r in got if r not in set(want)][:3]
        diff_b = [r for r in want if r not in set(got)][:3]
        raise AssertionError(f"rows differ; spark only: {diff_a}; sql only: {diff_b}")
