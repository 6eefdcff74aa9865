"""Compare a Spark result with a DuckDB statement over the same raw tables."""

import decimal
import glob
import math
import os

import duckdb
import pandas as pd

AUDIT_COLUMNS = {"load_ts", "snapshot_ts"}


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df, drop=AUDIT_COLUMNS):
    cols = [c for c in df.columns if c not in drop]
    return cols, rows_of([r.asDict() for r in df.select(*cols).collect()], cols)


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    out = rel.fetchall()
    names = rel.columns
    records = [dict(zip(names, r)) for r in out]
    return rows_of(records, cols)


def assert_same(df, con, sql, drop=AUDIT_COLUMNS):
    cols, got = spark_rows(df, drop)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first: {diff}")
