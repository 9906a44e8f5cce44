"""Run a job and its DuckDB reference SQL over the same folder and compare the rows as multisets."""

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["feed_frames", "collector_log_lines", "segment_files", "subscriptions", "capabilities", "symbol_aliases"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(round(v, 8))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, collections.Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def spark_rows(df):
    return df.columns, collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def assert_same(df, folder, sql):
    got_cols, got = spark_rows(df)
    exp_cols, exp = duckdb_rows(folder, sql)
    assert got_cols == exp_cols
    missing, extra = exp - got, got - exp
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
